"""A random forest classifier over named numeric columns that handles empty or single-class data."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, coalesce, col, desc, get, lit

from searoom.functions.columns import finite
from searoom.sources.files import Files

# Sentinel below any real feature value, so a tree can split off rows with a missing value.
MISSING_FEATURE = -1000.0


@dataclass(frozen=True)
class Classifier:
    """A fitted random forest with its feature names and class labels.

    `forest` is None if training saw fewer than two classes. A single class is always predicted.
    """

    features: Sequence[str]
    classes: Sequence[str | bool]
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        num_trees: int = 40,
        max_depth: int = 7,
    ) -> Classifier:
        """Fit on all classes in the rows with a non-null label. `df` is scanned several times."""
        class_counts = df.filter(col(label).isNotNull()).groupBy(label).count()
        classes = [
            row[label] for row in class_counts.orderBy(desc("count"), label).collect()
        ]
        if len(classes) < 2:
            return cls(features, classes, None)
        index = array_position(lit(classes), col(label)) - 1.0
        # Spark rejects more than 100 classes unless the label metadata gives the class count.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        examples = df.filter(col(label).isNotNull()).select(
            _assemble_features(features).alias("features"),
            index.alias("label", metadata=metadata),
        )
        estimator = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=0
        )
        return cls(features, classes, estimator.fit(examples))

    def with_class(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted class as a string, or null if there was no labelled training data."""
        index = col("prediction").cast("int") if self.forest else lit(0)
        predicted_class = get(lit(list(self.classes)).cast("array<string>"), index)
        return self._predict(df).select(*df.columns, predicted_class.alias(output_col))

    def with_probability(
        self, df: DataFrame, target_class: str | bool, output_col: str
    ) -> DataFrame:
        """Add the probability of `target_class`, or 0 if it was not seen in training."""
        probability = lit(float(target_class in self.classes))
        if self.forest and target_class in self.classes:
            probability = vector_to_array(col("probability"))[
                self.classes.index(target_class)
            ]
        return self._predict(df).select(*df.columns, probability.alias(output_col))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. An existing model at `path` is replaced only once the write completes."""
        forest_dir = f"forest-{uuid.uuid4().hex}" if self.forest else None
        if self.forest:
            self.forest.save(f"{path}/{forest_dir}")
        metadata = {
            "features": self.features,
            "classes": self.classes,
            "forest": forest_dir,
        }
        Files(spark).write_json(f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load the model most recently saved to `path`."""
        metadata = Files(spark).read_json(f"{path}/model.json")
        forest = metadata["forest"] and RandomForestClassificationModel.load(
            f"{path}/{metadata['forest']}"
        )
        return cls(metadata["features"], metadata["classes"], forest)

    def _predict(self, df: DataFrame) -> DataFrame:
        if not self.forest:
            return df
        return self.forest.transform(
            df.withColumn("features", _assemble_features(self.features))
        )


def _assemble_features(features: Sequence[str]) -> Column:
    values = (
        coalesce(finite(col(name).cast("double")), lit(MISSING_FEATURE))
        for name in features
    )
    return array_to_vector(array(*values))
