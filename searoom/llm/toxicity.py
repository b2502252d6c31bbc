"""Toxicity filtering with a convolutional classifier and per-language rejection thresholds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
)

from searoom.functions.columns import total
from searoom.llm.columns import document_id, unique_column_name
from searoom.llm.text_cnn import CnnSettings, TextCnn
from searoom.llm.training import (
    SampleBounds,
    draw_balanced_sample,
    create_id_df,
    score_column,
    clean_labels,
)
from searoom.primitives.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from searoom.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
# Hold out one in this many labelled documents, so that even a small corpus has calibration data.
CALIBRATION_SHARE = 8


@dataclass(frozen=True)
class ToxicityFilter:
    """A trained network and a `threshold` for each `lang` with enough labels to calibrate one.

    The score depends only on the full text; a null text is scored as an empty one. Null or
    uncalibrated languages use a threshold of 0.5. Rows are scored independently, so duplicates are
    preserved and empty input produces empty output.
    """

    network: TextCnn
    thresholds: DataFrame

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add `score`, `threshold` and `rejected`, replacing existing columns with those names."""
        scored = docs.drop("threshold").withColumn(
            "score", score_column(self.network.score)
        )
        is_rejected = col("score") >= col("threshold")
        return self._with_threshold(scored, "threshold").withColumn(
            "rejected", is_rejected
        )

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, leaving the input columns unchanged."""
        threshold_col = unique_column_name(docs, "threshold")
        is_clean = score_column(self.network.score) < col(threshold_col)
        return (
            self._with_threshold(docs, threshold_col)
            .filter(is_clean)
            .drop(threshold_col)
        )

    def _with_threshold(self, docs: DataFrame, output_col: str) -> DataFrame:
        lang_col = unique_column_name(docs, "language")
        lookup = broadcast_if_small(
            self.thresholds.toDF(lang_col, output_col), self.thresholds.count()
        )
        joined = docs.join(lookup, col("lang") == col(lang_col), "left").drop(lang_col)
        return joined.withColumn(
            output_col, coalesce(output_col, lit(DEFAULT_THRESHOLD))
        )


def fit_toxicity_filter(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(rows=10_000, total_bytes=24 << 20),
    settings: CnnSettings = CnnSettings(),
) -> ToxicityFilter:
    """Train on documents (`doc_id`, `text`, `lang`) and labels (`doc_id`, `label`: 1 if toxic).

    The network is fitted on a sample limited by `bounds`. Thresholds are calibrated on all the
    remaining labelled documents, which are scored without shuffling their text.
    """
    labels = materialize(clean_labels(labels))
    train_labels = labels.filter(pmod(F.hash("doc_id"), lit(CALIBRATION_SHARE)) != 0)
    sample = draw_balanced_sample(docs, train_labels, bounds)
    network = TextCnn(sample.texts, sample.labels, settings)

    held_out = labels.join(
        broadcast(create_id_df(docs, sample.doc_ids)), "doc_id", "left_anti"
    )
    scored = score_labelled(docs, held_out, labels.count(), network)
    return ToxicityFilter(network, materialize(calibrate_thresholds(scored)))


def score_labelled(
    docs: DataFrame, labels: DataFrame, max_labels: int, network: TextCnn
) -> DataFrame:
    """Return `lang`, `label` and `score` for labelled documents, without shuffling their text.

    `max_labels` is an upper bound on the label count. Small label sets are broadcast; otherwise
    all documents are scored first and the labels are joined to the scores.
    """
    texts = docs.select(document_id(), "text", "lang")
    score = score_column(network.score)
    if max_labels <= MAX_BROADCAST_ROWS:
        scored = texts.join(broadcast(labels), "doc_id").withColumn("score", score)
    else:
        scored = texts.select("doc_id", "lang", score.alias("score")).join(
            labels, "doc_id"
        )
    return scored.select("lang", "label", "score")


def calibrate_thresholds(scored: DataFrame, min_examples: int = 5) -> DataFrame:
    """Find the `threshold` on `score` that best separates the labels of each `lang`.

    Thresholds are evaluated in steps of 0.01. To avoid fitting noise, the one closest to 0.5 is
    chosen among those within one standard error of the minimum error count. Languages with fewer
    than `min_examples` of either label are omitted.
    """
    step = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    histogram = (
        scored.dropna(subset="lang")
        .groupBy("lang", "label", step.alias("step"))
        .count()
    )
    is_toxic = col("label") == 1
    cutoff = col("cut")
    candidates = (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1))))
        .groupBy("lang", "cut")
        .agg(
            total("count", is_toxic != (col("step") >= cutoff)).alias("wrong"),
            total("count", is_toxic).alias("toxic"),
            total("count", ~is_toxic).alias("clean"),
        )
        .filter((col("toxic") >= min_examples) & (col("clean") >= min_examples))
        .withColumn("fewest", F.min("wrong").over(Window.partitionBy("lang")))
    )
    threshold = cutoff / THRESHOLD_STEPS
    closest_to_default = min_by(
        threshold, struct(F.abs(threshold - DEFAULT_THRESHOLD), cutoff)
    )
    near_optimal = candidates.filter(col("wrong") <= col("fewest") + sqrt("fewest"))
    return near_optimal.groupBy("lang").agg(closest_to_default.alias("threshold"))
