"""Tests for traffic flow clustering when the input exceeds the per-task row limit."""

from __future__ import annotations

from pyspark.sql.functions import col, lit, spark_partition_id

from searoom.models import flows
from searoom.primitives import copies


def test_kmeans_input_partition_size_is_bounded(spark, monkeypatch):
    original_fit = flows.KMeans.fit
    partition_sizes = []

    def spy_fit(estimator, features_df):
        partition_sizes.extend(
            n for _, n in features_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, features_df)

    monkeypatch.setattr(flows.KMeans, "fit", spy_fit)
    monkeypatch.setattr(flows, "MAX_ROWS_IN_PLACE", 100)
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 100)
    columns = dict.fromkeys(flows.COORDINATES, col("id") % 2 * 10.0) | {
        "copies": lit(1)
    }
    vectors_df = spark.range(1200, numPartitions=1).withColumns(columns).drop("id")
    clusters_df = flows.traffic_flow_clusters(vectors_df, k=2)
    assert [row.n_reports for row in clusters_df.collect()] == [600, 600]
    assert sum(partition_sizes) == 1200 and max(partition_sizes) <= 100
