"""Ranking and exact medians without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    percentile_approx,
    row_number,
    spark_partition_id,
    when,
)

from searoom.functions.columns import ColumnOrName
from searoom.primitives.joins import lookup_join
from searoom.sources.scratch import materialize

BRACKET_ACCURACY = 10_000


def top_k_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows overall or per group, with `rank_no` as the first column.

    `order_by` must have no ties. In both cases, each task emits only its local top `k` per group.
    """
    if not per:
        rows = rows.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return rows.select(rank.alias("rank_no"), "*").filter(col("rank_no") <= k)


def with_row_number(
    rows: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a global, 1-based row number. Each range partition is numbered in a separate task."""
    partitioned = materialize(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    # One row per shuffle partition, regardless of input size.
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_before"))
    )
    local_row_number = row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn(name, col("_before") + local_row_number)
        .drop("_range", "_before")
    )


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, name: str, low: bool = False
) -> DataFrame:
    """Compute the exact median of a non-null column per group.

    For an even count, returns the mean of the two middle values, or the lower one if `low` is set.

    Spark's `median` holds a group's values in one task's memory. Here, approximate percentiles
    first bound the median, values outside the bounds are clamped and only counted, and just the
    narrow range between them is sorted. The input is scanned twice; keys must not be null.
    """
    margin = 4 / BRACKET_ACCURACY
    bounds = rows.groupBy(*keys).agg(
        percentile_approx(value_col, 0.5 - margin, BRACKET_ACCURACY).alias("_low"),
        # Negate to rank from the top, so the bounds also include the upper of two middle values.
        (-percentile_approx(-col(value_col), 0.5 - margin, BRACKET_ACCURACY)).alias(
            "_high"
        ),
        count("*").alias("_n"),
    )
    clamped = greatest("_low", least(value_col, "_high")).alias("_value")
    value_counts = lookup_join(rows, bounds, keys).groupBy(*keys, "_n", clamped).count()
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_value"))
    twice_running_count = col("_reached") * 2
    n = col("_n")
    lower = F.min(when(twice_running_count >= n, col("_value")))
    upper = F.min(when(twice_running_count > n, col("_value")))
    median = (lower if low else (lower + upper) / 2).alias(name)
    return value_counts.withColumn("_reached", running_count).groupBy(*keys).agg(median)
