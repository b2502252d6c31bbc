"""Approximate aggregations using sketches that can be merged across tasks and days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    to_date,
    unix_date,
)

from searoom.operators.places import join_watch_areas

# 2 ** 14 registers: at most 16 kB per sketch and a standard error of 0.8 %.
HLL_PRECISION = 14
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p999": 0.999}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def daily_vessel_sketches(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Count track points and build a HyperLogLog sketch of vessels per watch area and day."""
    return (
        join_watch_areas(points, areas)
        .groupBy("area_id", to_date("ts").alias("report_date"))
        .agg(
            count("*").alias("n_points"),
            hll_sketch_agg("mmsi", HLL_PRECISION).alias("vessels"),
        )
    )


def running_vessel_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct vessel counts from daily sketches."""
    date_window = Window.partitionBy("area_id").orderBy(unix_date("report_date"))

    def estimate_since(frame_start: int) -> Column:
        merged = hll_union_agg("vessels").over(
            date_window.rangeBetween(frame_start, Window.currentRow)
        )
        return hll_sketch_estimate(merged)

    return sketches.select(
        "area_id",
        "report_date",
        "n_points",
        hll_sketch_estimate("vessels").alias("vessels_day"),
        estimate_since(-6).alias("vessels_week"),
        estimate_since(Window.unboundedPreceding).alias("vessels_to_date"),
    )


def estimate_vessels_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct vessels per area over an inclusive date range from daily sketches."""
    return (
        sketches.filter(col("report_date").between(start_date, end_date))
        .groupBy("area_id")
        .agg(hll_sketch_estimate(hll_union_agg("vessels")).alias("vessels"))
    )


def implied_speed_quantiles(steps: DataFrame) -> DataFrame:
    """Estimate upper quantiles of implied speed per ship type, to evaluate the speed threshold.

    `steps` is the output of `implied_speeds`.
    """
    estimates = percentile_approx(
        "implied_speed_kn", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    # Only the first of a set of duplicate reports has a nonzero time delta, so rows need no weight.
    return (
        steps.filter(col("ts") > col("prev_ts"))
        .groupBy(coalesce("ship_type", lit("Undefined")).alias("ship_type"))
        .agg(
            count("*").alias("n_steps"),
            count_if(~col("plausible")).alias("n_implausible"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
