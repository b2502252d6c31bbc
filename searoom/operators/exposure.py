"""Expected close passes per grid cell, assuming that no vessel takes evasive action."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    cos,
    explode,
    floor,
    greatest,
    lit,
    radians,
    try_divide,
)

from searoom.functions import rules
from searoom.functions.geo import grid_cell, point
from searoom.operators.approaches import get_last_fix_per_minute
from searoom.operators.traffic import CELL
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.units import METRES_PER_DEGREE, METRES_PER_SECOND_PER_KNOT, MINUTE_S

N_DIRECTIONS = 12
STEP_KN = 0.1


def expected_pass_frequency(
    clean: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute vessel minutes, their pair count, mean relative speed and expected passes per cell.

    Uses a kinetic gas model: two vessels moving independently in a cell meet at a rate proportional
    to their relative speed. The mean relative speed is computed without a self-join. A vector's
    magnitude is pi/2 times its mean absolute projection over all directions, and the pairwise
    differences in each direction are derived from a histogram. The error is below 0.6 % plus
    0.16 knots.
    """
    under_way = clean.filter(rules.is_under_way(settings) & rules.is_valid_direction())
    direction = explode(lit([180 * i / N_DIRECTIONS for i in range(N_DIRECTIONS)]))
    projected_kn = col("sog") * cos(radians(col("cog") - col("direction")))
    by_vessel = materialize(
        get_last_fix_per_minute(under_way, "sog", "cog")
        .withColumn("direction", direction)
        .withColumn("step", floor(projected_kn / STEP_KN))
        .groupBy(*grid_cell(point(), settings.grid_deg), "mmsi", "direction", "step")
        .count()
    )
    by_cell = by_vessel.groupBy(*CELL, "direction", "step").agg(
        F.sum("count").alias("count")
    )
    cell_totals = _aggregate_pairwise_diffs(by_cell, CELL)
    same_vessel_totals = _aggregate_pairwise_diffs(by_vessel, [*CELL, "mmsi"]).toDF(
        *CELL, "own_n", "own_pairs", "own_steps"
    )

    n_pairs = call_function("div", col("pairs") - col("own_pairs"), lit(N_DIRECTIONS))
    bin_diff_sum = greatest(col("steps") - col("own_steps"), lit(0.0))
    total_relative_kn = bin_diff_sum * (STEP_KN * math.pi / 2 / N_DIRECTIONS)
    swept_m2 = (
        total_relative_kn
        * METRES_PER_SECOND_PER_KNOT
        * MINUTE_S
        * 2
        * settings.max_dist_m
    )
    cos_lat = cos(radians((col("grid_lat") + 0.5) * settings.grid_deg))
    area_m2 = (settings.grid_deg * METRES_PER_DEGREE) ** 2 * cos_lat
    period_minutes = (
        settings.period_end - settings.period_start
    ).total_seconds() / MINUTE_S
    return cell_totals.join(same_vessel_totals, list(CELL)).select(
        *CELL,
        call_function("div", col("n"), lit(N_DIRECTIONS)).alias("vessel_minutes"),
        n_pairs.alias("n_pairs"),
        try_divide(total_relative_kn, n_pairs).alias("mean_relative_kn"),
        (swept_m2 / area_m2 / period_minutes).alias("expected_passes"),
    )


def _aggregate_pairwise_diffs(
    histograms: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum the pairwise bin differences within each group, per cell and over all directions.

    Returns the value count `n`, the pair count `pairs` and the summed differences `steps`. Each
    value is added once per smaller value and subtracted once per larger one. The window processes
    one row per speed bin, regardless of how many vessel minutes a group has.
    """
    window = Window.partitionBy(*group_cols, "direction")
    count = col("count")
    n_smaller = F.sum(count).over(window.orderBy("step")) - count
    n_total = F.sum(count).over(window)
    contributions = histograms.select(
        *CELL,
        count,
        (count.cast("decimal(18,0)") * (n_total - 1)).alias("partners"),
        (col("step").cast("double") * count * (2 * n_smaller + count - n_total)).alias(
            "steps"
        ),
    )
    return contributions.groupBy(*CELL).agg(
        F.sum(count).alias("n"),
        (F.sum("partners") / 2).alias("pairs"),
        F.sum("steps").alias("steps"),
    )
