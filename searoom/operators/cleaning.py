"""Clean raw position reports and filter them to ordinary moving traffic.

`clean_positions` runs the full pipeline: `valid_reports` -> `area_positions` ->
`implied_speeds` -> `filter_moving_traffic`. From `implied_speeds` on, rows are
*counted*: duplicate reports are collapsed into one row with a `copies` column. `expand_copies`
restores one row per report.

`scope` lists extra grouping columns, such as a delivery day or an area. Each group is cleaned
independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from searoom.functions import rules
from searoom.functions.columns import (
    all_of,
    evaluate_once,
    finite,
    is_true,
    least_by,
    total,
)
from searoom.functions.geo import distance_nm, grid_cell, knots, point
from searoom.functions.times import parse_report_time, seconds_between, time_bucket
from searoom.primitives.copies import deduplicate_with_counts
from searoom.primitives.joins import lookup_join
from searoom.primitives.sequences import with_neighbours
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize

FIX_COLUMNS = ("ts", "latitude", "longitude")
TEXT_COLUMNS = ("navigational_status", "vessel_name", "ship_type")
# Sort order for a vessel's reports. Only exact duplicates can tie.
REPORT_ORDER = (*FIX_COLUMNS, "sog", "cog", *TEXT_COLUMNS)
REPORT_COLUMNS = ("mmsi", *REPORT_ORDER)


def parse_reports(raw: DataFrame) -> DataFrame:
    """Add the parsed timestamp `ts` and replace NaN and infinity with null. No rows are dropped."""
    numeric_cols = {
        name: finite(name) for name in ("latitude", "longitude", "sog", "cog")
    }
    ts = parse_report_time("ts_text").alias("ts")
    return raw.select("*", evaluate_once(ts)).withColumns(numeric_cols)


def valid_reports(
    raw: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Keep reports that are complete, within the study period and sent by a vessel.

    Returns `REPORT_COLUMNS` plus the raw columns listed in `keep`.
    """
    is_valid = all_of(rules.validity_rules(settings).values())
    return parse_reports(raw).filter(is_valid).select(*REPORT_COLUMNS, *keep)


def area_positions(
    raw: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Keep valid reports inside the search area and add `dist_from_center_nm`."""
    # Filter on raw columns to push the bounding boxes down to the scan and skip parsing distant
    # reports.
    in_area = raw.filter(rules.in_search_area(settings))
    distance = rules.distance_from_center_nm(settings)
    return valid_reports(in_area, settings, keep).withColumn(
        "dist_from_center_nm", distance
    )


def with_implied_speed(df: DataFrame, settings: Settings) -> DataFrame:
    """Replace the `previous` struct with `prev_ts`, `step_nm`, `implied_speed_kn` and `plausible`.

    The speed is 0 if there is no previous report or no time has elapsed.
    """
    step_cols = {
        "prev_ts": col("previous.ts"),
        "step_nm": distance_nm(point("previous"), point()),
    }
    speed = coalesce(knots("step_nm", seconds_between("prev_ts", "ts")), lit(0.0))
    return (
        df.withColumns(step_cols)
        .withColumn("implied_speed_kn", speed)
        .withColumn("plausible", col("implied_speed_kn") <= settings.max_speed_kn)
        .drop("previous")
    )


def implied_speeds(
    positions: DataFrame, settings: Settings = DEFAULTS, scope: Sequence[str] = ()
) -> DataFrame:
    """Return counted reports with the implied speed since the vessel's previous report.

    The previous report is used even if it is itself implausible. Among duplicates, only the first
    is compared with it; the rest are compared with their own fix and form a second row.
    """
    deduplicated = deduplicate_with_counts(positions.select(*scope, *REPORT_COLUMNS))
    copies = col("copies")
    is_first = col("_first")
    first_flags = when(copies > 1, array(lit(True), lit(False))).otherwise(
        array(lit(True))
    )
    with_previous = (
        with_neighbours(
            deduplicated,
            [*scope, "mmsi"],
            REPORT_ORDER,
            FIX_COLUMNS,
            slice_s=settings.slice_s,
        )
        .withColumn("_first", explode(first_flags))
        .withColumn(
            "previous", when(is_first, col("previous")).otherwise(struct(*FIX_COLUMNS))
        )
        .withColumn("copies", when(is_first, 1).otherwise(copies - 1))
        .drop("_first")
    )
    return with_implied_speed(with_previous, settings)


def mean_sog(where: Column | None = None) -> Column:
    """Aggregate the mean speed weighted by `copies`; null if no row matches `where`."""
    return try_divide(total(col("sog") * col("copies"), where), total("copies", where))


def is_moving_vessel(mean_speed: Column, settings: Settings) -> Column:
    """Check whether a mean speed meets the threshold for a moving vessel."""
    # The tolerance stops floating-point summation order from deciding a result at the threshold.
    return is_true(mean_speed >= settings.min_mean_sog - 1e-12)


def drop_idle_vessels(
    counted_reports: DataFrame, settings: Settings = DEFAULTS, scope: Sequence[str] = ()
) -> DataFrame:
    """Drop vessels whose mean speed is below the threshold. The input is read twice."""
    vessel_key = [*scope, "mmsi"]
    mean_speeds = counted_reports.groupBy(*vessel_key).agg(mean_sog().alias("mean_sog"))
    idle_vessels = mean_speeds.filter(
        ~is_moving_vessel(col("mean_sog"), settings)
    ).select(*vessel_key)
    return lookup_join(counted_reports, idle_vessels, vessel_key, "left_anti")


def filter_moving_traffic(
    speeds: DataFrame, settings: Settings = DEFAULTS, scope: Sequence[str] = ()
) -> DataFrame:
    """Filter the counted rows of `implied_speeds` to plausible, ordinary, moving traffic.

    A vessel's mean speed is computed after the status filter, but before its low-speed and
    service craft reports are dropped. The result is backed by files and cheap to read again.
    """
    output_cols = [*scope, *REPORT_COLUMNS, "copies"]
    is_eligible = rules.is_moving(settings) & ~rules.is_service_craft(settings)
    filtered = speeds.filter(col("plausible") & rules.has_allowed_status(settings))
    materialized = materialize(
        filtered.select(*output_cols, is_eligible.alias("_wanted"))
    )
    return (
        drop_idle_vessels(materialized, settings, scope)
        .filter("_wanted")
        .select(*output_cols)
    )


def clean_positions(
    raw: DataFrame, settings: Settings = DEFAULTS, scope: Sequence[str] = ()
) -> DataFrame:
    """Run the full cleaning pipeline on raw reports and return counted rows."""
    speeds = implied_speeds(area_positions(raw, settings, scope), settings, scope)
    return filter_moving_traffic(speeds, settings, scope)


def count_reports(counted_reports: DataFrame) -> int:
    """Return the total number of reports, including duplicates, by summing `copies`."""
    return counted_reports.agg(total("copies")).first()[0]


def with_buckets(positions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the grid cell (`grid_lat`, `grid_lon`) and the `time_bucket` of each position."""
    bucket = time_bucket("ts", settings.bucket_s).alias("time_bucket")
    return positions.select("*", *grid_cell(point(), settings.grid_deg), bucket)


def with_glitch_flag(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `speed_in_kn`, `speed_out_kn` and `glitch` to distinct (mmsi, ts, position) rows.

    A fix is a glitch if both its incoming and outgoing speeds exceed the maximum. Elapsed time is
    clamped to at least one second so that position jumps within the same second are detected.
    """

    def speed_between(start: str | None, end: str | None, neighbour: str) -> Column:
        elapsed_s = greatest(F.abs(seconds_between("ts", f"{neighbour}.ts")), lit(1))
        return knots(distance_nm(point(start), point(end)), elapsed_s)

    speed_cols = {
        "speed_in_kn": speed_between("previous", None, "previous"),
        "speed_out_kn": speed_between(None, "following", "following"),
    }
    exceeds_max_speed = all_of(col(name) > settings.max_speed_kn for name in speed_cols)
    return (
        with_neighbours(
            fixes,
            ["mmsi"],
            FIX_COLUMNS,
            FIX_COLUMNS,
            following=True,
            slice_s=settings.slice_s,
        )
        .withColumns(speed_cols)
        .withColumn("glitch", is_true(exceeds_max_speed))
        .drop("previous", "following")
    )


def two_sided_glitches(
    positions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return fixes whose incoming speed exceeds the maximum.

    The `glitch` flag distinguishes true position outliers from the reports that follow them.
    """
    flagged = with_glitch_flag(
        positions.select("mmsi", *FIX_COLUMNS).distinct(), settings
    )
    return flagged.filter(col("speed_in_kn") > settings.max_speed_kn)


def clean_positions_revised(
    positions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean the output of `area_positions`, returning one row per vessel and second.

    Addresses the limitations of `clean_positions`: it keeps the valid report after a position
    jump and reports with a null status, matches keywords as whole words but drops the entire
    vessel on a match, and treats "not available" sentinel values as missing.
    """
    lenient_settings = replace(
        settings, keep_null_status=True, whole_word_keywords=True
    )
    details = least_by(
        "sog",
        when(rules.is_valid_direction(), col("cog")).alias("cog"),
        *(nullif(name, lit("Unknown")).alias(name) for name in TEXT_COLUMNS),
        where=rules.has_valid_speed() & rules.has_allowed_status(lenient_settings),
    )
    # Keep fixes with no usable report for now: glitch detection needs them to check adjacent fixes.
    fixes = materialize(
        positions.groupBy("mmsi", *FIX_COLUMNS).agg(
            details.alias("details"),
            bool_or(rules.is_service_craft(lenient_settings)).alias("service"),
        )
    )
    service_craft = fixes.filter("service").select("mmsi").distinct()
    flagged = with_glitch_flag(
        lookup_join(fixes, service_craft, ["mmsi"], "left_anti"), settings
    )
    deduplicated = materialize(
        flagged.filter(~col("glitch") & col("details").isNotNull())
        .groupBy("mmsi", "ts")
        .agg(least_by("latitude", "longitude", "details.*").alias("chosen"))
        .select("mmsi", "ts", "chosen.*", lit(1).alias("copies"))
    )
    moving = drop_idle_vessels(deduplicated, settings).filter(rules.is_moving(settings))
    return moving.select(*REPORT_COLUMNS)
