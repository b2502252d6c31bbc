"""Find and rank pairs of reports in which two vessels are in close proximity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    pmod,
    size,
    when,
)

from searoom.functions.columns import least_by
from searoom.functions.geo import course_difference
from searoom.functions.times import (
    epoch_seconds,
    floor_time,
    timestamp_literal,
    interval_seconds,
    seconds_between,
    time_bucket,
)
from searoom.primitives.joins import filter_to_windows
from searoom.primitives.proximity import find_close_pairs
from searoom.primitives.ranks import top_k_rows
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize

VESSEL_PAIR = ("mmsi_1", "mmsi_2")
CANDIDATE_KEY = (*VESSEL_PAIR, "time_1", "time_2")
CANDIDATE_RANK_ORDER = ("dist_m", *CANDIDATE_KEY)
# Candidate columns, in the order used by the top-encounters file.
CANDIDATE_COLUMNS = (
    "mmsi_1",
    "mmsi_2",
    "vessel_1",
    "vessel_2",
    "time_bucket",
    "time_1",
    "time_2",
    "lat_1",
    "lon_1",
    "lat_2",
    "lon_2",
    "course_diff",
    "dist_m",
    "sog_1",
    "sog_2",
)
PAIR_POSITIONS = ("lat_1", "lon_1", "lat_2", "lon_2")

# Maps each report column to its prefix in a flattened pair; the suffix is `_1` or `_2`.
_PAIR_COLUMN_PREFIXES = {
    "mmsi": "mmsi",
    "vessel_name": "vessel",
    "ts": "time",
    "latitude": "lat",
    "longitude": "lon",
    "sog": "sog",
}


def flatten_pairs(pairs: DataFrame) -> DataFrame:
    """Flatten the `a` and `b` structs into `mmsi_1`, `time_2` and so on, and add `course_diff`."""
    struct_fields = pairs.schema["a"].dataType.names
    flattened_cols = [
        col(f"{struct}.{field}").alias(f"{prefix}_{side}")
        for struct, side in (("a", 1), ("b", 2))
        for field, prefix in _PAIR_COLUMN_PREFIXES.items()
        if field in struct_fields
    ]
    return pairs.select(
        "*", *flattened_cols, course_difference("a.cog", "b.cog").alias("course_diff")
    )


def is_encounter_eligible(settings: Settings) -> Column:
    """Check that a report shows a vessel under way with a known course. Applied before pairing."""
    return (col("sog") >= settings.under_way_sog) & col("cog").isNotNull()


def on_differing_courses(settings: Settings) -> Column:
    """Check that a pair's courses differ enough to rule out vessels sailing in parallel."""
    return col("course_diff") >= settings.min_course_diff


def find_encounter_pairs(
    reports: DataFrame,
    settings: Settings = DEFAULTS,
    scope: Sequence[str] = (),
    tolerance_s: int | None = None,
) -> DataFrame:
    """Find all report pairs where two vessels are close, under way and on differing courses."""
    eligible = reports.filter(is_encounter_eligible(settings))
    pairs = find_close_pairs(
        eligible, settings.max_dist_m, settings.bucket_s, scope, tolerance_s
    )
    return flatten_pairs(pairs).filter(on_differing_courses(settings))


def select_motion_columns(reports: DataFrame, *extra_cols: str) -> DataFrame:
    """Prune reports to the columns needed by the pair search, plus `extra_cols`."""
    return reports.select(
        "mmsi", "ts", "latitude", "longitude", "sog", "cog", *extra_cols
    )


def find_candidates(
    clean_reports: DataFrame, settings: Settings = DEFAULTS, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the closest qualifying report pair for each vessel pair and pair of timestamps."""
    nearest = least_by(
        "dist_m",
        *PAIR_POSITIONS,
        "course_diff",
        "sog_1",
        "sog_2",
        "vessel_1",
        "vessel_2",
    )
    return (
        find_encounter_pairs(
            select_motion_columns(clean_reports, "vessel_name", *scope), settings, scope
        )
        .groupBy(*scope, *CANDIDATE_KEY)
        .agg(nearest.alias("nearest"))
        .select(
            "*",
            "nearest.*",
            time_bucket("time_1", settings.bucket_s).alias("time_bucket"),
        )
        .select(*scope, *CANDIDATE_COLUMNS)
    )


def aggregate_candidates_by_bucket(
    clean_reports: DataFrame, settings: Settings = DEFAULTS, scope: Sequence[str] = ()
) -> DataFrame:
    """Return `n_candidates` and the minimum `dist_m` per `time_bucket` of `find_candidates`.

    The candidate count grows quadratically with traffic, so candidates are pre-aggregated within
    their partition and only one narrow row per vessel pair and bucket is shuffled.
    """
    bucket_s = settings.bucket_s
    offset_1, offset_2 = (
        pmod(epoch_seconds(ts), lit(bucket_s)) for ts in ("time_1", "time_2")
    )
    n_time_pairs = size(collect_set(offset_1 * bucket_s + offset_2))
    return (
        find_encounter_pairs(
            select_motion_columns(clean_reports, *scope), settings, scope
        )
        .groupBy(
            *scope, time_bucket("time_1", bucket_s).alias("time_bucket"), *VESSEL_PAIR
        )
        .agg(n_time_pairs.alias("n_candidates"), F.min("dist_m").alias("dist_m"))
        .groupBy(*scope, "time_bucket")
        .agg(
            F.sum("n_candidates").alias("n_candidates"), F.min("dist_m").alias("dist_m")
        )
    )


def top_encounters(
    candidates: DataFrame, k: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` closest candidates with `rank_no`, breaking ties by MMSI and timestamp."""
    return top_k_rows(candidates, CANDIDATE_RANK_ORDER, k, scope)


def midpoint(first_col: str, second_col: str) -> Column:
    """Return the arithmetic mean of two coordinate columns, used as the encounter location."""
    return (col(first_col) + col(second_col)) / 2


def closest_encounter(candidates: DataFrame) -> DataFrame:
    """Return the closest candidate as an event between vessels A and B; empty if there is none."""
    return candidates_to_events(candidates.orderBy(*CANDIDATE_RANK_ORDER).limit(1))


def candidates_to_events(candidates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert candidates to events between vessels A and B, located at their midpoint."""
    return candidates.select(
        *keep,
        col("mmsi_1").alias("mmsi_a"),
        col("mmsi_2").alias("mmsi_b"),
        col("vessel_1").alias("name_a"),
        col("vessel_2").alias("name_b"),
        col("time_1").alias("ts_a"),
        col("time_2").alias("ts_b"),
        col("lat_1").alias("lat_a"),
        col("lon_1").alias("lon_a"),
        col("lat_2").alias("lat_b"),
        col("lon_2").alias("lon_b"),
        "dist_m",
        midpoint("lat_1", "lat_2").alias("event_lat"),
        midpoint("lon_1", "lon_2").alias("event_lon"),
    )


def build_vessel_windows(
    events: DataFrame, vessel_cols: Sequence[str], ts_col: str, from_s: int, to_s: int
) -> DataFrame:
    """Explode each event into one row per distinct `mmsi`, with a window relative to `ts_col`."""
    return events.select(
        "*",
        explode(array_distinct(array(*vessel_cols))).alias("mmsi"),
        (col(ts_col) + interval_seconds(from_s)).alias("from_ts"),
        (col(ts_col) + interval_seconds(to_s)).alias("to_ts"),
    )


def extract_tracks(
    positions: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return both vessels' positions around each event's `ts_a`. Positions need not be cleaned."""
    max_offset_s = settings.track_window_s
    windows = build_vessel_windows(
        events, ["mmsi_a", "mmsi_b"], "ts_a", -max_offset_s, max_offset_s
    )
    return filter_to_windows(positions, windows)


def extract_event_tracks(
    positions: DataFrame, event: Row | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract one event's tracks like `extract_tracks`, using literals for predicate pushdown."""
    if event is None:
        return positions.limit(0)
    max_offset = timedelta(seconds=settings.track_window_s)
    in_window = col("ts").between(
        timestamp_literal(event.ts_a - max_offset),
        timestamp_literal(event.ts_a + max_offset),
    )
    return positions.filter(col("mmsi").isin(event.mmsi_a, event.mmsi_b) & in_window)


def aggregate_vessel_pairs(
    candidates: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the closest candidate and the total candidate count for each vessel pair."""
    closest = least_by(
        "dist_m", col("time_1").alias("event_ts"), "time_2", "vessel_1", "vessel_2"
    )
    closest_cols = [
        f"closest.{name}" for name in ("vessel_1", "vessel_2", "event_ts", "dist_m")
    ]
    return (
        candidates.groupBy(*scope, *VESSEL_PAIR)
        .agg(closest.alias("closest"), count("*").alias("n_candidates"))
        .select(*scope, *VESSEL_PAIR, *closest_cols, "n_candidates")
    )


def top_vessel_pairs(candidates: DataFrame, k: int) -> DataFrame:
    """Return the `k` closest distinct vessel pairs, so no one encounter dominates the ranking."""
    return top_k_rows(aggregate_vessel_pairs(candidates), ["dist_m", *VESSEL_PAIR], k)


def encounters_within_tolerance(
    clean_reports: DataFrame, settings: Settings = DEFAULTS, tolerance_s: int = 60
) -> DataFrame:
    """Find candidates whose reports are at most `tolerance_s` apart, ignoring bucket boundaries."""
    buckets = [time_bucket(ts, settings.bucket_s) for ts in ("time_1", "time_2")]
    return (
        find_encounter_pairs(
            select_motion_columns(clean_reports), settings, tolerance_s=tolerance_s
        )
        .groupBy(*CANDIDATE_KEY)
        .agg(
            seconds_between("time_1", "time_2").cast("int").alias("gap_s"),
            (buckets[0] == buckets[1]).alias("same_minute"),
            F.min("dist_m").alias("dist_m"),
        )
    )


def minute_edge_misses(candidates: DataFrame) -> DataFrame:
    """Summarize the candidates that the same-minute rule misses for each vessel pair.

    Expects the output of `encounters_within_tolerance`.
    """
    same_minute = col("same_minute")
    effect = (
        when(col("n_same_minute") == 0, "missed")
        .when(col("min_across_m") < col("min_same_minute_m"), "closer")
        .otherwise("none")
    )
    return (
        candidates.groupBy(*VESSEL_PAIR)
        .agg(
            count_if(~same_minute).alias("n_across"),
            count_if(same_minute).alias("n_same_minute"),
            F.min(when(~same_minute, col("dist_m"))).alias("min_across_m"),
            F.min(when(same_minute, col("dist_m"))).alias("min_same_minute_m"),
        )
        .filter(col("n_across") > 0)
        .withColumn("effect", effect)
    )


def aggregate_encounters_by_minute(
    points: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count and minimum distance of qualifying pairs per vessel pair and minute."""
    minute = floor_time("time_1", settings.bucket_s).alias("minute_ts")
    return (
        find_encounter_pairs(
            materialize(
                select_motion_columns(points).filter(is_encounter_eligible(settings))
            ),
            settings,
        )
        .groupBy(*VESSEL_PAIR, minute)
        .agg(count("*").alias("n_pairs"), F.min("dist_m").alias("min_dist_m"))
    )
