"""Vessel proximity analyses: nearest neighbours, closest point of approach and parallel sailing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, try_divide

from searoom.functions import rules
from searoom.functions.columns import evaluate_once, greatest_by, least_by
from searoom.functions.geo import Vector, plane_offset_m, point, velocity
from searoom.functions.times import floor_time, seconds_between
from searoom.operators.cleaning import FIX_COLUMNS
from searoom.operators.encounters import (
    VESSEL_PAIR,
    is_encounter_eligible,
    flatten_pairs,
    select_motion_columns,
    on_differing_courses,
)
from searoom.primitives.proximity import find_close_pairs, distance_join
from searoom.primitives.sequences import as_span, sessionize
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.units import METRES_PER_NM, MINUTE_S

# Upper bound on the ratio of great-circle to planar distance at ranges of about a mile.
PLANAR_MARGIN_FACTOR = 1.01


def get_last_fix_per_minute(reports: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each vessel's last fix per minute, materialized for use in a self-join."""
    minute = floor_time("ts", MINUTE_S).alias("minute_ts")
    latest = reports.groupBy("mmsi", minute).agg(
        greatest_by(*FIX_COLUMNS, *extra_cols).alias("latest")
    )
    return materialize(latest.select("mmsi", "minute_ts", "latest.*"))


def nearest_vessel_per_minute(
    clean: DataFrame, radius_m: float = METRES_PER_NM
) -> DataFrame:
    """Return the neighbour count and nearest neighbour within `radius_m` per vessel and minute."""
    positions = get_last_fix_per_minute(clean).drop("ts")
    # Every position matches itself, which retains vessels with no neighbours without an outer join.
    is_neighbour = col("a.mmsi") != col("b.mmsi")
    nearest = least_by(
        col("dist_m").alias("nearest_m"),
        col("b.mmsi").alias("nearest_mmsi"),
        where=is_neighbour,
    )
    return (
        distance_join(positions, positions, ["minute_ts"], radius_m)
        .groupBy("a.mmsi", "minute_ts")
        .agg(count_if(is_neighbour).alias("n_neighbours"), nearest.alias("nearest"))
        .select(
            "mmsi",
            "minute_ts",
            "n_neighbours",
            "nearest.nearest_mmsi",
            "nearest.nearest_m",
        )
    )


def closest_point_of_approach(
    clean: DataFrame,
    settings: Settings = DEFAULTS,
    radius_m: float = METRES_PER_NM,
    horizon_s: int = 600,
) -> DataFrame:
    """Find nearby vessel pairs that will pass closely within `horizon_s` at constant velocity.

    `ts` is the time of the later report, `range_m` the distance at that time, `tcpa_s` the time to
    the closest point of approach (CPA) and `cpa_m` the distance at the CPA.
    """
    under_way = clean.filter(rules.is_under_way(settings) & rules.is_valid_direction())
    latest = get_last_fix_per_minute(under_way, "sog", "cog")
    pairs = distance_join(
        latest, latest, ["minute_ts"], radius_m * PLANAR_MARGIN_FACTOR, ascending="mmsi"
    )
    ts = greatest("a.ts", "b.ts")
    reported_offset = plane_offset_m(point("a"), point("b"))
    aligned_offset = reported_offset.plus(
        velocity("b"), seconds_between("b.ts", ts)
    ).plus(velocity("a"), -seconds_between("a.ts", ts))
    relative_motion = pairs.filter(reported_offset.length() <= radius_m).select(
        col("a.mmsi").alias("mmsi_1"),
        col("b.mmsi").alias("mmsi_2"),
        ts.alias("ts"),
        evaluate_once(
            aligned_offset.packed().alias("offset"),
            velocity("b").plus(velocity("a"), -1.0).packed().alias("drift"),
        ),
    )

    offset = Vector.of("offset")
    rel_vel = Vector.of("drift")
    tcpa = col("tcpa_s")
    return (
        relative_motion.withColumn("range_m", offset.length())
        .withColumn("tcpa_s", try_divide(-offset.dot(rel_vel), rel_vel.dot(rel_vel)))
        .withColumn("cpa_m", offset.plus(rel_vel, tcpa).length())
        .filter(
            (tcpa > 0) & (tcpa <= horizon_s) & (col("cpa_m") <= settings.max_dist_m)
        )
        .drop("offset", "drift")
    )


def parallel_sailing_spells(
    clean: DataFrame,
    settings: Settings = DEFAULTS,
    max_gap_minutes: int = 3,
    min_minutes: int = 10,
) -> DataFrame:
    """Find periods in which two vessels stay close on nearly the same course.

    Typical cases are tows, escorts and slow overtaking.
    """
    under_way = select_motion_columns(clean).filter(
        is_encounter_eligible(settings) & rules.is_valid_direction()
    )
    pair_minutes = (
        flatten_pairs(find_close_pairs(under_way, settings.max_dist_m, MINUTE_S))
        .filter(~on_differing_courses(settings))
        .groupBy(*VESSEL_PAIR, floor_time("time_1", MINUTE_S).alias("minute"))
        .agg(F.min("dist_m").alias("min_dist_m"))
        .select(
            *VESSEL_PAIR, *as_span("minute"), lit(1).alias("n_minutes"), "min_dist_m"
        )
    )
    measures = {"n_minutes": F.sum, "min_dist_m": F.min}
    return (
        sessionize(pair_minutes, VESSEL_PAIR, max_gap_minutes * MINUTE_S, measures)
        .filter(col("n_minutes") >= min_minutes)
        .withColumnsRenamed({"start_ts": "first_minute", "end_ts": "last_minute"})
        .drop("session_no")
    )
