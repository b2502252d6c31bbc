"""Match reported incidents against vessel tracks and detected episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from searoom.functions import rules
from searoom.functions.columns import least_by
from searoom.functions.times import interval_seconds, seconds_between, time_bucket
from searoom.operators.encounters import VESSEL_PAIR, build_vessel_windows
from searoom.operators.episodes import join_points_to_windows
from searoom.primitives.joins import filter_to_windows, window_join
from searoom.settings import DEFAULTS, Settings

INCIDENT_VESSELS = ("mmsi_a", "mmsi_b")

# Miss reasons, indexed by the number of stages (valid, in the area, clean) both vessels passed.
MISS_REASONS = ("not_heard", "outside_area", "cleaned_away", "no_encounter")


def build_incident_windows(incidents: DataFrame, margin_s: int) -> DataFrame:
    """Build a time window around each incident for each distinct vessel involved."""
    events = incidents.select("incident_id", *INCIDENT_VESSELS, "event_ts")
    return build_vessel_windows(
        events, INCIDENT_VESSELS, "event_ts", -margin_s, margin_s
    )


def filter_complete_incidents(incidents: DataFrame) -> DataFrame:
    """Keep incidents with a timestamp and two distinct vessels, adding `mmsi_1` < `mmsi_2`."""
    is_complete = (col("mmsi_a") != col("mmsi_b")) & col("event_ts").isNotNull()
    ordered_pair = {
        "mmsi_1": least(*INCIDENT_VESSELS),
        "mmsi_2": greatest(*INCIDENT_VESSELS),
    }
    return incidents.filter(is_complete).withColumns(ordered_pair)


def incident_tracks(
    incidents: DataFrame, valid: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return track points around each incident for its vessels, even when slow or drifting."""
    windows = build_incident_windows(incidents, settings.track_window_s)
    offset = seconds_between("event_ts", "ts").cast("int").alias("offset_s")
    return join_points_to_windows(valid, windows).select(
        "incident_id", "mmsi", "ts", offset, "latitude", "longitude", "sog", "cog"
    )


def incident_match_check(
    incidents: DataFrame,
    episodes: DataFrame,
    valid: DataFrame,
    clean: DataFrame,
    settings: Settings = DEFAULTS,
    tolerance_s: int = 600,
) -> DataFrame:
    """Return each incident's matching episode, or the pipeline stage at which it was missed."""
    complete_incidents = filter_complete_incidents(incidents)
    miss_reason = get(array(*map(lit, MISS_REASONS)), col("stages_passed"))
    outcome = coalesce(
        when(col("match").isNotNull(), "found"), miss_reason, lit("incomplete")
    )
    stages = _count_stages_passed(
        build_incident_windows(complete_incidents, tolerance_s), valid, clean, settings
    )
    return (
        incidents.select("incident_id")
        .join(
            _find_nearest_episode(complete_incidents, episodes, tolerance_s),
            "incident_id",
            "left",
        )
        .join(stages, "incident_id", "left")
        .select(
            "incident_id",
            outcome.alias("outcome"),
            "match.closest_ts",
            "match.min_dist_m",
        )
    )


def _find_nearest_episode(
    complete_incidents: DataFrame, episodes: DataFrame, tolerance_s: int
) -> DataFrame:
    event_bucket = time_bucket("event_ts", tolerance_s)
    search_buckets = explode(sequence(event_bucket - 1, event_bucket + 1)).alias(
        "period"
    )
    bucketed_episodes = episodes.withColumn(
        "period", time_bucket("closest_ts", tolerance_s)
    )
    time_diff = F.abs(col("closest_ts") - col("event_ts"))
    return (
        complete_incidents.select(
            "incident_id", *VESSEL_PAIR, "event_ts", search_buckets
        )
        .join(bucketed_episodes, [*VESSEL_PAIR, "period"])
        .filter(time_diff <= interval_seconds(tolerance_s))
        .groupBy("incident_id")
        .agg(least_by(time_diff, "closest_ts", "min_dist_m").alias("match"))
    )


def _count_stages_passed(
    windows: DataFrame, valid: DataFrame, clean: DataFrame, settings: Settings
) -> DataFrame:
    """Count stages passed per incident: the max over a vessel's reports, then min over vessels."""
    in_area = rules.in_search_area(settings)
    valid_stages = valid.select(
        "mmsi", "ts", when(in_area, 2).otherwise(1).alias("stages")
    )
    all_stages = valid_stages.unionByName(
        clean.select("mmsi", "ts", lit(3).alias("stages"))
    )
    per_second = (
        filter_to_windows(all_stages, windows)
        .groupBy("mmsi", "ts")
        .agg(F.max("stages").alias("stages"))
    )
    return (
        window_join(windows, per_second, "left")
        .groupBy("incident_id", "mmsi")
        .agg(coalesce(F.max("stages"), lit(0)).alias("stages"))
        .groupBy("incident_id")
        .agg(F.min("stages").alias("stages_passed"))
    )
