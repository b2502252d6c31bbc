"""Build movement features for classifying vessel types, activities and incidents.

Features use only times, positions, speeds and courses, never text or id values. Each public
function returns an `Examples` dataset that can be used for training or scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    hour,
    hypot,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from searoom.functions.geo import vector_from_course, course_difference
from searoom.functions.times import floor_time, seconds_between
from searoom.models.classifier import Classifier
from searoom.operators.episodes import find_closest_aligned_second
from searoom.operators.incidents import (
    filter_complete_incidents,
    build_incident_windows,
)
from searoom.operators.tracks import track_points
from searoom.operators.vessels import vessel_register
from searoom.primitives.joins import filter_to_windows, window_join
from searoom.primitives.sequences import with_near_neighbours
from searoom.settings import DEFAULTS, FISHING_STATUS, Settings
from searoom.sources.scratch import materialize
from searoom.units import HOUR_S

DANGEROUS_LABELS = ("collision", "near_miss")
SPEED_STEPS_KN = (2, 5, 8, 11, 14, 17, 22)


@dataclass(frozen=True)
class Examples:
    """A dataset with feature columns and a label column, which is null for unlabelled rows."""

    rows: DataFrame
    features: Sequence[str]
    label: str

    def learn(self, condition: Column) -> Classifier:
        """Train a classifier on the labelled rows that match `condition`."""
        return Classifier.fit(self.rows.filter(condition), self.features, self.label)


def ship_type_examples(reports: DataFrame, settings: Settings = DEFAULTS) -> Examples:
    """Build one example per vessel, labelled with its last reported type (`known_type`)."""
    features = _movement_features(settings) | {
        "lat_spread": stddev_pop("latitude"),
        "lon_spread": stddev_pop("longitude"),
        "mean_lat": avg("latitude"),
        "mean_lon": avg("longitude"),
        "daytime_share": _fraction_true(hour("ts").between(7, 17)),
    }
    vessels = (
        _with_motion_deltas(track_points(reports), settings)
        .groupBy("mmsi")
        .agg(*_alias_columns(features))
    )
    types = vessel_register(reports).select(
        "mmsi", col("ship_type").alias("known_type")
    )
    return Examples(
        materialize(vessels.join(types, "mmsi")), list(features), "known_type"
    )


def fishing_examples(reports: DataFrame, settings: Settings = DEFAULTS) -> Examples:
    """Build one example per vessel and hour, labelled by majority status (`reported_fishing`)."""
    features = _movement_features(settings)
    is_fishing = count_if(col("navigational_status") == FISHING_STATUS) * 2 > count("*")
    vessel_hours = (
        _with_motion_deltas(
            track_points(reports, through="navigational_status"), settings
        )
        .groupBy("mmsi", floor_time("ts", HOUR_S).alias("hour_ts"))
        .agg(is_fishing.alias("reported_fishing"), *_alias_columns(features))
    )
    return Examples(materialize(vessel_hours), list(features), "reported_fishing")


def incident_examples(
    incidents: DataFrame,
    reports: DataFrame,
    settings: Settings = DEFAULTS,
    margin_s: int = 240,
) -> Examples:
    """Build one example per timestamped incident, labelled by its verdict (`dangerous`).

    Reported times are inexact, so the event is assumed to fall within `margin_s` of `event_ts`.
    The vessels' behaviour before and after it is computed from the rest of the track window.
    """
    timestamped = incidents.filter(col("event_ts").isNotNull())
    windows = build_incident_windows(timestamped, settings.track_window_s)
    window_reports = materialize(filter_to_windows(reports, windows))

    offset = seconds_between("event_ts", "ts")
    sog = col("sog")
    sog_before = avg(when(offset < -margin_s, sog))
    sog_after = avg(when(offset > margin_s, sog))
    vessel_aggs = {
        "sog_before": sog_before,
        "speed_kept": try_divide(coalesce(sog_after, lit(0.0)), sog_before),
        "reports_kept": try_divide(
            count_if(offset > margin_s), count_if(offset < -margin_s)
        ),
        "hardest_turn": F.max(when(F.abs(offset) <= margin_s, col("turn"))),
        "hardest_braking": F.max(when(F.abs(offset) <= margin_s, -col("speed_change"))),
    }
    # Take the min and max over both vessels so the features don't depend on vessel order.
    pair_aggs = {
        f"{agg.__name__}_{name}": agg(name)
        for name in vessel_aggs
        for agg in (F.min, F.max)
    }
    behaviour = (
        window_join(
            windows, _with_motion_deltas(track_points(window_reports), settings)
        )
        .groupBy("incident_id", "mmsi")
        .agg(*_alias_columns(vessel_aggs))
        .groupBy("incident_id")
        .agg(*_alias_columns(pair_aggs))
    )
    separation = find_closest_aligned_second(
        filter_complete_incidents(timestamped),
        ["incident_id"],
        "event_ts",
        window_reports,
        settings,
        margin_s,
    )
    proximity = coalesce(1 / (1 + col("aligned_dist_m")), lit(0.0))
    is_dangerous = col("verdict").isin(*DANGEROUS_LABELS)
    examples = (
        timestamped.select("incident_id", "event_ts", is_dangerous.alias("dangerous"))
        .join(behaviour, "incident_id", "left")
        .join(separation, "incident_id", "left")
        .withColumn("nearness", proximity)
    )
    return Examples(materialize(examples), ["nearness", *pair_aggs], "dangerous")


def _with_motion_deltas(points: DataFrame, settings: Settings) -> DataFrame:
    """Add `gap_s`, `turn` and `speed_change` relative to the previous point, if it is recent."""
    # Course is unreliable when a vessel is nearly stationary.
    has_reliable_course = least("sog", "previous.sog") >= settings.min_mean_sog
    deltas = {
        "gap_s": seconds_between("previous.ts", "ts"),
        "turn": when(has_reliable_course, course_difference("previous.cog", "cog")),
        "speed_change": col("sog") - col("previous.sog"),
    }
    with_previous = with_near_neighbours(
        points, ["sog", "cog"], settings.interpolation_gap_s
    )
    return with_previous.withColumns(deltas).drop("previous")


def _movement_features(settings: Settings) -> dict[str, Column]:
    """Return aggregates over `_with_motion_deltas` output. All support partial aggregation."""
    is_moving = col("sog") >= settings.min_row_sog
    speed = when(is_moving, col("sog"))
    direction = vector_from_course(when(is_moving, 1.0), "cog")
    return {
        "moving_share": _fraction_true(is_moving),
        "mean_speed": avg(speed),
        "speed_spread": stddev_pop(speed),
        "top_speed": F.max("sog"),
        **{
            f"share_above_{step}_kn": _fraction_true(speed > step)
            for step in SPEED_STEPS_KN
        },
        "mean_speed_change": avg(F.abs("speed_change")),
        "mean_turn": avg("turn"),
        "turning_share": _fraction_true(col("turn") > 15),
        "straightness": hypot(avg(direction.east), avg(direction.north)),
        "mean_gap_s": avg(when(is_moving, col("gap_s"))),
    }


def _fraction_true(condition: Column) -> Column:
    return avg(condition.cast("int"))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
