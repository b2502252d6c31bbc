"""Detect suspected collisions among episodes and assess each vessel's manoeuvres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    first,
    greatest,
    lit,
    try_divide,
    when,
)

from searoom.functions.columns import evaluate_once, is_true
from searoom.functions.geo import destination, point, signed_angle
from searoom.functions.times import seconds_between
from searoom.operators.encounters import VESSEL_PAIR, build_vessel_windows
from searoom.operators.episodes import (
    EPISODE_KEY,
    STERN_SECTOR_DEG,
    encounter_aftermath,
    is_astern,
    classify_situation,
    get_pre_episode_points,
    join_points_to_windows,
    rescue_responses,
    time_aligned_separation,
)
from searoom.primitives.joins import filter_to_windows
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.units import METRES_PER_SECOND_PER_KNOT


def collision_suspects(
    episodes: DataFrame,
    valid_reports: DataFrame,
    settings: Settings = DEFAULTS,
    contact_m: float = 50.0,
    min_indicators: int = 2,
    max_offset_s: int = 600,
) -> DataFrame:
    """Return episodes with at least `min_indicators` independent collision indicators.

    The minimum reported distance alone is unreliable, since the two reports are seconds apart.
    The indicators are: the vessels were within `contact_m` at the same second, one lost more than
    half its speed, one stopped reporting, and a service craft arrived at the scene.
    """
    margin_s = max_offset_s + settings.interpolation_gap_s
    windows = build_vessel_windows(
        episodes, VESSEL_PAIR, "closest_ts", -margin_s, margin_s
    )
    window_reports = materialize(filter_to_windows(valid_reports, windows))
    outcomes = (
        encounter_aftermath(episodes, window_reports, max_offset_s)
        .groupBy(*EPISODE_KEY)
        .agg(
            *(
                bool_or(col("outcome") == name).alias(name)
                for name in ("slowed", "silent")
            )
        )
    )
    responder_counts = (
        rescue_responses(episodes, valid_reports, settings)
        .groupBy(*EPISODE_KEY)
        .count()
    )
    indicators = {
        "touched": is_true(col("aligned_dist_m") <= contact_m),
        "slowed": col("slowed"),
        "fell_silent": col("silent"),
        "attended": col("count").isNotNull(),
    }
    n_indicators = sum(flag.cast("int") for flag in indicators.values()).alias(
        "n_signs"
    )
    event_cols = [
        *EPISODE_KEY,
        "closest_ts",
        "latitude",
        "longitude",
        "min_dist_m",
        "aligned_dist_m",
    ]
    return (
        episodes.join(
            time_aligned_separation(episodes, window_reports, settings),
            list(EPISODE_KEY),
        )
        .join(outcomes, list(EPISODE_KEY))
        .join(responder_counts, list(EPISODE_KEY), "left")
        .select(
            *event_cols,
            *(flag.alias(name) for name, flag in indicators.items()),
            n_indicators,
        )
        .filter(col("n_signs") >= min_indicators)
    )


def give_way_assessment(
    episodes: DataFrame,
    valid_reports: DataFrame,
    lookback_s: int = 300,
    min_turn_deg: float = 15.0,
    max_speed_ratio: float = 0.75,
) -> DataFrame:
    """Return the `role` under the steering rules and the `action` taken, per episode and vessel.

    The give-way role goes to both vessels when head-on, to the one approaching from astern when
    overtaking, and to the one with the other on its starboard side when crossing. Vessels that
    have each other on the same side are `passing`, and neither has a role. Priority by vessel
    type, such as sail over power, is not considered. The action is the vessel's largest turn in
    the `lookback_s` seconds up to the closest approach, or otherwise a speed reduction.
    """
    is_first = col("mmsi") == col("mmsi_1")
    situation = col("situation")
    bearing_to_other = when(is_first, col("bearing_1")).otherwise(col("bearing_2"))
    bearing_from_other = when(is_first, col("bearing_2")).otherwise(col("bearing_1"))
    must_give_way = (
        (situation == "head_on")
        | is_astern(bearing_from_other)
        | ((situation == "crossing") & _is_to_starboard(bearing_to_other))
    )
    role = (
        when(situation == "unknown", "unknown")
        .when(situation == "passing", "none")
        .when(must_give_way, "give_way")
        .otherwise("stand_on")
    )

    starboard_deg = col("starboard_deg")
    port_deg = col("port_deg")
    action = (
        when(starboard_deg.isNull(), "unknown")
        .when(
            starboard_deg >= greatest(port_deg, lit(min_turn_deg)),
            "turned_to_starboard",
        )
        .when(port_deg >= min_turn_deg, "turned_to_port")
        .when(col("speed_kept") <= max_speed_ratio, "slowed")
        .otherwise("held_on")
    )
    manoeuvres = _measure_manoeuvres(episodes, valid_reports, lookback_s)
    return manoeuvres.join(
        _classify_steering_situations(episodes, valid_reports), list(EPISODE_KEY)
    ).select(
        *manoeuvres.columns, "situation", role.alias("role"), action.alias("action")
    )


def _is_to_starboard(bearing: Column) -> Column:
    return bearing <= STERN_SECTOR_DEG[0]


def _classify_steering_situations(
    episodes: DataFrame, valid_reports: DataFrame
) -> DataFrame:
    """Classify each situation after dead-reckoning the earlier point to the later one's time."""

    def extrapolate(side: str) -> Column:
        elapsed_s = seconds_between(f"{side}.ts", greatest("a.ts", "b.ts"))
        travelled_m = col(f"{side}.sog") * METRES_PER_SECOND_PER_KNOT * elapsed_s
        position = destination(point(side), col(f"{side}.cog"), travelled_m)
        extrapolated = (
            col(side)
            .withField("latitude", position.lat)
            .withField("longitude", position.lon)
        )
        return when(travelled_m > 0, extrapolated).otherwise(col(side))

    bearing_1 = col("bearing_1")
    bearing_2 = col("bearing_2")
    situation = col("situation")
    same_side = (situation == "crossing") & (
        _is_to_starboard(bearing_1) == _is_to_starboard(bearing_2)
    )
    passing = when(same_side | (is_astern(bearing_1) & is_astern(bearing_2)), "passing")
    aligned_cols = evaluate_once(*(extrapolate(side).alias(side) for side in "ab"))
    aligned = get_pre_episode_points(episodes, valid_reports).select(
        *EPISODE_KEY, aligned_cols
    )
    return classify_situation(aligned).withColumn(
        "situation", coalesce(passing, situation)
    )


def _measure_manoeuvres(
    episodes: DataFrame, valid_reports: DataFrame, lookback_s: int
) -> DataFrame:
    """Measure each vessel's deviation from its initial course and speed in the lookback window."""
    events = episodes.select(*EPISODE_KEY, "closest_ts")
    windows = build_vessel_windows(events, VESSEL_PAIR, "closest_ts", -lookback_s, 0)
    vessel_key = [*EPISODE_KEY, "mmsi"]
    baseline_window = Window.partitionBy(*vessel_key).orderBy(col("cog").isNull(), "ts")
    change_cols = {
        "turn": signed_angle(col("cog") - first("cog").over(baseline_window)),
        "kept": try_divide("sog", first("sog").over(baseline_window)),
    }
    return (
        join_points_to_windows(valid_reports, windows, "left")
        .withColumns(change_cols)
        .groupBy(*vessel_key)
        .agg(
            F.max("turn").alias("starboard_deg"),
            F.abs(F.min("turn")).alias("port_deg"),
            F.min("kept").alias("speed_kept"),
        )
    )
