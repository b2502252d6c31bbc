"""Sessionize encounter candidates into episodes and analyse the vessel activity around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from searoom.functions import rules
from searoom.functions.columns import any_of, evaluate_once, greatest_by
from searoom.functions.geo import distance_m, initial_bearing, point
from searoom.functions.times import (
    epoch_seconds,
    from_epoch_seconds,
    seconds_between,
    time_bucket,
)
from searoom.operators.encounters import VESSEL_PAIR, midpoint, build_vessel_windows
from searoom.operators.tracks import (
    POSITION_COLUMNS,
    explode_range,
    position_on_leg,
    build_track_legs,
    track_points,
)
from searoom.primitives.joins import lookup_join, filter_to_windows, window_join
from searoom.primitives.proximity import distance_join
from searoom.primitives.ranks import top_k_rows
from searoom.primitives.sequences import as_span, sessionize
from searoom.settings import DEFAULTS, Settings
from searoom.units import HOUR_S, METRES_PER_NM

EPISODE_KEY = (*VESSEL_PAIR, "start_ts")

# Relative bearings from the collision regulations: the stern light's sector, and nearly ahead.
STERN_SECTOR_DEG = (112.5, 247.5)
BOW_SECTOR_DEG = 10.0

# Distance bands for review sampling, with their inclusive upper bounds in metres.
DISTANCE_BANDS = {"very_close": 50.0, "close": 150.0, "passing": float("inf")}


def encounter_episodes(
    candidates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each vessel pair's candidates into episodes with start, end and closest approach.

    The other functions in this module read episodes more than once; `materialize` them first.
    """
    closest = struct(
        col("dist_m").alias("min_dist_m"),
        col("time_1").alias("closest_ts"),
        "time_2",
        midpoint("lat_1", "lat_2").alias("latitude"),
        midpoint("lon_1", "lon_2").alias("longitude"),
        "course_diff",
    )
    spans = candidates.select(
        *VESSEL_PAIR,
        *as_span("time_1"),
        lit(1).alias("n_candidates"),
        closest.alias("closest"),
    )
    aggregations = {"n_candidates": F.sum, "closest": F.min}
    episodes = sessionize(spans, VESSEL_PAIR, settings.episode_gap_s, aggregations)
    return episodes.select(*EPISODE_KEY, "end_ts", "n_candidates", "closest.*").drop(
        "time_2"
    )


def join_points_to_windows(
    valid_reports: DataFrame,
    windows: DataFrame,
    how: str = "inner",
    through: str = "cog",
) -> DataFrame:
    """Join windows to their track points, filtering reports first to avoid building unused ones."""
    return window_join(
        windows, track_points(filter_to_windows(valid_reports, windows), through), how
    )


def _is_vessel(side: int) -> Column:
    return col("mmsi") == col(f"mmsi_{side}")


def time_aligned_separation(
    episodes: DataFrame,
    valid_reports: DataFrame,
    settings: Settings = DEFAULTS,
    max_offset_s: int = 120,
) -> DataFrame:
    """Compute each episode's minimum separation from positions interpolated to the same second.

    A candidate compares reports up to a minute apart, enough time to sail hundreds of metres.
    """
    separations = find_closest_aligned_second(
        episodes, EPISODE_KEY, "closest_ts", valid_reports, settings, max_offset_s
    )
    return episodes.join(separations, list(EPISODE_KEY), "left").select(
        *EPISODE_KEY,
        col("min_dist_m").alias("reported_dist_m"),
        coalesce("n_seconds", lit(0)).alias("n_seconds"),
        "aligned_ts",
        "aligned_dist_m",
    )


def find_closest_aligned_second(
    events: DataFrame,
    key_cols: Sequence[str],
    ts_col: str,
    valid_reports: DataFrame,
    settings: Settings,
    max_offset_s: int,
    tie_tolerance_m: float = 0.001,
) -> DataFrame:
    """Find the second within `max_offset_s` of each event when `mmsi_1` and `mmsi_2` are closest.

    Returns `key_cols`, `n_seconds` (the number of seconds with both positions known),
    `aligned_ts` and `aligned_dist_m`. Events with no such second are omitted.
    """
    margin_s = max_offset_s + settings.interpolation_gap_s
    event_times = events.select(
        *dict.fromkeys([*key_cols, *VESSEL_PAIR, ts_col]),
        epoch_seconds(ts_col).alias("at"),
    )
    windows = build_vessel_windows(
        event_times, VESSEL_PAIR, ts_col, -margin_s, margin_s
    )
    legs = build_track_legs(
        track_points(filter_to_windows(valid_reports, windows), "longitude"), settings
    )
    seconds_in_window = explode_range(
        greatest("first_second", col("at") - max_offset_s),
        least("last_second", col("at") + max_offset_s),
    )
    positions = (
        window_join(windows, legs)
        .withColumn("second", seconds_in_window)
        .select(
            *key_cols,
            "second",
            _is_vessel(1).alias("is_first"),
            *position_on_leg(col("second")),
        )
    )

    def get_position(side_filter: Column) -> Column:
        return struct(
            *(
                F.max(when(side_filter, col(name))).alias(name)
                for name in POSITION_COLUMNS
            )
        )

    # An event has at most two rows per second of its window, so repartition by event key once and
    # reuse that partitioning for every step.
    distances = (
        positions.repartition(*key_cols)
        .groupBy(*key_cols, "second")
        .agg(
            get_position(col("is_first")).alias("a"),
            get_position(~col("is_first")).alias("b"),
        )
        .filter(col("a.latitude").isNotNull() & col("b.latitude").isNotNull())
        .select(*key_cols, "second", distance_m(point("a"), point("b")).alias("dist_m"))
        .withColumn("least_m", F.min("dist_m").over(Window.partitionBy(*key_cols)))
    )
    second_at_min_dist = when(
        col("dist_m") <= col("least_m") + tie_tolerance_m, col("second")
    )
    return distances.groupBy(*key_cols).agg(
        count("*").cast("int").alias("n_seconds"),
        from_epoch_seconds(F.min(second_at_min_dist)).alias("aligned_ts"),
        F.min("dist_m").alias("aligned_dist_m"),
    )


def encounter_aftermath(
    episodes: DataFrame,
    valid_reports: DataFrame,
    max_offset_s: int = 600,
    settling_time_s: int = 120,
) -> DataFrame:
    """Classify each vessel per episode: stopped reporting, slowed below half speed or continued."""
    events = episodes.select(*EPISODE_KEY, "closest_ts")
    windows = build_vessel_windows(
        events, VESSEL_PAIR, "closest_ts", -max_offset_s, max_offset_s
    )
    offset_s = seconds_between("closest_ts", "ts")
    sog_before = when(offset_s < 0, col("sog"))
    sog_after = when(offset_s > settling_time_s, col("sog"))
    outcome = (
        when(col("n_after") == 0, "silent")
        .when(col("sog_after") < col("sog_before") / 2, "slowed")
        .otherwise("carried_on")
    )
    return (
        join_points_to_windows(valid_reports, windows, "left", through="sog")
        .groupBy(*EPISODE_KEY, "mmsi")
        .agg(
            count(sog_before).alias("n_before"),
            avg(sog_before).alias("sog_before"),
            count(sog_after).alias("n_after"),
            avg(sog_after).alias("sog_after"),
        )
        .withColumn("outcome", outcome)
    )


def is_astern(bearing: Column) -> Column:
    """Check whether a relative bearing lies in the stern light's sector."""
    return (bearing > STERN_SECTOR_DEG[0]) & (bearing < STERN_SECTOR_DEG[1])


def encounter_geometry(episodes: DataFrame, valid_reports: DataFrame) -> DataFrame:
    """Classify episodes as head-on, crossing or overtaking from pre-episode relative bearings."""
    return classify_situation(get_pre_episode_points(episodes, valid_reports))


def get_pre_episode_points(
    episodes: DataFrame,
    valid_reports: DataFrame,
    max_lookback_s: int = 600,
    min_lookback_s: int = 60,
) -> DataFrame:
    """Return each vessel's latest pre-episode point with a known course, as structs `a` and `b`."""
    windows = build_vessel_windows(
        episodes.select(*EPISODE_KEY),
        VESSEL_PAIR,
        "start_ts",
        -max_lookback_s,
        -min_lookback_s,
    )

    def get_latest_point(side: int) -> Column:
        has_course = _is_vessel(side) & col("cog").isNotNull()
        return greatest_by("ts", *POSITION_COLUMNS, "cog", "sog", where=has_course)

    points = join_points_to_windows(valid_reports, windows, "left")
    return points.groupBy(*EPISODE_KEY).agg(
        get_latest_point(1).alias("a"), get_latest_point(2).alias("b")
    )


def classify_situation(point_pairs: DataFrame) -> DataFrame:
    """Compute the relative bearings between `a` and `b` and classify the `situation`."""

    def relative_bearing(own: str, other: str) -> Column:
        positions_differ = any_of(
            own_coord != other_coord
            for own_coord, other_coord in zip(point(own), point(other))
        )
        bearing = initial_bearing(point(own), point(other)) - col(f"{own}.cog")
        return when(positions_differ, pmod(bearing, lit(360.0)))

    bearing_1 = col("bearing_1")
    bearing_2 = col("bearing_2")
    is_ahead = [
        (b <= BOW_SECTOR_DEG) | (b >= 360 - BOW_SECTOR_DEG)
        for b in (bearing_1, bearing_2)
    ]
    situation = (
        when(bearing_1.isNull(), "unknown")
        .when(is_astern(bearing_1) | is_astern(bearing_2), "overtaking")
        .when(is_ahead[0] & is_ahead[1], "head_on")
        .otherwise("crossing")
    )
    bearings = evaluate_once(
        relative_bearing("a", "b").alias("bearing_1"),
        relative_bearing("b", "a").alias("bearing_2"),
    )
    return point_pairs.select(*EPISODE_KEY, bearings).withColumn("situation", situation)


def rescue_responses(
    episodes: DataFrame,
    valid_reports: DataFrame,
    settings: Settings = DEFAULTS,
    max_episode_dist_m: float = 100.0,
    max_delay_s: int = 2 * HOUR_S,
    scene_radius_m: float = METRES_PER_NM,
) -> DataFrame:
    """Find service craft that reached the scene of a very close encounter, with response times."""
    service_craft = (
        valid_reports.filter(rules.is_service_craft(settings)).select("mmsi").distinct()
    )
    points = track_points(
        lookup_join(valid_reports, service_craft, ["mmsi"], "left_semi"), "longitude"
    )
    bucket = time_bucket("closest_ts", max_delay_s)
    join_buckets = explode(array(bucket, bucket + 1)).alias("period")
    scenes = episodes.filter(col("min_dist_m") <= max_episode_dist_m).select(
        *EPISODE_KEY, "closest_ts", *POSITION_COLUMNS, join_buckets
    )
    bucketed_points = points.withColumn("period", time_bucket("ts", max_delay_s))
    responder_mmsi = col("a.mmsi")
    return (
        distance_join(bucketed_points, scenes, ["period"], scene_radius_m)
        .withColumn("delay_s", seconds_between("b.closest_ts", "a.ts"))
        .filter(col("delay_s").between(1, max_delay_s))
        .filter(
            (responder_mmsi != col("b.mmsi_1")) & (responder_mmsi != col("b.mmsi_2"))
        )
        .groupBy(
            *(f"b.{name}" for name in EPISODE_KEY),
            responder_mmsi.alias("responder_mmsi"),
        )
        .agg(
            F.min("a.ts").alias("arrival_ts"),
            F.min("delay_s").alias("delay_s"),
            count("*").alias("n_points"),
            F.min("dist_m").alias("nearest_m"),
        )
    )


def with_near_encounter(
    df: DataFrame, episodes: DataFrame, max_offset_s: int = 300
) -> DataFrame:
    """Add `near_encounter`: whether `mmsi` had a closest approach within `max_offset_s` of `ts`."""
    events = episodes.select(*VESSEL_PAIR, "closest_ts")
    windows = build_vessel_windows(
        events, VESSEL_PAIR, "closest_ts", -max_offset_s, max_offset_s
    )
    # Every window that overlaps a time bucket is at least as long as the bucket, so it covers the
    # bucket's start or end. Two bounds per bucket are therefore enough to describe the coverage.
    overlapping_buckets = sequence(
        time_bucket("from_ts", max_offset_s), time_bucket("to_ts", max_offset_s)
    )
    bucket = col("block")
    event_bucket = time_bucket("closest_ts", max_offset_s)
    coverage = (
        windows.withColumn("block", explode(overlapping_buckets))
        .groupBy("mmsi", "block")
        .agg(
            F.max(when(event_bucket <= bucket, col("to_ts"))).alias("covered_until"),
            F.min(when(event_bucket > bucket, col("from_ts"))).alias("covered_from"),
        )
    )
    in_window = (col("ts") <= col("covered_until")) | (col("ts") >= col("covered_from"))
    return (
        df.withColumn("block", time_bucket("ts", max_offset_s))
        .join(coverage, ["mmsi", "block"], "left")
        .select(*df.columns, coalesce(in_window, lit(False)).alias("near_encounter"))
    )


def sample_episodes_for_review(
    episodes: DataFrame, per_band: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample stratified by distance band, with weights to scale to all episodes.

    Episodes are selected by a hash of their key, so the same rows and seed give the same sample.
    """
    band = coalesce(
        *(
            when(col("min_dist_m") <= upper_bound, name)
            for name, upper_bound in DISTANCE_BANDS.items()
        )
    )
    banded = episodes.select(*EPISODE_KEY, "min_dist_m", band.alias("band"))
    sample_hash = xxhash64(lit(seed), *EPISODE_KEY)
    sampled = top_k_rows(banded, [sample_hash, *EPISODE_KEY], per_band, per=["band"])
    band_sizes = banded.groupBy("band").agg(count("*").alias("band_size"))
    weight = col("band_size") / least("band_size", lit(per_band))
    return sampled.join(band_sizes, "band").select(
        *banded.columns, "band_size", weight.alias("weight")
    )
