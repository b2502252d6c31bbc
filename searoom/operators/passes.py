"""Detect close passes on tracks interpolated to one second, regardless of reporting rate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    cos,
    exists,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from searoom.functions.columns import evaluate_once, is_true, total
from searoom.functions.geo import (
    Point,
    course_difference,
    distance_m,
    distance_nm,
    interpolate,
    knots,
    point,
    signed_angle,
)
from searoom.functions.times import (
    epoch_seconds,
    from_epoch_seconds,
    interval_seconds,
    seconds_between,
    time_bucket,
)
from searoom.operators.encounters import VESSEL_PAIR, is_encounter_eligible
from searoom.operators.tracks import POSITION_COLUMNS, explode_range
from searoom.primitives.copies import estimate_num_partitions
from searoom.primitives.proximity import distance_join
from searoom.primitives.sequences import as_span, sessionize, with_near_neighbours
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize, materialize_with_count
from searoom.units import EARTH_RADIUS_M, HOUR_S, METRES_PER_DEGREE

SEGMENT_S = 30
SLICE_S = 20 * SEGMENT_S
# Slices with more legs than this are treated as skewed and paired across multiple tasks.
MAX_LEGS_PER_SLICE = 100_000
PAIRS_PER_BATCH = 50_000


def passes_between_reports(
    points: DataFrame,
    clean: DataFrame,
    candidates: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the intervals in which two vessels' interpolated positions meet the encounter rules.

    `detected` indicates whether the report-only search behind `candidates` also found the pass.

    Tracks are split into segments of at most 30 seconds. Only segments whose midpoints are close
    enough for an encounter are paired and evaluated at each second.
    """
    second = col("second")
    overlap_seconds = explode_range(
        greatest("a.first", "b.first"), least("a.last", "b.last")
    )

    def build_position(side: str) -> Column:
        position = _interpolate_position(f"{side}.leg", second)
        return struct(
            position.lat.alias("latitude"), position.lon.alias("longitude")
        ).alias(side)

    close_pairs = (
        _find_segment_pairs(materialize(_build_legs(points, clean, settings)), settings)
        .where(course_difference("a.cog", "b.cog") >= settings.min_course_diff)
        .withColumn("second", overlap_seconds)
        .select(
            col("a.mmsi").alias("mmsi_1"),
            col("b.mmsi").alias("mmsi_2"),
            from_epoch_seconds(second).alias("ts"),
            evaluate_once(build_position("a"), build_position("b")),
        )
        .withColumn("min_dist_m", distance_m(point("a"), point("b")))
        .where(col("min_dist_m") <= settings.max_dist_m)
        .select(*VESSEL_PAIR, *as_span("ts"), lit(1).alias("n_seconds"), "min_dist_m")
    )
    aggregations = {"n_seconds": F.sum, "min_dist_m": F.min}
    passes = sessionize(
        close_pairs, VESSEL_PAIR, settings.episode_gap_s, aggregations
    ).drop("session_no")
    return _with_detected_flag(materialize(passes), candidates, settings.bucket_s)


def _interpolate_position(leg_col: str, second: Column) -> Point:
    fraction = (second - col(f"{leg_col}.second")) / col(f"{leg_col}.length_s")
    return interpolate(point(f"{leg_col}.start"), point(f"{leg_col}.end"), fraction)


def _build_legs(points: DataFrame, clean: DataFrame, settings: Settings) -> DataFrame:
    """Build legs that start at a clean, under-way point, with one row per `slice` they overlap.

    A point without a usable next point produces a leg covering only its own second.
    """
    elapsed_s = seconds_between("ts", "following.ts")
    speed_kn = knots(distance_nm(point(), point("following")), elapsed_s)
    can_interpolate = is_true(speed_kn <= settings.max_speed_kn)
    current_pos = struct(*POSITION_COLUMNS)
    next_pos = struct(*(f"following.{name}" for name in POSITION_COLUMNS))
    leg = struct(
        epoch_seconds("ts").alias("second"),
        when(can_interpolate, elapsed_s).otherwise(1).alias("length_s"),
        current_pos.alias("start"),
        when(can_interpolate, next_pos).otherwise(current_pos).alias("end"),
    )
    # Join while the points are still partitioned by vessel and second, to avoid shuffling them.
    clean_flags = (
        clean.select("mmsi", "ts").distinct().withColumn("is_clean", lit(True))
    )
    flagged = points.join(clean_flags, ["mmsi", "ts"], "left")
    return (
        with_near_neighbours(
            flagged, POSITION_COLUMNS, settings.interpolation_gap_s, following=True
        )
        .where(is_encounter_eligible(settings) & col("is_clean"))
        .select("mmsi", "cog", evaluate_once(leg.alias("leg")))
        .withColumn(
            "slice",
            explode_range(*(floor(bound / SLICE_S) for bound in _leg_time_bounds())),
        )
    )


def _leg_time_bounds() -> tuple[Column, Column]:
    return col("leg.second"), col("leg.second") + col("leg.length_s") - 1


def _split_into_segments(legs: DataFrame) -> DataFrame:
    """Clip each leg to its slice and split it into segments at `period` boundaries.

    Each segment has a range of seconds from `first` to `last`, a midpoint position, and a
    bounding radius `radius_m`.
    """
    leg_start, leg_end = _leg_time_bounds()
    slice_start = col("slice") * SLICE_S
    clipped_bounds = greatest(leg_start, slice_start), least(
        leg_end, slice_start + SLICE_S - 1
    )
    period_start = col("period") * SEGMENT_S
    first = col("first")
    last = col("last")
    midpoint = _interpolate_position("leg", (first + last) / 2)
    radius_m = (
        _max_path_length_m(point("leg.start"), point("leg.end")) * (last - first) / 2
    )
    return (
        legs.withColumn(
            "period",
            explode_range(*(floor(bound / SEGMENT_S) for bound in clipped_bounds)),
        )
        .withColumns(
            {
                "first": greatest(leg_start, period_start),
                "last": least(leg_end, period_start + SEGMENT_S - 1),
            }
        )
        .withColumns(
            dict(zip(POSITION_COLUMNS, midpoint))
            | {"radius_m": radius_m / col("leg.length_s")}
        )
    )


def _find_segment_pairs(legs: DataFrame, settings: Settings) -> DataFrame:
    """Pair same-period segments `a` and `b` close enough for an encounter, lower MMSI first.

    Legs are shuffled once, by slice, before being split and paired, so segments are never
    materialized or shuffled. Only skewed slices fall back to a distributed join on grid cells.
    """
    max_gap_m = settings.max_dist_m + 1
    payload_cols = ["mmsi", "cog", "leg", "first", "last"]
    skewed_slices_agg = collect_list(
        when(col("count") > MAX_LEGS_PER_SLICE, col("slice"))
    )
    n_legs, skewed_slices = (
        legs.groupBy("slice").count().agg(total("count"), skewed_slices_agg).first()
    )
    is_skewed = col("slice").isin(skewed_slices)

    regular_segments = _split_into_segments(
        legs.where(~is_skewed).repartition(
            estimate_num_partitions(legs, n_legs), "slice"
        )
    )
    schema = regular_segments.select(
        *(struct(*payload_cols).alias(side) for side in "ab")
    ).schema.toNullable()
    side_type = to_arrow_type(schema["a"].dataType)

    def pair_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = pa.Table.from_batches(batches)
        segments = segments.sort_by(
            [("period", "ascending"), ("latitude", "ascending")]
        )
        payloads = (
            segments.select(payload_cols)
            .to_struct_array()
            .combine_chunks()
            .cast(side_type)
        )
        for a_idx, b_idx in _iter_nearby_index_pairs(segments, max_gap_m):
            yield pa.record_batch(
                {"a": payloads.take(a_idx), "b": payloads.take(b_idx)}
            )

    pairs = regular_segments.groupBy("slice").applyInArrow(pair_segments, schema)
    if not skewed_slices:
        return pairs
    skewed_segments, _, max_radius_m = materialize_with_count(
        _split_into_segments(legs.where(is_skewed)), F.max("radius_m")
    )
    skewed_pairs = distance_join(
        skewed_segments,
        skewed_segments,
        ["period"],
        max_gap_m + 2 * max_radius_m,
        ascending="mmsi",
    )
    side_structs = (
        struct(*(f"{side}.{name}" for name in payload_cols)) for side in "ab"
    )
    return pairs.union(skewed_pairs.select(*side_structs))


def _iter_nearby_index_pairs(
    segments: pa.Table, max_gap_m: float
) -> Iterator[np.ndarray]:
    """Yield batches of row index pairs for nearby segments of different vessels.

    Segments are paired when their bounding circles are at most `max_gap_m` apart. The input must
    be sorted by period and latitude, so that each row is only compared with the next few.
    """
    mmsi, period, latitude, longitude, radius_m = (
        segments[name].to_numpy()
        for name in ("mmsi", "period", *POSITION_COLUMNS, "radius_m")
    )
    lat = np.radians(latitude)
    lon = np.radians(longitude)
    unit_vectors = np.c_[
        np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
    ]
    sort_key = (period - period[0]) * 720 + latitude
    search_radius_deg = np.minimum(
        (max_gap_m + radius_m + radius_m.max()) / METRES_PER_DEGREE, 180
    )
    stop_idx = np.searchsorted(sort_key, sort_key + search_radius_deg, "right")
    active_idx = np.arange(len(sort_key))
    offset = 0
    buffer = []
    n_buffered = 0
    while active_idx.size:
        offset += 1
        active_idx = active_idx[active_idx + offset < stop_idx[active_idx]]
        left_idx = active_idx[mmsi[active_idx] != mmsi[active_idx + offset]]
        pairs = np.array([left_idx, left_idx + offset])
        # Chord length is a lower bound on arc length, so this filter has no false negatives.
        chord_m = (
            np.linalg.norm(unit_vectors[pairs[0]] - unit_vectors[pairs[1]], axis=1)
            * EARTH_RADIUS_M
        )
        pairs = pairs[:, chord_m <= max_gap_m + radius_m[pairs].sum(axis=0)]
        buffer.append(np.where(mmsi[pairs[0]] < mmsi[pairs[1]], pairs, pairs[::-1]))
        n_buffered += pairs.shape[1]
        if n_buffered >= PAIRS_PER_BATCH or (n_buffered and not active_idx.size):
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0


def _max_path_length_m(start: Point, end: Point) -> Column:
    """Return an upper bound on the length of a path linear in lat/lon (curved near the poles)."""
    min_abs_lat = when(start.lat * end.lat > 0, least(F.abs(start.lat), F.abs(end.lat)))
    eastward_deg = signed_angle(end.lon - start.lon) * cos(
        radians(min_abs_lat.otherwise(0))
    )
    return hypot(end.lat - start.lat, eastward_deg) * METRES_PER_DEGREE


def _with_detected_flag(
    passes: DataFrame, candidates: DataFrame, margin_s: int
) -> DataFrame:
    """Add `detected`: whether the pair has a candidate during the pass or within `margin_s`."""
    earliest = col("start_ts") - interval_seconds(margin_s)
    latest = col("end_ts") + interval_seconds(margin_s)
    # Most passes fall within one hourly block, and the block length bounds the collected set.
    candidate_times = candidates.groupBy(
        *VESSEL_PAIR, time_bucket("time_1", HOUR_S).alias("block")
    ).agg(collect_set("time_1").alias("times"))
    blocks = sequence(time_bucket(earliest, HOUR_S), time_bucket(latest, HOUR_S))
    has_candidate = is_true(exists("times", lambda ts: ts.between(earliest, latest)))
    return (
        passes.withColumn("block", explode(blocks))
        .join(candidate_times, [*VESSEL_PAIR, "block"], "left")
        .groupBy(*passes.columns)
        .agg(bool_or(has_candidate).alias("detected"))
    )
