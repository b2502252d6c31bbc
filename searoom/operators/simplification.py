"""Track simplification for maps and storage, with a guaranteed error bound."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    last,
    lead,
    row_number,
    sequence,
    struct,
    when,
)

from searoom.functions.arrays import central_angle, wrap_degrees
from searoom.functions.columns import greatest_by
from searoom.functions.geo import distance_m, interpolate, point
from searoom.functions.times import from_epoch_seconds, time_bucket
from searoom.operators.cleaning import FIX_COLUMNS
from searoom.operators.tracks import POSITION_COLUMNS
from searoom.primitives.chunks import (
    CHUNK_KEY,
    CHUNK_POINTS,
    apply_to_chunks,
    assign_chunks,
)
from searoom.primitives.joins import lookup_join
from searoom.primitives.sequences import as_span, build_session_blocks
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize, materialize_with_count
from searoom.units import EARTH_RADIUS_M


def simplified_tracks(
    points: DataFrame,
    settings: Settings = DEFAULTS,
    tolerance_m: float = 50.0,
    chunk_points: int = CHUNK_POINTS,
) -> DataFrame:
    """Simplify tracks so that every dropped point can be interpolated within `tolerance_m`.

    The error is measured against the position interpolated at the same timestamp, which preserves
    speed as well as shape. Segment endpoints are always retained.
    """
    gap_s = settings.segment_gap_s

    def simplify_batch(batch: pd.DataFrame, is_chunk_start: np.ndarray) -> pd.DataFrame:
        after_gap = batch["second"].diff().to_numpy() > gap_s
        keep_mask = _simplify_top_down(batch, is_chunk_start | after_gap, tolerance_m)
        at_boundary = (is_chunk_start | np.roll(is_chunk_start, -1))[keep_mask]
        near_boundary = at_boundary | np.roll(at_boundary, 1) | np.roll(at_boundary, -1)
        return batch[keep_mask].assign(at_seam=at_boundary, near_seam=near_boundary)

    chunked, later_chunks = assign_chunks(
        points.select("mmsi", *FIX_COLUMNS), chunk_points
    )
    ts = from_epoch_seconds("second")
    spans = chunked.withColumn("ts", ts).select("mmsi", *as_span("ts"))
    segments = build_session_blocks(spans, ["mmsi"], gap_s)
    simplified = (
        apply_to_chunks(chunked, simplify_batch, at_seam="boolean", near_seam="boolean")
        .withColumn("ts", ts)
        .withColumn("block", time_bucket("ts", gap_s))
        .join(segments, ["mmsi", "block"])
    )
    if not later_chunks.isEmpty():
        simplified = materialize(simplified)
        redundant = _find_redundant_boundary_points(
            simplified.where("near_seam"), chunked, tolerance_m
        )
        simplified = lookup_join(simplified, redundant, ["mmsi", "second"], "left_anti")
    return simplified.select(
        "mmsi", "ts", col("session_no").alias("segment_no"), *POSITION_COLUMNS
    )


def _find_redundant_boundary_points(
    near_boundary: DataFrame, chunked: DataFrame, tolerance_m: float
) -> DataFrame:
    """Find the chunk boundary points that can be dropped without exceeding the tolerance.

    All candidates start out marked as redundant. Each interval that exceeds the tolerance then
    restores the candidate nearest to its maximum-error point, until all intervals are within
    tolerance. The window functions process only four points per chunk.
    """
    asc_window = Window.partitionBy("mmsi", "session_no").orderBy("second")
    is_interior = (
        lag("second").over(asc_window).isNotNull()
        & lead("second").over(asc_window).isNotNull()
    )
    flagged = near_boundary.withColumn("spare", col("at_seam") & is_interior)

    anchor = when(~col("spare"), struct("chunk", "second", *POSITION_COLUMNS))
    desc_window = Window.partitionBy("mmsi", "session_no").orderBy(desc("second"))
    endpoints = {
        "start": last(anchor, True).over(asc_window),
        "end": last(anchor, True).over(desc_window),
    }
    interval_key = ["mmsi", "start", "end"]
    proximity_window = Window.partitionBy(*interval_key).orderBy(
        ~col("spare"), F.abs(col("second") - col("worst.second")), "second"
    )
    is_required = col("worst").isNotNull() & (row_number().over(proximity_window) == 1)
    while True:
        flagged = materialize(flagged.withColumns(endpoints))
        max_errors = _find_max_error_points(
            flagged.where("spare").select(*interval_key).distinct(), chunked
        )
        violations, n_violations = materialize_with_count(
            max_errors.where(col("worst.error_m") > tolerance_m)
        )
        if not n_violations:
            return flagged.where("spare").select("mmsi", "second")
        joined = flagged.join(violations, interval_key, "left")
        flagged = joined.withColumn("spare", col("spare") & ~is_required).drop("worst")


def _find_max_error_points(intervals: DataFrame, chunked: DataFrame) -> DataFrame:
    """Return each interval's point with the largest interpolation error from `start` to `end`."""
    start_second = col("start.second")
    fraction = (col("second") - start_second) / (col("end.second") - start_second)
    error_m = distance_m(point(), interpolate(point("start"), point("end"), fraction))
    by_chunk = intervals.withColumn(
        "chunk", explode(sequence("start.chunk", "end.chunk"))
    )
    return (
        lookup_join(chunked, by_chunk, CHUNK_KEY)
        .where(fraction.between(0, 1))
        .groupBy(*intervals.columns)
        .agg(greatest_by(error_m.alias("error_m"), "second").alias("worst"))
    )


def _simplify_top_down(
    points: pd.DataFrame, is_start: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return a mask of the points to keep, splitting all intervals in each vectorized pass.

    Uses the top-down time-ratio algorithm (Meratnia and de By, 2004).
    """
    second, lat, lon = (
        points[name].to_numpy() for name in ("second", *POSITION_COLUMNS)
    )

    def compute_error_m(
        idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        fraction = (second[idx] - second[start]) / (second[end] - second[start])
        interp_lat = lat[start] + fraction * (lat[end] - lat[start])
        interp_lon = lon[start] + fraction * wrap_degrees(lon[end] - lon[start])
        return EARTH_RADIUS_M * central_angle(
            lat[idx], lon[idx], interp_lat, interp_lon
        )

    keep_mask = is_start | np.roll(is_start, -1)
    # A point this far off the line through its two neighbours cannot be interpolated within the
    # tolerance. Keeping such points up front avoids one pass per point on zigzag tracks.
    interior_idx = np.flatnonzero(~keep_mask)
    keep_mask[interior_idx] = (
        compute_error_m(interior_idx, interior_idx - 1, interior_idx + 1)
        > 2 * tolerance_m
    )

    pending_idx = np.flatnonzero(~keep_mask)
    while pending_idx.size:
        anchor_idx = np.flatnonzero(keep_mask)
        interval_ids = np.searchsorted(anchor_idx, pending_idx)
        errors = compute_error_m(
            pending_idx, anchor_idx[interval_ids - 1], anchor_idx[interval_ids]
        )
        max_errors = np.zeros(anchor_idx.size)
        np.maximum.at(max_errors, interval_ids, errors)
        exceeds_tolerance = max_errors[interval_ids] > tolerance_m
        peaks = np.flatnonzero(exceeds_tolerance & (errors == max_errors[interval_ids]))
        _, first_peaks = np.unique(interval_ids[peaks], return_index=True)
        keep_mask[pending_idx[peaks[first_peaks]]] = True
        pending_idx = pending_idx[exceeds_tolerance & ~keep_mask[pending_idx]]
    return keep_mask
