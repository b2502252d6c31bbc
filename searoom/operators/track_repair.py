"""Stateful track repair, where the result for each point depends on earlier results."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from searoom.functions.arrays import run_ends, run_starts, make_speed_calculator
from searoom.functions.columns import least_by
from searoom.functions.times import from_epoch_seconds
from searoom.operators.cleaning import FIX_COLUMNS
from searoom.operators.tracks import POSITION_COLUMNS
from searoom.primitives.chunks import CHUNK_KEY, CHUNK_POINTS, scan_tracks
from searoom.primitives.components import connected_components
from searoom.primitives.joins import lookup_join
from searoom.primitives.sequences import with_running_count
from searoom.settings import DEFAULTS, Settings

# Number of points checked per iteration when searching for the first valid point after a jump.
LOOK_AHEAD_POINTS = 64


def last_good_speed_filter(
    points: DataFrame, settings: Settings = DEFAULTS, chunk_points: int = CHUNK_POINTS
) -> DataFrame:
    """Flag a point as accepted if its implied speed from the last accepted point is plausible.

    Rejected points are never used as the reference, so a valid report after a jump is accepted.
    """
    validate = partial(_validate_point_speeds, limit_kn=settings.max_speed_kn)
    output_types = {"accepted": "boolean", "basis": "bigint", "speed_kn": "double"}
    has_reference = col("basis") < col("second")
    return scan_tracks(
        points.select("mmsi", *FIX_COLUMNS), validate, chunk_points, **output_types
    ).select(
        "mmsi",
        from_epoch_seconds("second").alias("ts"),
        *POSITION_COLUMNS,
        "accepted",
        when(has_reference, from_epoch_seconds("basis")).alias("basis_ts"),
        when(has_reference, col("speed_kn")).alias("speed_kn"),
    )


def _validate_point_speeds(
    points: pd.DataFrame, opens: np.ndarray, limit_kn: float
) -> pd.DataFrame:
    """Check the speed between consecutive points, then revalidate the points after each jump."""
    speed_kn = make_speed_calculator(points)
    chunk_end = run_ends(opens)
    row_idx = np.arange(len(points))
    accepted = np.ones(len(points), dtype=bool)
    for jump_idx in np.flatnonzero(
        ~opens & (speed_kn(row_idx - 1, row_idx) > limit_kn)
    ):
        remaining = row_idx[jump_idx : chunk_end[jump_idx] + 1]
        while accepted[jump_idx - 1] and remaining.size:
            block = remaining[:LOOK_AHEAD_POINTS]
            remaining = remaining[LOOK_AHEAD_POINTS:]
            accepted[block] = np.logical_or.accumulate(
                speed_kn(jump_idx - 1, block) <= limit_kn
            )
            if accepted[block[-1]]:
                break
    last_accepted_idx = run_starts(accepted)
    reference_idx = np.where(opens, row_idx, last_accepted_idx[row_idx - 1])
    return points.assign(
        accepted=accepted,
        basis=points["second"].to_numpy()[reference_idx],
        speed_kn=speed_kn(reference_idx, row_idx),
        handed_on=row_idx == last_accepted_idx[chunk_end],
    )


def assign_tracks(
    points: DataFrame, settings: Settings = DEFAULTS, chunk_points: int = CHUNK_POINTS
) -> DataFrame:
    """Assign each point a `track_id` to separate outliers and vessels that share an MMSI.

    A point joins the most recently extended track whose last point is within the speed and gap
    thresholds, and otherwise starts a new track. IDs are unique within an MMSI and unordered.
    """
    assign_chunk = partial(
        _assign_chunk_tracks,
        limit_kn=settings.max_speed_kn,
        gap_s=settings.segment_gap_s,
    )
    merged = _merge_tracks_across_chunks(
        scan_tracks(points, assign_chunk, chunk_points, track_id="bigint")
    )
    return merged.withColumn("ts", from_epoch_seconds("second")).select(
        *points.columns, "track_id"
    )


def _assign_chunk_tracks(
    points: pd.DataFrame, opens: np.ndarray, limit_kn: float, gap_s: int
) -> pd.DataFrame:
    """Assign track IDs within each chunk.

    A point reachable from the previous point shares its track, so only the others need a search.
    """
    speed_kn = make_speed_calculator(points)
    chunk_start = run_starts(opens)
    row_idx = np.arange(len(points))
    second = points["second"].to_numpy()
    is_carryover = points["carried"].to_numpy()

    def is_reachable(from_idx: np.ndarray, to_idx: np.ndarray) -> np.ndarray:
        return (second[to_idx] - second[from_idx] <= gap_s) & (
            speed_kn(from_idx, to_idx) <= limit_kn
        )

    is_run_start = opens | is_carryover | ~is_reachable(row_idx - 1, row_idx)
    track_id = second.copy()
    is_track_end = np.zeros(len(points), dtype=bool)
    for first, last in zip(row_idx[is_run_start], run_ends(is_run_start)[is_run_start]):
        # There is at most one point per second, so looking back `gap_s` rows covers the gap.
        search_start = max(chunk_start[first], first - gap_s)
        track_ends = search_start + np.flatnonzero(is_track_end[search_start:first])
        candidates = track_ends[is_reachable(track_ends, first)]
        if candidates.size and not is_carryover[first]:
            track_id[first], is_track_end[candidates[-1]] = (
                track_id[candidates[-1]],
                False,
            )
        track_id[first : last + 1], is_track_end[last] = track_id[first], True
    is_active_end = is_track_end & (second[run_ends(opens)] - second <= gap_s)
    return points.assign(track_id=track_id, handed_on=is_active_end)


def _merge_tracks_across_chunks(scanned: DataFrame) -> DataFrame:
    """Assign a single ID to all fragments of a track that spans several chunks.

    Within a chunk, a track's ID is the epoch second of its first point, or of the carried-over
    point it continues. A fragment's last second is therefore the ID of the next fragment, if any.
    """
    later_chunks = scanned.where(col("chunk") > 0)
    if later_chunks.isEmpty():
        return scanned
    continuations = later_chunks.select(
        "mmsi", col("track_id").alias("last_second")
    ).distinct()
    edges = (
        scanned.groupBy(*CHUNK_KEY, "track_id")
        .agg(F.max("second").alias("last_second"))
        .where(col("track_id") != col("last_second"))
        .join(continuations, ["mmsi", "last_second"])
        .select(
            struct("mmsi", "track_id").alias("source"),
            struct("mmsi", col("last_second").alias("track_id")).alias("target"),
        )
    )
    id_mapping = connected_components(edges).select(
        "node.*", col("component.track_id").alias("whole")
    )
    joined = lookup_join(scanned, id_mapping, ["mmsi", "track_id"], "left")
    return joined.withColumn("track_id", coalesce("whole", "track_id"))


def summarize_tracks(assigned_points: DataFrame) -> DataFrame:
    """Return one row per track from `assign_tracks`, numbered by start time within each MMSI."""
    return summarize_tracks_with_ids(assigned_points).drop("track_id")


def summarize_tracks_with_ids(assigned_points: DataFrame) -> DataFrame:
    """Return the same summary as `summarize_tracks`, including each track's `track_id`."""
    first_point = least_by(*FIX_COLUMNS)
    tracks = assigned_points.groupBy("mmsi", "track_id").agg(
        first_point["ts"].alias("start_ts"),
        F.max("ts").alias("end_ts"),
        first_point["latitude"].alias("start_lat"),
        first_point["longitude"].alias("start_lon"),
        count("*").alias("n_points"),
    )
    numbered = with_running_count(tracks, ["mmsi"], "start_ts", lit(True), "track_no")
    return numbered.select("mmsi", "track_no", *tracks.columns[1:])
