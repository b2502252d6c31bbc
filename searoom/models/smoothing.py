"""Estimate vessel position and velocity, with uncertainty, from noisy and stale reports.

Spark separates the tracks that share an MMSI, estimates the feed's noise and splits the tracks into
overlapping time slices. Only the recursive filter over the slices runs in NumPy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import atan2, col, degrees, lit, percentile_approx, pmod

from searoom.functions.arrays import run_ends, run_starts, wrap_degrees
from searoom.functions.geo import destination, plane_offset_m, point, velocity
from searoom.functions.times import epoch_seconds, from_epoch_seconds, seconds_between
from searoom.models.kalman import NoiseModel, smooth
from searoom.operators.track_repair import summarize_tracks_with_ids
from searoom.operators.tracks import POSITION_COLUMNS
from searoom.primitives.chunks import apply_to_chunks
from searoom.primitives.joins import lookup_join
from searoom.primitives.sequences import assign_overlapping_slices, with_near_neighbours
from searoom.units import HOUR_S, METRES_PER_DEGREE, METRES_PER_SECOND_PER_KNOT

# Overlap between slices. Reports further apart have a negligible effect on each other's estimates.
CONTEXT_S = 900
SLICE_S = 2 * HOUR_S
# Tracks with fewer points are treated as position outliers of the preceding track.
MIN_TRACK_POINTS = 3
# Number of points on each side used to estimate the local process noise.
PROCESS_NOISE_POINTS = 5
# Median distance between two measurements of the same true value, in per-axis standard deviations.
_MEDIAN_DIFF_FACTOR = 2 * math.sqrt(math.log(2))
_ESTIMATE_COLUMNS = (
    "shift_m",
    "shift_deg",
    "speed",
    "course",
    "position_sd_m",
    "velocity_sd",
)


def estimate_noise(points: DataFrame, max_gap_s: int = 30) -> NoiseModel:
    """Estimate measurement noise from the median residuals between closely spaced reports."""
    prev_vel = velocity("previous")
    curr_vel = velocity()
    dt = seconds_between("previous.ts", "ts")
    position_residual = plane_offset_m(point("previous"), point()).plus(
        prev_vel.plus(curr_vel), -dt / 2
    )
    std_devs = [
        percentile_approx(residual.length(), 0.5) / _MEDIAN_DIFF_FACTOR
        for residual in (position_residual, curr_vel.plus(prev_vel, -1.0))
    ]
    steps = with_near_neighbours(points, [*POSITION_COLUMNS, "sog", "cog"], max_gap_s)
    position_sd, velocity_sd = steps.agg(*std_devs).first()
    if position_sd is None:
        return NoiseModel()
    # Round so that the result does not depend on the merge order of the quantile sketch.
    return NoiseModel(max(round(position_sd, 1), 1.0), max(round(velocity_sd, 2), 0.02))


def smooth_tracks(track_points: DataFrame, noise: NoiseModel) -> DataFrame:
    """Estimate the position, speed and course for each point returned by `assign_tracks`.

    `track_no` distinguishes vessels that share an MMSI and matches `summarize_tracks`.
    The `_sd` columns are standard deviations (per axis for position). `position_used` is false
    where the reported position was stale or a jump, so the estimate relies on neighbouring points.
    """

    def smooth_batch(batch: pd.DataFrame, is_start: np.ndarray) -> pd.DataFrame:
        track_keys = ["piece", "track_id"]
        points = _reassign_outliers(
            batch.assign(piece=np.cumsum(is_start))
        ).sort_values([*track_keys, "second"])
        estimates = _estimate_states(
            points, ~points.duplicated(track_keys).to_numpy(), noise
        )
        return points[batch.columns].assign(**estimates)

    chunks = (
        assign_overlapping_slices(track_points, SLICE_S, CONTEXT_S, CONTEXT_S)
        .withColumnRenamed("slice", "chunk")
        .withColumn("second", epoch_seconds("ts"))
        .drop("ts")
    )
    estimate_schema = dict.fromkeys(_ESTIMATE_COLUMNS, "double") | {
        "position_used": "boolean"
    }
    smoothed = apply_to_chunks(chunks, smooth_batch, **estimate_schema)
    position = destination(point(), col("shift_deg"), col("shift_m"))
    track_numbers = summarize_tracks_with_ids(track_points).select(
        "mmsi", "track_id", "track_no"
    )
    return lookup_join(
        smoothed.where("at_home"), track_numbers, ["mmsi", "track_id"]
    ).select(
        "mmsi",
        from_epoch_seconds("second").alias("ts"),
        "track_no",
        position.lat.alias("latitude"),
        position.lon.alias("longitude"),
        (col("speed") / METRES_PER_SECOND_PER_KNOT).alias("sog"),
        pmod("course", lit(360.0)).alias("cog"),
        "position_sd_m",
        (col("velocity_sd") / METRES_PER_SECOND_PER_KNOT).alias("sog_sd_kn"),
        degrees(atan2("velocity_sd", "speed")).alias("cog_sd_deg"),
        "position_used",
    )


def _reassign_outliers(points: pd.DataFrame) -> pd.DataFrame:
    """Forward-fill outliers' track ID and position from a recent valid track and flag as `stray`."""
    idx = np.arange(len(points))
    chunk_id = points["piece"].to_numpy()
    epoch_s = points["second"].to_numpy()
    track_sizes = points.groupby(["piece", "track_id"])["second"].transform("size")
    valid_idx = np.maximum.accumulate(
        np.where(track_sizes >= MIN_TRACK_POINTS, idx, -1)
    )
    is_recent = (
        (valid_idx >= 0)
        & (chunk_id[valid_idx] == chunk_id)
        & (epoch_s - epoch_s[valid_idx] <= CONTEXT_S / 2)
    )
    source_idx = np.where(is_recent, valid_idx, idx)
    filled = {
        name: points[name].to_numpy()[source_idx]
        for name in ("track_id", *POSITION_COLUMNS)
    }
    return points.assign(stray=source_idx != idx, **filled)


def _estimate_states(
    points: pd.DataFrame, is_start: np.ndarray, noise: NoiseModel
) -> dict[str, np.ndarray]:
    """Project each track onto a local complex plane (north real, east imaginary) and smooth it."""
    epoch_s, lat, lon, sog, cog, is_outlier = (
        points[name].to_numpy()
        for name in ("second", *POSITION_COLUMNS, "sog", "cog", "stray")
    )
    idx = np.arange(len(points))
    prev_idx = idx - ~is_start
    start_idx = run_starts(is_start)
    dt = epoch_s - epoch_s[prev_idx]
    speed = sog * METRES_PER_SECOND_PER_KNOT
    east_deg = wrap_degrees(lon - lon[prev_idx]) * np.cos(
        np.radians((lat + lat[prev_idx]) / 2)
    )
    displacement = (lat - lat[prev_idx] + 1j * east_deg) * METRES_PER_DEGREE
    cum_displacement = np.cumsum(displacement)
    reported = cum_displacement - cum_displacement[start_idx]
    is_stale = (displacement == 0) & (speed * dt > 3 * noise.position_m)
    positions = np.where(is_stale | is_outlier, np.nan, reported)
    velocities = np.where(speed == 0, 0, speed * np.exp(1j * np.radians(cog)))

    # Even in a slow turn, the squared velocity change exceeds twice that expected from noise.
    lo = np.maximum(idx - PROCESS_NOISE_POINTS, start_idx)
    hi = np.minimum(idx + PROCESS_NOISE_POINTS, run_ends(is_start))
    noise_var = 4 * noise.velocity_m_per_s**2
    excess_var = np.fmax(
        np.abs(velocities[hi] - velocities[lo]) ** 2 - 2 * noise_var, 0
    )
    process_noise = noise.wander_m2_per_s3 + excess_var / np.maximum(
        epoch_s[hi] - epoch_s[lo], 1
    )

    states, is_accepted = smooth(
        is_start, dt, process_noise * dt, positions, velocities, noise
    )
    return {
        "shift_m": np.abs(states.x - reported),
        "shift_deg": np.angle(states.x - reported, deg=True),
        "speed": np.abs(states.v),
        "course": np.angle(states.v, deg=True),
        "position_sd_m": np.sqrt(np.abs(states.xx)),
        "velocity_sd": np.sqrt(np.abs(states.vv)),
        "position_used": is_accepted,
    }
