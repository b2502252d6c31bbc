"""Geometry for code that runs inside a task, on NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike

from searoom.units import EARTH_RADIUS_NM, HOUR_S


def wrap_degrees(degrees: np.ndarray) -> np.ndarray:
    """Angles brought into -180 to 180."""
    return degrees - 360.0 * np.rint(degrees / 360.0)


def central_angle(
    from_lat: np.ndarray, from_lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray
) -> np.ndarray:
    """Great-circle distances on a sphere of radius 1."""
    north = np.sin(np.radians(to_lat - from_lat) / 2) ** 2
    east = np.sin(np.radians(to_lon - from_lon) / 2) ** 2
    parallels = np.cos(np.radians(from_lat)) * np.cos(np.radians(to_lat))
    return 2 * np.arcsin(np.sqrt(np.minimum(north + parallels * east, 1.0)))


def make_speed_calculator(
    points: pd.DataFrame,
) -> Callable[[ArrayLike, ArrayLike], np.ndarray]:
    """A function for the knots needed between points, given by place; NaN unless time passes."""
    second, lat, lon = (
        points[name].to_numpy() for name in ("second", "latitude", "longitude")
    )

    def speed_kn(start: ArrayLike, end: ArrayLike) -> np.ndarray:
        miles = EARTH_RADIUS_NM * central_angle(
            lat[start], lon[start], lat[end], lon[end]
        )
        hours = (second[end] - second[start]) / HOUR_S
        return miles / np.where(hours > 0, hours, np.nan)

    return speed_kn


def run_starts(opens: np.ndarray) -> np.ndarray:
    """For each place, the first place of its run, which `opens` marks."""
    return np.maximum.accumulate(np.arange(len(opens)) * opens)


def run_ends(opens: np.ndarray) -> np.ndarray:
    """For each place, the last place of its run."""
    starts = np.flatnonzero(opens)
    stops = np.append(starts[1:], len(opens))
    return np.repeat(stops - 1, stops - starts)
