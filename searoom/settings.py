"""All tunable search parameters, with defaults for the southern Baltic in December 2021."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import datetime
from typing import Any

# Navigational statuses of vessels that are not in normal transit, spelled as in the AIS data.
STATIONARY_STATUSES = ("At anchor", "Moored", "Aground")
HAMPERED_STATUSES = (
    "Not under command",
    "Restricted manoeuverability",
    "Constrained by her draught",
)
FISHING_STATUS = "Engaged in fishing"

# Name or ship type keywords that identify service craft, which approach other vessels on purpose.
SERVICE_KEYWORDS = ("SAR", "RESCUE", "PILOT", "TUG", "POLICE", "KBV", "NAVY", "GUARD")


@dataclass(frozen=True)
class Settings:
    """Thresholds and filter lists for cleaning, the pair search and track processing.

    All bounds are inclusive, except `period_end`. Datetimes are timezone-naive UTC.
    """

    # Report validation.
    period_start: datetime = datetime(2021, 12, 1)
    period_end: datetime = datetime(2022, 1, 1)
    mmsi_range: tuple[int, int] = (200_000_000, 799_999_999)
    mobile_classes: tuple[str, ...] = ("Class A", "Class B")

    # Search area: a circle clipped to a bounding box.
    center_lat: float = 55.225
    center_lon: float = 14.245
    radius_nm: float = 50.0
    latitude_range: tuple[float, float] = (50.0, 70.0)
    longitude_range: tuple[float, float] = (5.0, 35.0)

    # Filters that select normal moving traffic.
    max_speed_kn: float = 45.0
    excluded_statuses: tuple[str, ...] = (
        *STATIONARY_STATUSES,
        *HAMPERED_STATUSES,
        FISHING_STATUS,
    )
    keep_null_status: bool = False
    min_mean_sog: float = 1.0
    min_row_sog: float = 0.5
    service_keywords: tuple[str, ...] = SERVICE_KEYWORDS
    whole_word_keywords: bool = False

    # Encounter detection thresholds.
    bucket_s: int = 60
    max_dist_m: float = 500.0
    under_way_sog: float = 5.0
    min_course_diff: float = 20.0

    # Result grouping and reporting.
    grid_deg: float = 0.05
    top_k: int = 10
    track_window_s: int = 600
    episode_gap_s: int = 600
    segment_gap_s: int = 1800
    interpolation_gap_s: int = 600
    silence_s: int = 900

    # Holdout set, excluded from training and used for model evaluation.
    held_out_from: datetime = datetime(2021, 12, 22)
    held_out_one_vessel_in: int = 5

    # Time slice of a vessel's distinct reports sorted by one task. Does not affect results.
    slice_s: int = 3600

    # Approximate input bytes per streaming micro-batch, regardless of backlog size.
    stream_batch_bytes: int = 16 << 30
    # Salt buckets per day of reports in a new stream; the default depends on the cluster.
    stream_salts: int | None = None

    def __post_init__(self) -> None:
        if self.period_start >= self.period_end:
            raise ValueError("period_start must lie before period_end")
        if abs(self.center_lat) > 90 or abs(self.center_lon) > 180:
            raise ValueError("center_lat and center_lon must name a place on Earth")
        for name in _POSITIVE_FIELDS:
            if (value := getattr(self, name)) is not None and value <= 0:
                raise ValueError(f"{name} must be positive")

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from JSON-like values: ISO strings for datetimes and lists for tuples."""
        defaults = {field.name: field.default for field in fields(cls)}
        unknown = sorted(set(values) - set(defaults))
        if unknown:
            raise ValueError(f"unknown settings: {', '.join(unknown)}")

        def convert(name: str, value: Any) -> Any:
            if isinstance(defaults[name], datetime):
                return datetime.fromisoformat(str(value))
            return tuple(value) if isinstance(value, list) else value

        return cls(**{name: convert(name, value) for name, value in values.items()})


_POSITIVE_FIELDS = (
    "radius_nm",
    "max_speed_kn",
    "bucket_s",
    "max_dist_m",
    "grid_deg",
    "top_k",
    "track_window_s",
    "episode_gap_s",
    "segment_gap_s",
    "interpolation_gap_s",
    "silence_s",
    "held_out_one_vessel_in",
    "slice_s",
    "stream_batch_bytes",
    "stream_salts",
)

DEFAULTS = Settings()
