"""Row-level predicates for parsed reports. Each can be used on its own in `DataFrame.where`."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, contains, lit, upper

from searoom.functions.columns import all_of, any_of
from searoom.functions.geo import Point, distance_nm, point
from searoom.functions.times import timestamp_literal
from searoom.settings import Settings
from searoom.units import (
    EARTH_RADIUS_NM,
    MAX_REPORTED_SOG,
    METRES_PER_DEGREE,
    NM_PER_DEGREE,
)

Range = tuple[float, float]

REQUIRED_FIELDS = ("mmsi", "latitude", "longitude", "sog")
LATITUDES: Range = (-90.0, 90.0)
LONGITUDES: Range = (-180.0, 180.0)


def has_fields(*names: str) -> Column:
    """Check that all the named fields are non-null."""
    return all_of(col(name).isNotNull() for name in names)


def in_period(settings: Settings) -> Column:
    """Check that the report's timestamp is within the configured period (end exclusive)."""
    ts = col("ts")
    return (ts >= timestamp_literal(settings.period_start)) & (
        ts < timestamp_literal(settings.period_end)
    )


def has_vessel_id(settings: Settings) -> Column:
    """Check that the MMSI is in the vessel range. A numeric range is pushed down to Parquet."""
    return col("mmsi").between(*settings.mmsi_range)


def has_vessel_class(settings: Settings) -> Column:
    """Check that the transponder class is one used by vessels."""
    return col("type_of_mobile").isin(*settings.mobile_classes)


def validity_rules(settings: Settings) -> dict[str, Column]:
    """Return the validation rules by name, in the order used to assign a failure reason."""
    return {
        "timestamp": has_fields("ts"),
        "required_fields": has_fields(*REQUIRED_FIELDS),
        "month": in_period(settings),
        "mmsi_format": has_vessel_id(settings),
        "mobile_class": has_vessel_class(settings),
    }


def in_box(lat_range: Range, lon_range: Range) -> Column:
    """Check that the position is within a bounding box (bounds inclusive)."""
    return col("latitude").between(*lat_range) & col("longitude").between(*lon_range)


def has_valid_coordinates() -> Column:
    """Check that the coordinates are in range, which excludes the "not available" sentinels."""
    return in_box(LATITUDES, LONGITUDES)


def search_bounding_box(settings: Settings) -> tuple[Range, Range]:
    """Return the latitude and longitude bounds of the search circle.

    The box spans all longitudes if the circle reaches a pole or the antimeridian.
    """
    half_height = settings.radius_nm / NM_PER_DEGREE
    lat_range = (settings.center_lat - half_height, settings.center_lat + half_height)
    if abs(settings.center_lat) + half_height >= 90:
        return lat_range, LONGITUDES
    lon_scale = math.cos(math.radians(settings.center_lat))
    # At high latitudes, the circle's longitude extent exceeds its width at the centre's latitude.
    max_delta_lon = math.degrees(
        math.asin(math.sin(settings.radius_nm / EARTH_RADIUS_NM) / lon_scale)
    )
    half_width = max(half_height / lon_scale, max_delta_lon + 1e-9)
    if abs(settings.center_lon) + half_width >= 180:
        return lat_range, LONGITUDES
    return lat_range, (
        settings.center_lon - half_width,
        settings.center_lon + half_width,
    )


def validate_grid_size(settings: Settings) -> None:
    """Raise ValueError if grid cells in the search area are narrower than `max_dist_m`.

    This ensures that two nearby reports always fall in the same or adjacent cells.
    """
    lat_range, _ = search_bounding_box(settings)
    lon_scale = math.cos(math.radians(min(90.0, max(map(abs, lat_range)))))
    min_width_m = settings.grid_deg * METRES_PER_DEGREE * lon_scale
    if min_width_m < settings.max_dist_m:
        raise ValueError(
            f"grid_deg gives cells {min_width_m:.0f} m wide, less than max_dist_m; enlarge it"
        )


def distance_from_center_nm(settings: Settings) -> Column:
    """Return the report's great-circle distance from the search centre, in nautical miles."""
    return distance_nm(
        Point(lit(settings.center_lat), lit(settings.center_lon)), point()
    )


def area_rules(settings: Settings) -> dict[str, Column]:
    """Return the search area rules by name, cheapest first."""
    return {
        "coarse_box": in_box(settings.latitude_range, settings.longitude_range),
        "radius_box": in_box(*search_bounding_box(settings)),
        "radius": distance_from_center_nm(settings) <= settings.radius_nm,
    }


def in_search_area(settings: Settings) -> Column:
    """Check that the position passes all `area_rules`."""
    return all_of(area_rules(settings).values())


def has_allowed_status(settings: Settings) -> Column:
    """Check that the status is not excluded. Null passes only if `keep_null_status` is set."""
    status = col("navigational_status")
    allowed = ~status.isin(list(settings.excluded_statuses))
    return (
        status.isNull() | allowed
        if settings.keep_null_status
        else status.isNotNull() & allowed
    )


def is_moving(settings: Settings) -> Column:
    """Check that the reported speed is at least `min_row_sog`, excluding stationary vessels."""
    return col("sog") >= settings.min_row_sog


def matches_keywords(keywords: Sequence[str], whole_word: bool = False) -> Column:
    """Check the vessel name and ship type for any keyword, ignoring case. Nulls never match."""
    text = upper(concat_ws("\n", "vessel_name", "ship_type"))
    words = [keyword.upper() for keyword in keywords]
    has_substring = any_of(contains(text, lit(word)) for word in words)
    if not whole_word:
        return has_substring
    # The substring check is several times faster and short-circuits the regex for most rows.
    return has_substring & text.rlike(
        rf"(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
    )


def is_service_craft(settings: Settings) -> Column:
    """Check whether the vessel name or ship type indicates a rescue, pilot or similar craft."""
    return matches_keywords(settings.service_keywords, settings.whole_word_keywords)


def has_valid_speed() -> Column:
    """Check that the speed is in range, which excludes the "not available" sentinel."""
    return col("sog").between(0.0, MAX_REPORTED_SOG)


def is_valid_direction(col_name: str = "cog") -> Column:
    """Check that the course or heading is in range, which excludes the "not available" sentinel."""
    return (col(col_name) >= 0) & (col(col_name) < 360)


def is_under_way(settings: Settings) -> Column:
    """Check that the speed is valid and at least `under_way_sog`, excluding harbour manoeuvres."""
    return col("sog").between(settings.under_way_sog, MAX_REPORTED_SOG)
