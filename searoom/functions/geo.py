"""Distances, bearings and grids on a spherical Earth. Angles are in degrees; nulls propagate."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    floor,
    hypot,
    least,
    lit,
    nanvl,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

from searoom.functions.columns import ColumnOrName, as_column
from searoom.units import (
    EARTH_RADIUS_M,
    EARTH_RADIUS_NM,
    HOUR_S,
    METRES_PER_DEGREE,
    METRES_PER_SECOND_PER_KNOT,
)


class Point(NamedTuple):
    """A position as latitude and longitude columns."""

    lat: Column
    lon: Column


class TrackOffset(NamedTuple):
    """Along-track and cross-track components of a vector. `across` is positive to starboard."""

    along: Column
    across: Column


class Vector(NamedTuple):
    """A displacement or velocity on the local tangent plane."""

    east: Column
    north: Column

    @classmethod
    def of(cls, struct_name: str) -> Vector:
        """Build a vector from a struct column created by `packed`."""
        return cls(col(f"{struct_name}.east"), col(f"{struct_name}.north"))

    def packed(self) -> Column:
        """Return both components as one struct column."""
        return struct(self.east.alias("east"), self.north.alias("north"))

    def plus(self, other: Vector, scale: Column | float = 1.0) -> Vector:
        """Return the sum of this vector and `other` scaled by `scale`."""
        return Vector(self.east + other.east * scale, self.north + other.north * scale)

    def dot(self, other: Vector) -> Column:
        """Return the dot product."""
        return self.east * other.east + self.north * other.north

    def length(self) -> Column:
        """Return the Euclidean length."""
        return hypot(self.east, self.north)

    def seen_along(self, course: ColumnOrName) -> TrackOffset:
        """Return the along-track and cross-track components relative to a course."""
        forward = vector_from_course(lit(1.0), course)
        return TrackOffset(
            self.dot(forward), self.east * forward.north - self.north * forward.east
        )


def point(struct_name: str | None = None) -> Point:
    """Build a Point from the `latitude` and `longitude` of the row or of a struct column."""
    prefix = f"{struct_name}." if struct_name else ""
    return Point(col(f"{prefix}latitude"), col(f"{prefix}longitude"))


def great_circle(start: Point, end: Point, radius: float) -> Column:
    """Return the haversine distance on a sphere, in the same unit as `radius`."""

    def haversine(angle: Column) -> Column:
        return F.pow(sin(radians(angle) / 2), 2)

    cos_product = cos(radians(start.lat)) * cos(radians(end.lat))
    half_chord = sqrt(
        haversine(end.lat - start.lat) + cos_product * haversine(end.lon - start.lon)
    )
    # For antipodal points, rounding error can push the half chord just above 1, where asin is NaN.
    return nanvl(asin(half_chord), lit(math.pi / 2)) * (2 * radius)


def distance_m(start: Point, end: Point) -> Column:
    """Return the great-circle distance in metres."""
    return great_circle(start, end, EARTH_RADIUS_M)


def distance_nm(start: Point, end: Point) -> Column:
    """Return the great-circle distance in nautical miles."""
    return great_circle(start, end, EARTH_RADIUS_NM)


def knots(dist_nm: ColumnOrName, elapsed_s: ColumnOrName) -> Column:
    """Return the speed in knots, or null if the elapsed time is zero."""
    return try_divide(dist_nm, as_column(elapsed_s) / float(HOUR_S))


def course_difference(course_a: ColumnOrName, course_b: ColumnOrName) -> Column:
    """Return the smallest angle between two courses."""
    abs_diff = F.abs(as_column(course_a) - as_column(course_b))
    return least(abs_diff, 360 - abs_diff)


def signed_angle(degrees: Column) -> Column:
    """Normalize an angle from [-540, 540] to [-180, 180], preserving in-range values exactly."""
    return degrees + when(degrees > 180, -360).when(degrees < -180, 360).otherwise(0)


def initial_bearing(start: Point, end: Point) -> Column:
    """Return the initial great-circle bearing from `start` to `end`, in [-180, 180]."""
    from_lat = radians(start.lat)
    to_lat = radians(end.lat)
    delta_lon = radians(end.lon - start.lon)
    east = sin(delta_lon) * cos(to_lat)
    north = cos(from_lat) * sin(to_lat) - sin(from_lat) * cos(to_lat) * cos(delta_lon)
    return F.degrees(atan2(east, north))


def destination(start: Point, bearing: Column, dist_m: Column) -> Point:
    """Return the great-circle destination for a start point, initial bearing and distance."""
    lat = radians(start.lat)
    bearing_rad = radians(bearing)
    arc = dist_m / EARTH_RADIUS_M
    z = sin(lat) * cos(arc) + cos(lat) * sin(arc) * cos(bearing_rad)
    x = cos(lat) * cos(arc) - sin(lat) * sin(arc) * cos(bearing_rad)
    y = sin(arc) * sin(bearing_rad)
    return Point(
        F.degrees(atan2(z, hypot(x, y))),
        signed_angle(start.lon + F.degrees(atan2(y, x))),
    )


def interpolate(start: Point, end: Point, fraction: Column) -> Point:
    """Linearly interpolate between two positions, taking the shorter arc in longitude."""
    return Point(
        start.lat + (end.lat - start.lat) * fraction,
        signed_angle(start.lon + signed_angle(end.lon - start.lon) * fraction),
    )


def plane_offset_m(start: Point, end: Point) -> Vector:
    """Return the east and north offset in metres from one position to a nearby one."""
    lon_scale = cos(radians((start.lat + end.lat) / 2))
    return Vector(
        signed_angle(end.lon - start.lon) * METRES_PER_DEGREE * lon_scale,
        (end.lat - start.lat) * METRES_PER_DEGREE,
    )


def vector_from_course(length: Column, course: ColumnOrName) -> Vector:
    """Build a vector from a length and a course measured clockwise from north."""
    angle = radians(course)
    return Vector(length * sin(angle), length * cos(angle))


def velocity(struct_name: str | None = None) -> Vector:
    """Return the velocity in m/s from the `sog` and `cog` of the row or of a struct column."""
    prefix = f"{struct_name}." if struct_name else ""
    return vector_from_course(
        col(f"{prefix}sog") * METRES_PER_SECOND_PER_KNOT, f"{prefix}cog"
    )


def mean_course(course: ColumnOrName, weight: Column) -> Column:
    """Aggregate function: return the weighted circular mean of courses, from 0 to 360."""
    east, north = (F.sum(component) for component in vector_from_course(weight, course))
    return pmod(F.degrees(atan2(east, north)), lit(360.0))


def grid_cell(position: Point, grid_deg: float) -> tuple[Column, Column]:
    """Return a position's grid cell as the columns `grid_lat` and `grid_lon`."""
    return (
        floor(position.lat / grid_deg).cast("int").alias("grid_lat"),
        floor(position.lon / grid_deg).cast("int").alias("grid_lon"),
    )


def map_aspect(latitude: ColumnOrName) -> Column:
    """Return the length ratio of a degree of latitude to one of longitude, to plot to scale."""
    return 1 / cos(radians(latitude))
