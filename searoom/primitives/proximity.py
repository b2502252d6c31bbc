"""Distance joins implemented as equi-joins on grid cells. Results are exact anywhere on Earth."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    shiftleft,
    sin,
    struct,
    try_divide,
    when,
)

from searoom.functions.columns import is_true
from searoom.functions.geo import Point, distance_m, point
from searoom.functions.times import interval_seconds, seconds_between, time_bucket
from searoom.primitives.joins import many_to_many_join, sized_lookup_join
from searoom.units import METRES_PER_DEGREE

# With cells four times as wide as the search radius, a probe row covers 2.25 cells on average.
CELL_WIDTH_IN_REACHES = 4
# Minimum radius used to size the self-join grid, since each time bucket holds few reports. With a
# 500 m search radius, a probe row then covers 1.4 cells on average.
MIN_PAIR_REACH_M = 1500.0
# Upper bound on the cells a circle covers, even at a pole, if the grid is sized for its radius.
MAX_CELLS_PER_CIRCLE = 16
# Safety margin for coarse prefilters, so that floating-point error never drops a valid pair.
DISTANCE_MARGIN_FACTOR = 1.001


@dataclass(frozen=True)
class SphereGrid:
    """A spatial grid of latitude bands, each divided into roughly square cells.

    Unlike in a fixed-degree grid, cells have the same size at every latitude and wrap at the
    antimeridian.
    """

    band_deg: float

    @classmethod
    def for_reach(cls, radius_m: float) -> SphereGrid:
        """Create a grid sized for a search radius of `radius_m`."""
        return cls(max(radius_m, 1.0) * CELL_WIDTH_IN_REACHES / METRES_PER_DEGREE)

    def cell(self, position: Point) -> Column:
        """Return the ID of the cell that contains a position."""
        band = self._band(position.lat)
        n_cells = self._cells_in_band(band)
        return self._cell_id(
            band, least(self._column(position.lon, n_cells), n_cells - 1)
        )

    def is_own_cell(self, centre: Point) -> Column:
        """Check whether a `cell` produced by `cover` contains the circle's centre."""
        band = self._band(centre.lat)
        n_cells = self._cells_in_band(band)
        return col("cell") == self._cell_id(
            band, pmod(self._column(centre.lon, n_cells), n_cells)
        )

    def cover(self, df: DataFrame, centre: Point, radius_m: Column) -> DataFrame:
        """Explode each row into one row per `cell` that its circle may intersect."""
        radius_deg = radius_m * (DISTANCE_MARGIN_FACTOR / METRES_PER_DEGREE) + 1e-9
        max_lon_offset = degrees(
            asin(sin(radians(radius_deg)) / cos(radians(centre.lat)))
        )
        half_width_expr = when(
            F.abs(centre.lat) + radius_deg * DISTANCE_MARGIN_FACTOR < 90, max_lon_offset
        ).otherwise(180.0)
        bands = sequence(
            self._band(greatest(centre.lat - radius_deg, lit(-90.0))),
            self._band(least(centre.lat + radius_deg, lit(90.0))),
        )
        band = col("_band")
        n_cells = col("_width")
        half_width = col("_half_width")
        west = self._column(centre.lon - half_width, n_cells)
        east = least(self._column(centre.lon + half_width, n_cells), west + n_cells - 1)
        return (
            df.withColumn("_half_width", half_width_expr)
            .withColumn("_band", explode(bands))
            .withColumn("_width", self._cells_in_band(band))
            .withColumn("_column", explode(sequence(west, east)))
            .select(
                *df.columns, self._cell_id(band, pmod("_column", n_cells)).alias("cell")
            )
        )

    def cover_strip(
        self,
        df: DataFrame,
        centre: Point,
        course: Column,
        along_m: Column,
        across_m: Column,
    ) -> DataFrame:
        """Explode each row into one row per `cell` that its rectangle may intersect.

        The rectangle extends `along_m` ahead and astern along `course` and `across_m` to each side,
        as measured by `plane_offset_m`. Unlike with a bounding circle, the cell count grows only
        linearly with its width.
        """
        sine, cosine = col("_sine"), col("_cosine")
        along_deg, across_deg = (
            extent_m * (DISTANCE_MARGIN_FACTOR / METRES_PER_DEGREE) + 1e-9
            for extent_m in (along_m, across_m)
        )
        north_extent = along_deg * F.abs(cosine) + across_deg * F.abs(sine)
        east_extent = along_deg * F.abs(sine) + across_deg * F.abs(cosine)
        bands = sequence(
            self._band(greatest(centre.lat - north_extent, lit(-90.0))),
            self._band(least(centre.lat + north_extent, lit(90.0))),
        )
        band = col("_band")
        n_cells = col("_width")
        half_band = self.band_deg / 2
        north_offset = (band + 0.5) * self.band_deg - 90 - centre.lat
        abs_mid_lat = F.abs(centre.lat + north_offset / 2)
        lon_scales = (
            cos(radians(greatest(abs_mid_lat - half_band / 2, lit(0.0)))),
            cos(radians(least(abs_mid_lat + half_band / 2, lit(90.0)))),
        )

        def get_boundary_column(direction: int) -> Column:
            # Within a band, each pair of opposite edges bounds the rectangle's east-west extent.
            bounds = (
                try_divide(
                    half_extent + half_band * F.abs(north_coef), F.abs(east_coef)
                )
                - try_divide(direction * north_offset * north_coef, east_coef)
                for half_extent, east_coef, north_coef in (
                    (along_deg, sine, cosine),
                    (across_deg, cosine, -sine),
                )
            )
            arc_deg = least(east_extent, *bounds)
            lon_offset = greatest(
                *(arc_deg / scale for scale in lon_scales), lit(-180.0)
            )
            return self._column(
                centre.lon + direction * least(lon_offset, lit(180.0)), n_cells
            )

        course_rad = radians(course)
        west = col("_west")
        east = col("_east")
        return (
            df.withColumns({"_sine": sin(course_rad), "_cosine": cos(course_rad)})
            .withColumn("_band", explode(bands))
            .withColumn("_width", self._cells_in_band(band))
            .withColumns(
                {"_west": get_boundary_column(-1), "_east": get_boundary_column(1)}
            )
            .withColumn("_east", least(greatest(east, west), west + n_cells - 1))
            .withColumn("_column", explode(sequence(west, east)))
            .select(
                *df.columns, self._cell_id(band, pmod("_column", n_cells)).alias("cell")
            )
        )

    def _band(self, latitude: Column) -> Column:
        return floor((latitude + 90) / self.band_deg)

    def _cells_in_band(self, band: Column) -> Column:
        mid_lat_rad = radians((band + 0.5) * self.band_deg - 90)
        return greatest(floor(cos(mid_lat_rad) * (360 / self.band_deg)), lit(1))

    @staticmethod
    def _column(longitude: Column, n_cells: Column) -> Column:
        return floor((longitude + 180) / 360 * n_cells)

    @staticmethod
    def _cell_id(band: Column, column: Column) -> Column:
        return shiftleft(band, 32) + column


def distance_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    radius_m: float,
    ascending: str | None = None,
) -> DataFrame:
    """Join left rows `a` to right rows `b` that match on the `on` keys and are within `radius_m`.

    Both inputs need `latitude` and `longitude` and are scanned multiple times. If `ascending` names
    a column, its value must be lower in `a`. Returns `on`, the structs `a` and `b`, and `dist_m`.

    A left row is replicated only to the cells its circle intersects, and a right row belongs to
    exactly one cell, so the join produces no duplicate pairs.
    """
    probes = as_probes(left, on, radius_m)
    targets = as_targets(right, on, radius_m)
    order_cols = (f"a.{ascending}", f"b.{ascending}") if ascending else None
    return filter_by_distance(
        many_to_many_join(probes, targets, [*on, "cell"], order_cols), radius_m
    )


def as_probes(df: DataFrame, on: Sequence[str], radius_m: float) -> DataFrame:
    """Replicate each row to every `cell` within `radius_m`, packing non-key columns into `a`."""
    exploded = SphereGrid.for_reach(radius_m).cover(df, point(), lit(radius_m))
    return exploded.select(*on, "cell", _pack_struct(df, on).alias("a"))


def as_targets(df: DataFrame, on: Sequence[str], radius_m: float) -> DataFrame:
    """Assign each row to the `cell` that contains it, packing non-key columns into `b`."""
    cell = SphereGrid.for_reach(radius_m).cell(point())
    return df.select(*on, cell.alias("cell"), _pack_struct(df, on).alias("b"))


def filter_by_distance(joined: DataFrame, radius_m: float) -> DataFrame:
    """Add `dist_m` to probe-target pairs joined on cell and keep those within `radius_m`."""
    # Prefilter on latitude, which rejects most pairs in a cell without any trigonometry.
    within_lat_range = (
        F.abs(col("a.latitude") - col("b.latitude"))
        <= radius_m * DISTANCE_MARGIN_FACTOR / METRES_PER_DEGREE
    )
    return (
        joined.filter(within_lat_range)
        .withColumn("dist_m", distance_m(point("a"), point("b")))
        .filter(col("dist_m") <= radius_m)
        .drop("cell")
    )


def find_close_pairs(
    reports: DataFrame,
    max_dist_m: float,
    bucket_s: int,
    group_cols: Sequence[str] = (),
    tolerance_s: int | None = None,
) -> DataFrame:
    """Find pairs of reports from different vessels that are close in space and time.

    Reports must share a time bucket or, if `tolerance_s` is given, be at most that far apart. They
    must also match on `group_cols`. Returns `group_cols`, `a` (the lower MMSI), `b` and `dist_m`.
    The input is scanned multiple times.
    """
    targets = reports.withColumn("bucket", time_bucket("ts", bucket_s))
    join_keys = [*group_cols, "bucket"]
    if tolerance_s is None:
        return _distance_self_join(targets, join_keys, max_dist_m).drop("bucket")
    ts = col("ts")
    tolerance = interval_seconds(tolerance_s)
    buckets = sequence(
        time_bucket(ts - tolerance, bucket_s), time_bucket(ts + tolerance, bucket_s)
    )
    probes = reports.withColumn("bucket", explode(buckets))
    pairs = distance_join(probes, targets, join_keys, max_dist_m, ascending="mmsi")
    return pairs.filter(F.abs(seconds_between("a.ts", "b.ts")) <= tolerance_s).drop(
        "bucket"
    )


def _distance_self_join(
    reports: DataFrame, on: Sequence[str], radius_m: float
) -> DataFrame:
    """Self-join reports like `distance_join`, with the lower MMSI first, using a single shuffle.

    Every report is also a probe in its own cell, so both sides can reuse the shuffled probes.
    """
    grid = SphereGrid.for_reach(max(radius_m, MIN_PAIR_REACH_M))
    join_keys = [*on, "cell"]
    report_struct = _pack_struct(reports, on)
    probes = grid.cover(reports, point(), lit(radius_m)).select(
        *join_keys, report_struct.alias("a")
    )
    targets = reports.select(
        *on, grid.cell(point()).alias("cell"), report_struct.alias("b")
    )
    shuffled = probes.repartition(*join_keys)
    # Wrap as one predicate so no part is pushed below the shuffle, which would break its reuse.
    is_pair = is_true((col("a.mmsi") < col("b.mmsi")) & grid.is_own_cell(point("b")))
    self_joined = shuffled.join(
        shuffled.withColumnRenamed("a", "b").hint("merge"), join_keys
    ).filter(is_pair)
    return filter_by_distance(
        many_to_many_join(
            probes, targets, join_keys, ("a.mmsi", "b.mmsi"), self_joined
        ),
        radius_m,
    )


def join_candidate_circles(
    points: DataFrame,
    circles: DataFrame,
    centre: Point,
    radius_m: Column,
    how: str = "inner",
) -> DataFrame:
    """Join points to the circles that may contain them; the caller must apply the exact filter.

    `centre` and `radius_m` refer to columns of `circles`. With `how="left"`, points with no
    candidate circle are also kept.
    """
    n_circles, max_radius_m = circles.agg(count("*"), F.max(radius_m)).first()
    grid = SphereGrid.for_reach(min(180 * METRES_PER_DEGREE, max_radius_m or 0.0))
    circle_cells = grid.cover(circles.filter(radius_m >= 0), centre, radius_m)
    point_cells = points.withColumn("cell", grid.cell(point()))
    return sized_lookup_join(
        point_cells, circle_cells, n_circles * MAX_CELLS_PER_CIRCLE, ["cell"], how
    ).drop("cell")


def _pack_struct(df: DataFrame, exclude: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in exclude))
