"""Tests for the grid cell covering used to join lane strips to vessel positions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from searoom.functions.geo import plane_offset_m, point
from searoom.primitives.proximity import SphereGrid
from searoom.sources.scratch import materialize
from tests.builders import CENTRE, make_df, destination_point

GRID = SphereGrid(2 / 60)
ALONG_M = 5000.0
STRIPS_SCHEMA = (
    "id bigint, latitude double, longitude double, course double, across_m double"
)


def get_covering_cells(strips_df):
    return GRID.cover_strip(
        strips_df, point(), col("course"), lit(ALONG_M), col("across_m")
    )


def test_cell_count_grows_at_most_linearly_with_strip_width(spark):
    strips_df = make_df(
        spark, [(n, *CENTRE, 37.0, 2000.0 * n) for n in (1, 10, 100)], STRIPS_SCHEMA
    )
    n_cells = dict(get_covering_cells(strips_df).groupBy("id").count().collect())
    assert n_cells[1] < 20 and n_cells[100] <= 10 * n_cells[10]


def test_strip_matches_each_contained_point_once_at_any_location(spark):
    rng, strips, positions = random.Random(0), [], []
    for centre in (CENTRE, (0.0, 0.0), (-51.0, 179.99), (86.0, 30.0), (89.9, -179.0)):
        for course in (0.0, 1.0, 37.0, 90.0, 135.0, 180.0, 269.0, 330.0):
            strips.append((len(strips), *centre, course, 40_000.0))
            polar_offsets = (
                (rng.uniform(0, 360), rng.uniform(0, 42_000)) for _ in range(1000)
            )
            positions += [
                (strips[-1][0], *destination_point(centre, *polar_offset))
                for polar_offset in polar_offsets
            ]
    strips = make_df(spark, strips, STRIPS_SCHEMA)
    positions = make_df(
        spark, positions, "id bigint, latitude double, longitude double"
    ).select(
        "id",
        GRID.cell(point()).alias("cell"),
        struct("latitude", "longitude").alias("b"),
    )
    offset = plane_offset_m(point(), point("b")).seen_along("course")
    is_inside = (F.abs(offset.along) <= ALONG_M) & (
        F.abs(offset.across) <= col("across_m")
    )
    cells_df = materialize(get_covering_cells(strips))
    matched_df = cells_df.join(positions, ["id", "cell"]).filter(is_inside)
    assert cells_df.count() == cells_df.distinct().count()
    assert (
        matched_df.count()
        == strips.join(positions, "id").filter(is_inside).count()
        > 5000
    )
