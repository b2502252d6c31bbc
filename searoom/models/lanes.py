"""Shipping lane detection by tracing ridges of traffic density in each direction.

Tracks are first aggregated into *flow elements*, one per square mile and direction. The element
count is bounded by the sea area, and each element is joined only to those in a strip along its
course, so downstream join sizes are bounded regardless of traffic volume.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    bool_or,
    coalesce,
    col,
    cos,
    count,
    count_if,
    degrees,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from searoom.functions.columns import ColumnOrName, least_by, total, weighted_mean
from searoom.functions.geo import (
    Point,
    Vector,
    vector_from_course,
    course_difference,
    destination,
    distance_nm,
    mean_course,
    plane_offset_m,
    point,
    signed_angle,
)
from searoom.operators.encounters import is_encounter_eligible
from searoom.operators.tracks import POSITION_COLUMNS, with_step_metrics
from searoom.primitives.components import connected_components
from searoom.primitives.copies import spread
from searoom.primitives.joins import broadcast_if_small
from searoom.primitives.proximity import (
    SphereGrid,
    as_probes,
    as_targets,
    filter_by_distance,
)
from searoom.primitives.sequences import with_near_neighbours
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize, materialize_with_count
from searoom.units import METRES_PER_DEGREE, METRES_PER_NM, NM_PER_DEGREE

N_SECTORS = 16
# Target strip half-width, in cross-track standard deviations of the traffic it contains.
STRIP_DEVIATIONS = 2.5
STRIP_SLACK = 1.05
# Width, in elements, of the grid cells used as the join key between strips and traffic.
STRIP_CELL_ELEMENTS = 2


@dataclass(frozen=True)
class LaneSettings:
    """Spatial resolution and traffic thresholds for lane detection."""

    element_nm: float = 1.0
    waypoint_nm: float = 3.0
    half_width_nm: float = 1.5
    half_length_nm: float = 3.0
    max_course_diff: float = 15.0
    max_bend_deg: float = 40.0
    max_link_nm: float = 8.0
    min_passages: float = 3.0
    min_share: float = 0.1
    min_length_nm: float = 10.0
    centring_passes: int = 3


def build_lane_network(
    points: DataFrame,
    settings: Settings = DEFAULTS,
    config: LaneSettings = LaneSettings(),
) -> DataFrame:
    """Return one row per leg between consecutive waypoints on each one-way lane's centre line.

    `n_passages` is the traffic through the leg's start, and `width_m` is the width containing about
    95% of it. `junction` is `merge` for a leg that joins another lane, `split` for one that leaves
    another lane, `crossing` where another lane intersects at an angle, and null otherwise.
    """
    elements = _flow_elements(points, settings, config)
    waypoints = _select_waypoints(_centre_elements(elements, config), config)
    legs = _assign_legs_to_lanes(_link_waypoints(waypoints, config), config)
    return _with_crossings(legs, config).select(
        "lane_id",
        *(
            col(f"{endpoint}.{field}").alias(f"{prefix}_{suffix}")
            for endpoint, prefix in (("start", "from"), ("end", "to"))
            for field, suffix in (
                ("id", "waypoint"),
                ("latitude", "lat"),
                ("longitude", "lon"),
            )
        ),
        "start.course",
        "length_nm",
        "start.width_m",
        "start.n_passages",
        "start.mean_sog",
        "junction",
    )


def _aggregate_by_cell_and_direction(
    rows: DataFrame, cell_nm: float, **measures: Column
) -> DataFrame:
    """Aggregate rows by grid cell and course sector (encoded as `id`), weighted by `miles`."""
    sector = pmod(floor(col("course") / (360 / N_SECTORS) + 0.5), lit(N_SECTORS))
    group_key = SphereGrid(cell_nm / NM_PER_DEGREE).cell(point()) * N_SECTORS + sector
    return rows.groupBy(group_key.alias("id")).agg(
        *(
            _distance_weighted_mean(name).alias(name)
            for name in (*POSITION_COLUMNS, "mean_sog")
        ),
        *(measure.alias(name) for name, measure in measures.items()),
        mean_course("course", col("miles")).alias("course"),
        F.sum("miles").alias("miles"),
    )


def _distance_weighted_mean(value: ColumnOrName) -> Column:
    return weighted_mean(value, col("miles"))


def _cross_track_variance() -> Column:
    """Aggregate a cell's position variance perpendicular to its mean course, in square miles."""

    def covariance(x_col: str, y_col: str) -> Column:
        return _distance_weighted_mean(
            col(x_col) * col(y_col)
        ) - _distance_weighted_mean(x_col) * _distance_weighted_mean(y_col)

    course = radians(mean_course("course", col("miles")))
    lat_coef = -sin(course)
    lon_coef = cos(course) * cos(radians(_distance_weighted_mean("latitude")))
    return NM_PER_DEGREE**2 * (
        lat_coef * lat_coef * covariance("latitude", "latitude")
        + lat_coef * lon_coef * covariance("latitude", "longitude") * 2
        + lon_coef * lon_coef * covariance("longitude", "longitude")
    )


def _flow_elements(
    points: DataFrame, settings: Settings, config: LaneSettings
) -> DataFrame:
    """Aggregate distance sailed per cell and direction, which is independent of reporting rate."""
    steps = with_step_metrics(
        with_near_neighbours(points, POSITION_COLUMNS, settings.interpolation_gap_s)
    )
    valid_steps = steps.filter(
        is_encounter_eligible(settings)
        & (col("step_nm") > 0)
        & (col("step_kn") <= settings.max_speed_kn)
    ).withColumnsRenamed({"cog": "course", "sog": "mean_sog", "step_nm": "miles"})
    return materialize(
        _aggregate_by_cell_and_direction(
            valid_steps, config.element_nm, variance=_cross_track_variance()
        )
    )


def _join_neighbours(left: DataFrame, right: DataFrame, radius_nm: float) -> DataFrame:
    """Join rows within `radius_nm` of each other as pairs `a` and `b`.

    Adds b's offset in miles `along` and `across` a's course, and their course difference in
    degrees (`apart`).
    """
    offset = plane_offset_m(point("a"), point("b")).seen_along("a.course")
    radius_m = radius_nm * METRES_PER_NM
    probes = spread(as_probes(left, [], radius_m), "cell")
    joined = probes.join(as_targets(right, [], radius_m).hint("merge"), "cell")
    return filter_by_distance(joined, radius_m).withColumns(
        {
            "along": offset.along / METRES_PER_NM,
            "across": offset.across / METRES_PER_NM,
            "apart": course_difference("a.course", "b.course"),
        }
    )


def _is_high_traffic(config: LaneSettings) -> Column:
    """Check whether same-direction traffic meets the minimum passage count and traffic share."""
    return (col("n_passages") >= config.min_passages) & (
        col("share") >= config.min_share
    )


def _centre_elements(elements: DataFrame, config: LaneSettings) -> DataFrame:
    """Shift each element to the centre line of its lane.

    Each element searches a strip along its course. A strip filled with heavy traffic is widened on
    each iteration until the density drops off, so lanes of any width are supported.
    """
    needs_widening = _is_high_traffic(config) & (
        col("strip_nm") > col("searched_nm") * STRIP_SLACK
    )
    grid = SphereGrid(STRIP_CELL_ELEMENTS * config.element_nm / NM_PER_DEGREE)
    traffic, n_elements = materialize_with_count(
        elements.select(
            grid.cell(point()).alias("cell"), "miles", "variance", *_trig_columns("b")
        ).orderBy("cell")
    )
    traffic = broadcast_if_small(traffic, n_elements)
    active = elements.withColumn("strip_nm", lit(config.half_width_nm))
    n_active, converged = n_elements, []
    while n_active or not converged:
        is_active = needs_widening | lit(len(converged) + 1 < config.centring_passes)
        shifted, _, n_active = materialize_with_count(
            _centre_on_lane(
                active, _strip_traffic(active, traffic, grid, config), config
            ),
            count_if(is_active),
        )
        converged.append(shifted.filter(~is_active))
        active = shifted.filter(is_active)
    return reduce(DataFrame.union, converged)


def _trig_columns(prefix: str) -> list[Column]:
    """Return prefixed position and course columns, with trig terms precomputed for the join."""
    half_lat = radians("latitude") / 2
    columns = {
        **{name: col(name) for name in (*POSITION_COLUMNS, "course")},
        **vector_from_course(lit(1.0), "course")._asdict(),
        "half_sine": sin(half_lat),
        "half_cosine": cos(half_lat),
    }
    return [column.alias(f"{prefix}_{name}") for name, column in columns.items()]


def _strip_traffic(
    elements: DataFrame, traffic: DataFrame, grid: SphereGrid, config: LaneSettings
) -> DataFrame:
    """Summarize the same-direction traffic in each strip, if any, as a `lane` struct per `id`."""
    strips = grid.cover_strip(
        spread(elements, "id").select("id", "strip_nm", *_trig_columns("a")),
        Point(col("a_latitude"), col("a_longitude")),
        col("a_course"),
        lit(config.half_length_nm * METRES_PER_NM),
        col("strip_nm") * METRES_PER_NM,
    )
    # Equivalent to `plane_offset_m`, using the angle sum identity for the mean latitude's cosine.
    lon_scale = expr("a_half_cosine * b_half_cosine - a_half_sine * b_half_sine")
    nm_per_degree = METRES_PER_DEGREE / METRES_PER_NM
    offset = Vector(
        signed_angle(col("b_longitude") - col("a_longitude"))
        * nm_per_degree
        * lon_scale,
        (col("b_latitude") - col("a_latitude")) * nm_per_degree,
    )
    course_vector = Vector(col("a_east"), col("a_north"))
    is_same_direction = (
        course_difference("a_course", "b_course") <= config.max_course_diff
    )
    weight, across = col("weight"), col("across")
    shift = weighted_mean(across, weight)
    mean_square = weighted_mean(across * across + col("variance"), weight)
    variance = greatest(mean_square - F.pow(shift, 2), lit(0.0))
    direction = atan2(F.sum(weight * col("b_east")), F.sum(weight * col("b_north")))
    lane = struct(
        shift.alias("shift_nm"),
        pmod(degrees(direction), lit(360.0)).alias("course"),
        (sqrt(variance) * 4 * METRES_PER_NM).alias("width_m"),
        (total(weight) / (2 * config.half_length_nm)).alias("n_passages"),
        (total(weight) / F.sum("miles")).alias("share"),
    )
    return (
        strips.join(traffic, "cell")
        .filter(F.abs(offset.dot(course_vector)) <= config.half_length_nm)
        .withColumn(
            "across", offset.dot(Vector(course_vector.north, -course_vector.east))
        )
        .filter(F.abs(across) <= col("strip_nm"))
        .withColumn("weight", when(is_same_direction, col("miles")))
        .groupBy("id")
        .agg(lane.alias("lane"))
        .filter(col("lane.n_passages") > 0)
    )


def _centre_on_lane(
    elements: DataFrame, lane_stats: DataFrame, config: LaneSettings
) -> DataFrame:
    """Run one mean shift step, moving each row to the cross-track mean of same-direction traffic."""
    required_nm = when(
        _is_high_traffic(config), col("width_m") / 4 / METRES_PER_NM * STRIP_DEVIATIONS
    )
    centre = destination(
        point(), col("course") + 90, col("lane.shift_nm") * METRES_PER_NM
    )
    return (
        elements.join(lane_stats, "id")
        .select(
            "id",
            "miles",
            "mean_sog",
            *(value.alias(name) for name, value in zip(POSITION_COLUMNS, centre)),
            *(f"lane.{name}" for name in ("course", "width_m", "n_passages", "share")),
            col("strip_nm").alias("searched_nm"),
        )
        .withColumn("strip_nm", greatest(required_nm, lit(config.half_width_nm)))
    )


def _select_waypoints(centred: DataFrame, config: LaneSettings) -> DataFrame:
    """Return evenly spaced waypoints along the centre lines of high-traffic lanes."""
    means = {name: _distance_weighted_mean(name) for name in ("width_m", "n_passages")}
    candidates = _aggregate_by_cell_and_direction(
        centred.filter(_is_high_traffic(config)), config.waypoint_nm, **means
    )
    # Drop cells with little distance sailed, where the lane only clips a corner.
    return materialize(
        candidates.filter(col("miles") >= col("n_passages") * config.waypoint_nm / 4)
    )


def _link_waypoints(waypoints: DataFrame, config: LaneSettings) -> DataFrame:
    """Link each waypoint to its best successor and its best predecessor.

    A mutual best match continues a lane. A link that is the best match only for its start is a
    merge into another lane, and one that is the best match only for its end is a split.
    """
    candidates = (
        _join_neighbours(waypoints, waypoints, config.max_link_nm)
        .filter((col("along") > 0) & (col("apart") <= config.max_bend_deg))
        .filter(F.abs("across") <= config.half_width_nm / 2 + col("along") / 4)
        .withColumn("misfit", col("along") + 3 * F.abs("across") + col("apart") / 10)
        .withColumn("forward", explode(lit([True, False])))
    )
    is_forward = col("forward")
    junction = when(
        count("*") == 1, when(bool_or(is_forward), "merge").otherwise("split")
    )
    return materialize(
        candidates.groupBy(
            is_forward, when(is_forward, col("a.id")).otherwise(col("b.id"))
        )
        .agg(
            least_by("misfit", col("a").alias("start"), col("b").alias("end")).alias(
                "best"
            )
        )
        .groupBy("best.start", "best.end")
        .agg(junction.alias("junction"))
        .withColumn("length_nm", distance_nm(point("start"), point("end")))
    )


def _assign_legs_to_lanes(links: DataFrame, config: LaneSettings) -> DataFrame:
    """Group connected links into lanes, keyed by minimum waypoint ID, and drop short lanes."""
    edges = links.filter(col("junction").isNull()).select(
        col("start.id").alias("source"), col("end.id").alias("target"), "length_nm"
    )
    members = materialize(
        connected_components(edges).join(edges, col("node") == col("source"), "left")
    )
    valid_lanes = (
        members.groupBy("component")
        .agg(F.min("node").alias("lane"), F.sum("length_nm").alias("lane_nm"))
        .filter(col("lane_nm") >= config.min_length_nm)
    )
    lane_lookup = members.join(valid_lanes, "component").select("node", "lane")
    for endpoint in ("start", "end"):
        endpoint_lanes = lane_lookup.toDF(f"{endpoint}_id", f"{endpoint}_lane")
        links = links.join(
            endpoint_lanes, col(f"{endpoint}.id") == col(f"{endpoint}_id")
        )
    lane_id = when(col("junction") == "split", col("end_lane")).otherwise(
        col("start_lane")
    )
    connects_lanes = col("start_lane") != col("end_lane")
    return materialize(
        links.filter(col("junction").isNull() | connects_lanes).withColumn(
            "lane_id", lane_id
        )
    )


def _with_crossings(legs: DataFrame, config: LaneSettings) -> DataFrame:
    """Flag legs that intersect a leg of another lane at an angle."""

    def is_left_of(point_col: str, leg_col: str) -> Column:
        leg = plane_offset_m(point(f"{leg_col}.start"), point(f"{leg_col}.end"))
        offset = plane_offset_m(point(f"{leg_col}.start"), point(point_col))
        return leg.east * offset.north > leg.north * offset.east

    segments = legs.select(
        "start", "end", "lane_id", "start.latitude", "start.longitude", "start.course"
    )
    crossings = (
        _join_neighbours(segments, segments, 2 * config.max_link_nm)
        .filter(col("a.lane_id") != col("b.lane_id"))
        .filter(
            col("apart").between(config.max_course_diff, 180 - config.max_course_diff)
        )
        .filter(is_left_of("b.start", "a") != is_left_of("b.end", "a"))
        .filter(is_left_of("a.start", "b") != is_left_of("a.end", "b"))
        .select(col("a.start.id").alias("start_id"), col("a.end.id").alias("end_id"))
        .distinct()
        .withColumn("crossing", lit("crossing"))
    )
    flagged = legs.join(crossings, ["start_id", "end_id"], "left")
    return flagged.withColumn("junction", coalesce("junction", "crossing"))
