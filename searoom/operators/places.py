"""Match tracks to known locations: port stops, port-to-port passages and watch area visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_distinct, struct

from searoom.functions.columns import is_true, least_by
from searoom.functions.geo import Point, distance_m, distance_nm, point
from searoom.functions.times import seconds_between
from searoom.operators.tracks import POSITION_COLUMNS
from searoom.primitives.proximity import join_candidate_circles
from searoom.primitives.ranks import exact_medians
from searoom.primitives.sequences import (
    with_near_neighbours,
    with_neighbours,
    with_running_count,
)
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.units import DAY_S, EARTH_RADIUS_M, EARTH_RADIUS_NM, HOUR_S


def _area_centre() -> Point:
    return Point(col("center_lat"), col("center_lon"))


def join_watch_areas(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each valid position to every area containing it, adding its circle and `centre_nm`."""
    circles = areas.select("area_id", "center_lat", "center_lon", "radius_nm")
    radius_m = col("radius_nm") * (EARTH_RADIUS_M / EARTH_RADIUS_NM)
    return (
        join_candidate_circles(positions, circles, _area_centre(), radius_m)
        .withColumn("centre_nm", distance_nm(_area_centre(), point()))
        .filter(col("centre_nm") <= col("radius_nm"))
    )


def watch_area_visits(
    points: DataFrame, areas: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize points into area visits, ended by a point outside or a long reporting gap."""
    linked_points = with_near_neighbours(
        points, POSITION_COLUMNS, settings.segment_gap_s, following=True
    )
    was_inside = distance_nm(_area_centre(), point("previous")) <= col("radius_nm")
    partition_cols = ["area_id", "mmsi"]
    points_in_area = join_watch_areas(linked_points, areas).select(
        *partition_cols,
        "ts",
        "centre_nm",
        (~is_true(was_inside)).alias("enters"),
        col("following").isNotNull().alias("heard_again"),
    )
    return (
        with_running_count(
            points_in_area, partition_cols, "ts", col("enters"), "visit_no"
        )
        .groupBy(*partition_cols, "visit_no")
        .agg(
            F.min("ts").alias("entered_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_points"),
            F.min("centre_nm").alias("nearest_nm"),
            # Only a visit's last point can lack a successor, so it determines the result.
            bool_and("heard_again").alias("seen_leaving"),
        )
        .drop("visit_no")
    )


def stationary_stops(
    points: DataFrame,
    ports: DataFrame,
    settings: Settings = DEFAULTS,
    min_duration_s: int = 600,
) -> DataFrame:
    """Detect stops regardless of vessel status, with their time range, position and any port."""
    sog_threshold = settings.min_row_sog
    stationary_points = (
        with_near_neighbours(points, ["sog"], settings.segment_gap_s)
        .filter(col("sog") < sog_threshold)
        .select(
            "mmsi",
            "ts",
            *POSITION_COLUMNS,
            (~is_true(col("previous.sog") < sog_threshold)).alias("halts"),
        )
    )
    stop_key = ["mmsi", "stop_no"]
    stop_points = materialize(
        with_running_count(stationary_points, ["mmsi"], "ts", col("halts"), "stop_no")
    )
    coordinates = stop_points.unpivot(
        stop_key, list(POSITION_COLUMNS), "axis", "degrees"
    )
    median_positions = (
        exact_medians(coordinates, [*stop_key, "axis"], "degrees", "median", low=True)
        .groupBy(*stop_key)
        .pivot("axis", list(POSITION_COLUMNS))
        .max("median")
    )
    stops = (
        stop_points.groupBy(*stop_key)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("n_points"),
        )
        .filter(seconds_between("start_ts", "end_ts") >= min_duration_s)
        .join(median_positions, stop_key)
        .drop("stop_no")
    )
    return with_nearest_port(stops, ports)


def with_nearest_port(positions: DataFrame, ports: DataFrame) -> DataFrame:
    """Add the `port_id` of the nearest port whose radius covers each distinct row, or null."""
    circles = ports.select(
        "port_id", "radius_m", struct(*POSITION_COLUMNS).alias("port")
    )
    nearest_port = least_by("port_m", "port_id", where=col("port_m") <= col("radius_m"))
    return (
        join_candidate_circles(
            positions, circles, point("port"), col("radius_m"), "left"
        )
        .withColumn("port_m", distance_m(point(), point("port")))
        .groupBy(*positions.columns)
        .agg(nearest_port["port_id"].alias("port_id"))
    )


def port_passages(stops: DataFrame, max_duration_s: int = DAY_S) -> DataFrame:
    """Return each vessel's passages between consecutive port calls at different ports."""
    port_stops = stops.filter(col("port_id").isNotNull())
    port_calls = materialize(port_stops.select("mmsi", "start_ts", "end_ts", "port_id"))
    duration_s = seconds_between("previous.end_ts", "start_ts")
    return (
        with_neighbours(port_calls, ["mmsi"], ["start_ts"], ["end_ts", "port_id"])
        .filter(
            (col("previous.port_id") != col("port_id")) & (duration_s <= max_duration_s)
        )
        .select(
            "mmsi",
            col("previous.port_id").alias("from_port_id"),
            col("port_id").alias("to_port_id"),
            col("previous.end_ts").alias("departure_ts"),
            col("start_ts").alias("arrival_ts"),
            (duration_s / HOUR_S).alias("hours"),
        )
    )


def port_to_port_flows(stops: DataFrame) -> DataFrame:
    """Compute the passage count, vessel count and median duration per origin-destination pair."""
    route_key = ["from_port_id", "to_port_id"]
    passages = materialize(port_passages(stops))
    counts = passages.groupBy(*route_key).agg(
        count("*").alias("n_passages"), count_distinct("mmsi").alias("n_vessels")
    )
    return counts.join(
        exact_medians(passages, route_key, "hours", "median_hours"), route_key
    )
