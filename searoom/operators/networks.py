"""Connected components of vessels, episodes and grid cells derived from encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    struct,
)

from searoom.functions.columns import least_by, total
from searoom.functions.times import time_bucket
from searoom.operators.encounters import VESSEL_PAIR
from searoom.operators.traffic import CELL, episodes_per_cell, spread_to_neighbours
from searoom.primitives.components import connected_components
from searoom.primitives.joins import lookup_join
from searoom.primitives.ranks import with_row_number
from searoom.primitives.sequences import build_session_blocks
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize


def encounter_network_components(candidates: DataFrame) -> DataFrame:
    """Assign each vessel to a component of the encounter graph, identified by its lowest MMSI."""
    edges = materialize(
        candidates.select(*VESSEL_PAIR).distinct().toDF("source", "target")
    )
    out_degrees = edges.groupBy(col("source").alias("node")).count()
    members = materialize(connected_components(edges).join(out_degrees, "node", "left"))
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("component_id"),
        count("*").alias("component_size"),
        F.sum("count").alias("n_links"),
    )
    return lookup_join(members, component_stats, ["component"]).select(
        col("node").alias("mmsi"), "component_id", "component_size", "n_links"
    )


def multi_vessel_situations(
    episodes: DataFrame, gap_s: int = 300, min_vessels: int = 3
) -> DataFrame:
    """Transitively group episodes that share a vessel and occur within `gap_s` of each other.

    Avoids a self-join on episodes, which would be quadratic for a busy vessel. Each vessel's
    episodes are sessionized, and each episode becomes an edge between two vessels' sessions.
    """
    vessel_episodes = episodes.withColumn("mmsi", explode(array(*VESSEL_PAIR)))
    sessions = build_session_blocks(vessel_episodes, ["mmsi"], gap_s).select(
        "mmsi", "block", struct("mmsi", "session_no")
    )
    edges = materialize(
        episodes.withColumn("block", time_bucket("start_ts", gap_s))
        .join(sessions.toDF("mmsi_1", "block", "source"), ["mmsi_1", "block"])
        .join(sessions.toDF("mmsi_2", "block", "target"), ["mmsi_2", "block"])
        .select("source", "target", *VESSEL_PAIR, "start_ts", "end_ts", "min_dist_m")
    )
    first_episode = least_by(
        "start_ts", *(col(name).alias(f"first_{name}") for name in VESSEL_PAIR)
    )
    return (
        edges.join(connected_components(edges).toDF("source", "situation"), "source")
        .withColumn("mmsi", explode(array(*VESSEL_PAIR)))
        .groupBy("situation")
        .agg(
            first_episode.alias("first"),
            F.max("end_ts").alias("end_ts"),
            count_if(col("mmsi") == col("mmsi_1")).alias("n_episodes"),
            count_distinct("mmsi").alias("n_vessels"),
            F.min("min_dist_m").alias("min_dist_m"),
        )
        .filter(col("n_vessels") >= min_vessels)
        .select("first.*", "end_ts", "n_episodes", "n_vessels", "min_dist_m")
    )


def encounter_hotspots(episodes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Cluster adjacent cells with above-average episode counts into ranked hotspots."""
    cells = materialize(episodes_per_cell(episodes, settings).drop("min_dist_m"))
    n_cells, n_episodes = cells.agg(count("*"), total("n_episodes")).first()
    above_average = col("n_episodes") * n_cells > n_episodes
    hot_cells = cells.filter(above_average).withColumn("node", struct(*CELL))
    edges = spread_to_neighbours(
        hot_cells.select(*CELL, col("node").alias("source"))
    ).join(hot_cells.select(*CELL, col("node").alias("target")), list(CELL))
    members = materialize(hot_cells.join(connected_components(edges), "node"))
    hotspots = members.groupBy("component").agg(
        count("*").alias("hotspot_cells"),
        F.sum("n_episodes").alias("hotspot_episodes"),
        F.min("node").alias("first_cell"),
    )
    ranked = with_row_number(
        hotspots, [desc("hotspot_episodes"), "first_cell"], "hotspot_no"
    )
    return lookup_join(members, ranked, ["component"]).select(
        *CELL,
        "n_episodes",
        col("hotspot_no").cast("int"),
        "hotspot_cells",
        "hotspot_episodes",
    )
