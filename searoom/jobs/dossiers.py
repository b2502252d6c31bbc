"""Build a dossier per encounter: its summary and the tracks of both parties and all witnesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, sequence, struct, when

from searoom.functions.columns import least_by
from searoom.functions.geo import distance_m, point
from searoom.functions.times import interval_seconds, time_bucket
from searoom.jobs.clean_store import CleanStore
from searoom.operators.cases import build_summary_lines
from searoom.operators.cleaning import FIX_COLUMNS
from searoom.operators.encounters import (
    VESSEL_PAIR,
    candidates_to_events,
    find_candidates,
)
from searoom.operators.episodes import EPISODE_KEY, encounter_episodes
from searoom.operators.tracks import POSITION_COLUMNS
from searoom.primitives.copies import expand_copies_in_place, estimate_num_partitions
from searoom.primitives.joins import WINDOW_BIN_S, window_join
from searoom.primitives.proximity import distance_join
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.sources.stored_table import StoredTable
from searoom.units import METRES_PER_NM

WITNESS_RANGE_M = 5 * METRES_PER_NM


def write_dossiers(
    spark: SparkSession, clean_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Search a stored table of clean positions and write the `summaries` and `tracks` tables.

    Each output file is sorted by episode, so a filter on the vessel pair and `start_ts` reads few
    Parquet pages. A rerun overwrites both tables. Returns one row per dossier and vessel.

    Dossiers overlap, so track data grows superlinearly with traffic. Tracks are therefore written
    once, directly from the join's output partitions, without another shuffle.
    """
    clean = CleanStore(spark, clean_dir).counted()
    candidates = materialize(find_candidates(clean, settings))
    episodes = materialize(encounter_episodes(candidates, settings))
    counted_tracks = build_dossier_tracks(episodes, clean, settings)

    summary_lines = build_summary_lines(
        candidates_to_events(
            _get_closest_candidates(episodes, candidates), EPISODE_KEY
        ),
        EPISODE_KEY,
    )
    StoredTable(spark, f"{output_dir}/summaries").replace(
        summary_lines.orderBy(*EPISODE_KEY, "line_no")
    )
    tracks_table = StoredTable(spark, f"{output_dir}/tracks")
    tracks_table.replace(
        expand_copies_in_place(
            counted_tracks.sortWithinPartitions(*EPISODE_KEY, "mmsi", *FIX_COLUMNS)
        )
    )

    earliest_name = least_by("ts", "vessel_name", where=col("vessel_name").isNotNull())
    return (
        tracks_table.read()
        .groupBy(*EPISODE_KEY, "mmsi", "role")
        .agg(
            earliest_name["vessel_name"].alias("vessel_name"),
            count("*").alias("n_points"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("dist_m").alias("nearest_m"),
        )
    )


def build_dossier_tracks(
    episodes: DataFrame,
    clean: DataFrame,
    settings: Settings = DEFAULTS,
    witness_range_m: float = WITNESS_RANGE_M,
) -> DataFrame:
    """Return party and witness tracks in the time window around each episode's closest approach.

    Rows keep their duplicate counts. `role` is `party` for the episode's two vessels and `witness`
    for any other vessel within `witness_range_m` of the encounter location during the window.
    `dist_m` is each row's distance from that location.
    """
    half_window_s = settings.track_window_s
    closest_ts = col("closest_ts")
    time_bounds = {
        "from_ts": closest_ts - interval_seconds(half_window_s),
        "to_ts": closest_ts + interval_seconds(half_window_s),
    }
    episode_windows = episodes.withColumns(time_bounds).select(
        *EPISODE_KEY, *POSITION_COLUMNS, *time_bounds
    )
    buckets = explode(
        sequence(*(time_bucket(bound, half_window_s) for bound in time_bounds))
    )
    positions = clean.select(
        "mmsi", *FIX_COLUMNS, time_bucket("ts", half_window_s).alias("period")
    )
    nearby = distance_join(
        episode_windows.withColumn("period", buckets),
        positions,
        ["period"],
        witness_range_m,
    )
    in_window = col("b.ts").between(col("a.from_ts"), col("a.to_ts"))
    parties = episode_windows.withColumn("mmsi", explode(array(*VESSEL_PAIR)))
    episode_vessels = parties.unionByName(
        nearby.filter(in_window).select("a.*", "b.mmsi")
    ).distinct()

    vessel_windows = episode_vessels.withColumn(
        "place", struct(*POSITION_COLUMNS)
    ).drop(*POSITION_COLUMNS)
    role = when(col("mmsi").isin(*map(col, VESSEL_PAIR)), "party").otherwise("witness")
    dist_m = distance_m(point("place"), point()).alias("dist_m")
    # The join fans out, so set the partition count to stop AQE from coalescing by input size.
    num_partitions = estimate_num_partitions(clean, clean.count())
    joined = window_join(
        vessel_windows,
        clean.repartition(num_partitions, "mmsi", time_bucket("ts", WINDOW_BIN_S)),
    )
    return joined.select(*EPISODE_KEY, role.alias("role"), *clean.columns, dist_m)


def _get_closest_candidates(episodes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each episode's closest candidate, with the episode's `start_ts`."""
    closest_times = episodes.select(*EPISODE_KEY, col("closest_ts").alias("time_1"))
    closest = least_by("dist_m", "time_2", *candidates.drop("dist_m", "time_2").columns)
    matched = candidates.join(closest_times, [*VESSEL_PAIR, "time_1"])
    return (
        matched.groupBy(*EPISODE_KEY)
        .agg(closest.alias("row"))
        .select("start_ts", "row.*")
    )
