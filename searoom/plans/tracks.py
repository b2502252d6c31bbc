"""Queries on individual vessel tracks, not limited to the search area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searoom.operators import places, simplification, track_repair, tracks
from searoom.operators.episodes import with_near_encounter
from searoom.plans.stages import PipelineStages
from searoom.settings import DEFAULTS, Settings


def track_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one usable point per vessel and second, with its report and position counts."""
    stages = PipelineStages(spark, data_dir, settings)
    return tracks.build_counted_track_points(stages.valid)


def track_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split tracks at long reporting gaps into segments with duration, distance and speed."""
    stages = PipelineStages(spark, data_dir, settings)
    return tracks.track_segments(stages.points(through="sog"), settings)


def resampled_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample each vessel's track to whole minutes, wherever its position is known."""
    stages = PipelineStages(spark, data_dir, settings)
    return tracks.resampled_tracks(stages.points(through="longitude"), settings)


def simplified_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simplify tracks so that every dropped position can be reconstructed to within 50 metres."""
    stages = PipelineStages(spark, data_dir, settings)
    return simplification.simplified_tracks(
        stages.points(through="longitude"), settings
    )


def last_good_speed_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag each track point as accepted if it is reachable from the last accepted point."""
    stages = PipelineStages(spark, data_dir, settings)
    return track_repair.last_good_speed_filter(
        stages.points(through="longitude"), settings
    )


def shared_mmsi_track_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each MMSI into tracks, separating outliers and the vessels that share it."""
    stages = PipelineStages(spark, data_dir, settings)
    assigned = track_repair.assign_tracks(stages.points(through="longitude"), settings)
    return track_repair.summarize_tracks(assigned)


def sharp_manoeuvres(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect sudden turns and decelerations, and flag those that occur near an encounter."""
    stages = PipelineStages(spark, data_dir, settings)
    return with_near_encounter(
        tracks.sharp_manoeuvres(stages.points(), settings), stages.episodes
    )


def stationary_stops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find when and where vessels were stationary, in port or at sea."""
    stages = PipelineStages(spark, data_dir, settings)
    return places.stationary_stops(
        stages.points(through="sog"), stages.table("ports"), settings
    )


def port_to_port_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the voyages between each pair of ports, with their typical duration."""
    return places.port_to_port_flows(stationary_stops(spark, data_dir, settings))


def watch_area_visits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vessel visit to a watch area and whether its exit was observed."""
    stages = PipelineStages(spark, data_dir, settings)
    points = stages.points(through="longitude")
    return places.watch_area_visits(points, stages.table("watch_areas"), settings)
