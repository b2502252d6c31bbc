"""Queries that map and aggregate vessel traffic and encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searoom.operators import exposure, networks, sketches, traffic
from searoom.operators.vessels import vessel_register
from searoom.plans.stages import PipelineStages, resolve_output_folder
from searoom.settings import DEFAULTS, Settings
from searoom.sources.stored_table import StoredTable


def traffic_density_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate moving traffic per grid cell, for each day and for the whole period."""
    stages = PipelineStages(spark, data_dir, settings)
    return traffic.traffic_density_grid(stages.clean, settings)


def neighbourhood_congestion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the congestion in each grid cell's neighbourhood and when it occurs."""
    stages = PipelineStages(spark, data_dir, settings)
    return traffic.neighbourhood_congestion(stages.clean, settings)


def reception_gap_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map reporting gaps of vessels under way, to distinguish poor reception from accidents."""
    stages = PipelineStages(spark, data_dir, settings)
    return traffic.reception_gap_grid(stages.points(through="sog"), settings)


def encounter_risk_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute encounter frequency relative to traffic volume for each grid cell."""
    stages = PipelineStages(spark, data_dir, settings)
    return traffic.encounter_risk_grid(stages.clean, stages.episodes, settings)


def expected_pass_frequency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the close passes per grid cell from its traffic, whether or not observed."""
    return exposure.expected_pass_frequency(
        PipelineStages(spark, data_dir, settings).clean, settings
    )


def encounter_hotspots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find contiguous areas with a high concentration of encounters."""
    stages = PipelineStages(spark, data_dir, settings)
    return networks.encounter_hotspots(stages.episodes, settings)


def vessel_encounter_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank vessels by their encounters and report their time under way."""
    stages = PipelineStages(spark, data_dir, settings)
    return traffic.vessel_encounter_rates(stages.clean, stages.episodes)


def ship_type_encounter_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate encounter counts and distances for each pair of ship types."""
    stages = PipelineStages(spark, data_dir, settings)
    return traffic.ship_type_encounter_matrix(
        stages.episodes, vessel_register(stages.valid)
    )


def approx_distinct_vessels(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Store a sketch per watch area and day, and estimate distinct vessels from the sketches."""
    stages = PipelineStages(spark, data_dir, settings)
    points = stages.points(through="longitude")
    table = StoredTable(
        spark, resolve_output_folder(spark, output_dir, "approx_distinct_vessels")
    )
    table.replace(sketches.daily_vessel_sketches(points, stages.table("watch_areas")))
    return sketches.running_vessel_estimates(table.read())
