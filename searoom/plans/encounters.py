"""Encounter analysis queries: alternative rules, episodes, incidents and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searoom.operators import (
    approaches,
    backtest,
    collisions,
    encounters,
    episodes,
    incidents,
    networks,
    passes,
    sensitivity,
)
from searoom.plans.stages import PipelineStages, resolve_output_folder
from searoom.settings import DEFAULTS, Settings
from searoom.sources.stored_table import StoredTable


def pair_rule_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count pairs of neighbouring reports, in total and remaining after each pair rule."""
    stages = PipelineStages(spark, data_dir, settings)
    return sensitivity.pair_rule_funnel(stages.clean, settings)


def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how results vary with the distance, speed and course difference thresholds."""
    stages = PipelineStages(spark, data_dir, settings)
    return sensitivity.threshold_sweep(stages.clean, settings)


def exclusion_rule_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top vessel pairs when fishing vessels or service craft are included."""
    stages = PipelineStages(spark, data_dir, settings)
    return sensitivity.exclusion_rule_comparison(stages.steps, settings)


def encounters_within_tolerance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find close pairs of reports up to a minute apart, including across minute boundaries."""
    stages = PipelineStages(spark, data_dir, settings)
    return encounters.encounters_within_tolerance(stages.clean, settings)


def minute_edge_misses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find vessel pairs that the same-minute rule misses or whose distance it overestimates."""
    return encounters.minute_edge_misses(
        encounters_within_tolerance(spark, data_dir, settings)
    )


def top_vessel_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the `settings.top_k` closest distinct vessel pairs (ten by default)."""
    stages = PipelineStages(spark, data_dir, settings)
    return encounters.top_vessel_pairs(stages.candidates, settings.top_k)


def worldwide_encounters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find close encounters worldwide, aggregated per vessel pair and minute."""
    stages = PipelineStages(spark, data_dir, settings)
    return encounters.aggregate_encounters_by_minute(stages.points(), settings)


def closest_point_of_approach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict nearby vessels' closest approach distance and time at constant speed and course."""
    stages = PipelineStages(spark, data_dir, settings)
    return approaches.closest_point_of_approach(stages.clean, settings)


def approach_warning_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest approach warnings: encounters predicted, lead time and false positives."""
    stages = PipelineStages(spark, data_dir, settings)
    predictions = approaches.closest_point_of_approach(stages.clean, settings)
    return backtest.approach_warning_backtest(predictions, stages.episodes)


def passes_between_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find close passes on interpolated tracks and flag those the report-based search detected."""
    stages = PipelineStages(spark, data_dir, settings)
    return passes.passes_between_reports(
        stages.points(), stages.clean, stages.candidates, settings
    )


def nearest_vessel_per_minute(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each moving vessel's neighbours within a mile, and the nearest one, per minute."""
    stages = PipelineStages(spark, data_dir, settings)
    return approaches.nearest_vessel_per_minute(stages.clean)


def parallel_sailing_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find periods of towing, escorting and slow overtaking, which the course rule filters out."""
    stages = PipelineStages(spark, data_dir, settings)
    return approaches.parallel_sailing_spells(stages.clean, settings)


def encounter_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per two-vessel episode, with its start, end and closest approach."""
    stages = PipelineStages(spark, data_dir, settings)
    return episodes.encounter_episodes(stages.candidates, settings)


def time_aligned_separation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each episode's minimum distance between positions aligned to the same second."""
    stages = PipelineStages(spark, data_dir, settings)
    return episodes.time_aligned_separation(stages.episodes, stages.valid, settings)


def encounter_aftermath(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect signs of contact: vessels that slow sharply or stop reporting after an episode."""
    stages = PipelineStages(spark, data_dir, settings)
    return episodes.encounter_aftermath(stages.episodes, stages.valid)


def encounter_geometry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each episode as head-on, crossing or overtaking."""
    stages = PipelineStages(spark, data_dir, settings)
    return episodes.encounter_geometry(stages.episodes, stages.valid)


def rescue_responses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find service craft that arrived at the site of a very close episode, with response times."""
    stages = PipelineStages(spark, data_dir, settings)
    return episodes.rescue_responses(stages.episodes, stages.valid, settings)


def collision_suspects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find episodes with several collision indicators: contact, slowdown, signal loss, rescue."""
    stages = PipelineStages(spark, data_dir, settings)
    return collisions.collision_suspects(stages.episodes, stages.valid, settings)


def give_way_assessment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assess whether each vessel in an episode had to give way, and what action it took."""
    stages = PipelineStages(spark, data_dir, settings)
    return collisions.give_way_assessment(stages.episodes, stages.valid)


def episode_review_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw a weighted sample of episodes, stratified by distance band, for manual review."""
    stages = PipelineStages(spark, data_dir, settings)
    return episodes.sample_episodes_for_review(stages.episodes)


def encounter_network_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the connected components of the vessel encounter graph."""
    stages = PipelineStages(spark, data_dir, settings)
    return networks.encounter_network_components(stages.candidates)


def multi_vessel_situations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge concurrent episodes that share a vessel into situations of three or more vessels."""
    stages = PipelineStages(spark, data_dir, settings)
    return networks.multi_vessel_situations(stages.episodes)


def incident_tracks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the tracks around each reported incident, sorted for fast lookup."""
    stages = PipelineStages(spark, data_dir, settings)
    tracks = incidents.incident_tracks(
        stages.table("incident_reports"), stages.valid, settings
    )
    sort_cols = ["incident_id", "mmsi", "ts"]
    table = StoredTable(
        spark, resolve_output_folder(spark, output_dir, "incident_tracks")
    )
    table.replace(tracks.repartition("incident_id").sortWithinPartitions(*sort_cols))
    return table.read()


def incident_match_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check which reported incidents the search detected, with a reason for each miss."""
    stages = PipelineStages(spark, data_dir, settings)
    incident_reports = stages.table("incident_reports")
    return incidents.incident_match_check(
        incident_reports, stages.episodes, stages.valid, stages.clean, settings
    )
