"""Audit queries for feed data quality, the impact of cleaning rules and archived runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searoom.operators import cases, cleaning, quality, sketches, tracks, vessels
from searoom.plans.stages import PipelineStages
from searoom.settings import DEFAULTS, Settings
from searoom.sources.reports import read_reports
from searoom.sources.tables import read_table


def cleaning_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the input and removed reports for each cleaning rule."""
    return quality.cleaning_funnel(read_reports(spark, data_dir), settings)


def field_quality_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile missing and out-of-range values per field and delivery date."""
    return quality.field_quality_profile(read_reports(spark, data_dir), settings)


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, future-dated, duplicate and conflicting reports per delivery date."""
    return quality.feed_delivery_report(read_reports(spark, data_dir))


def heavy_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MMSIs with an excessive report volume in the raw feed."""
    return quality.heavy_transmitters(read_reports(spark, data_dir))


def keyword_exclusion_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List vessels that match service keywords, flagging substring-only matches."""
    stages = PipelineStages(spark, data_dir, settings)
    return quality.keyword_exclusion_audit(stages.in_area, settings)


def status_speed_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find moving vessels excluded from the search because they report a stationary status."""
    stages = PipelineStages(spark, data_dir, settings)
    return quality.status_speed_conflicts(stages.in_area, settings)


def two_sided_glitches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect position jumps using both neighbours, to avoid flagging valid reports after them."""
    stages = PipelineStages(spark, data_dir, settings)
    return cleaning.two_sided_glitches(stages.in_area, settings)


def clean_positions_revised(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean positions with rules that drop fewer valid reports and exclude all service craft."""
    stages = PipelineStages(spark, data_dir, settings)
    return cleaning.clean_positions_revised(stages.in_area, settings)


def approx_speed_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate upper quantiles of implied speed per ship type, to evaluate the speed threshold."""
    stages = PipelineStages(spark, data_dir, settings)
    return sketches.implied_speed_quantiles(stages.steps)


def shared_mmsi_suspects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the days on which frequent position jumps suggest that several vessels share an MMSI."""
    stages = PipelineStages(spark, data_dir, settings)
    return tracks.shared_mmsi_suspects(stages.points(through="longitude"), settings)


def vessel_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each vessel in the area: name, track endpoints, mean speed and cleaning results."""
    stages = PipelineStages(spark, data_dir, settings)
    return vessels.vessel_activity(stages.steps, settings)


def vessel_name_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the names each vessel reported, with their validity periods."""
    stages = PipelineStages(spark, data_dir, settings)
    return vessels.vessel_name_history(stages.valid)


def summary_file_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived summary files into a searchable table of labels and values."""
    return cases.parse_summary_fields(read_table(spark, data_dir, "case_summaries"))


def case_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived run for files that are missing, corrupt or from another run."""
    return cases.case_archive_audit(
        read_table(spark, data_dir, "case_summaries"),
        read_table(spark, data_dir, "case_tracks"),
    )
