"""Run the incremental jobs over a full archive, simulating delivery in batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from searoom.jobs.ingest import Ingest
from searoom.jobs.merges import EncounterTable, PositionTable, VesselRegistry
from searoom.jobs.repair import repair_reports
from searoom.plans.stages import resolve_output_folder
from searoom.settings import DEFAULTS, Settings
from searoom.sources.deliveries import split_by_file_date
from searoom.sources.reports import read_reports
from searoom.sources.tables import read_table


def ingest_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest valid CSV lines, quarantine invalid ones, and reconcile line counts per file."""
    ingest = Ingest(
        spark,
        resolve_output_folder(spark, output_dir, "ingest_with_quarantine"),
        settings,
    )
    ingest.load_lines(read_table(spark, data_dir, "ais_csv_lines"))
    return ingest.account()


def report_repair_job(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Repair reports with a malformed timestamp, a clock rollover, or a missing MMSI or speed."""
    output_path = resolve_output_folder(spark, output_dir, "report_repair_job")
    return repair_reports(read_reports(spark, data_dir), output_path, settings)


def daily_position_merge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Merge report batches into a table with one position per vessel and second."""
    output_path = resolve_output_folder(spark, output_dir, "daily_position_merge")
    position_table = PositionTable(spark, output_path, settings)
    for batch in split_by_file_date(read_reports(spark, data_dir), n_batches):
        position_table.merge(batch)
    return position_table.read()


def vessel_registry_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Upsert report batches into a registry of each vessel's latest attributes."""
    output_path = resolve_output_folder(spark, output_dir, "vessel_registry_upsert")
    registry = VesselRegistry(spark, output_path, settings)
    for batch in split_by_file_date(read_reports(spark, data_dir), n_batches):
        registry.merge(batch)
    return registry.read()


def encounter_table_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    old_version_until: date = date(2021, 12, 15),
) -> DataFrame:
    """Store candidates as of `old_version_until`, refresh with later files and return changes."""
    output_path = resolve_output_folder(spark, output_dir, "encounter_table_refresh")
    table = EncounterTable(spark, output_path, settings)
    reports = read_reports(spark, data_dir)
    table.refresh(reports.filter(col("file_date") <= old_version_until))
    return table.refresh(reports)
