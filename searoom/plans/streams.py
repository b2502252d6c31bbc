"""Streaming jobs that replay a full archive in several deliveries, resuming for each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searoom.plans.stages import resolve_output_folder
from searoom.settings import DEFAULTS, Settings
from searoom.sources.deliveries import split_by_file, split_by_file_date
from searoom.sources.reports import read_reports
from searoom.sources.tables import read_table
from searoom.streaming.alerts import SilenceAlerts, SpeedAlerts
from searoom.streaming.encounters import EncounterCandidates, EncounterEpisodes
from searoom.streaming.job import StreamJob
from searoom.streaming.positions import FileIngest, LatestPositions, UniqueReports
from searoom.streaming.traffic import AreaTraffic

REPLAY_DELIVERIES = 3
# Approximate size of one report in a daily file.
REPORT_BYTES = 128


def _replay_reports(job: StreamJob, data_dir: str) -> DataFrame:
    reports = read_reports(job.spark, data_dir)
    max_reports = job.settings.stream_batch_bytes / REPORT_BYTES
    return job.replay(split_by_file_date(reports, REPLAY_DELIVERIES, max_reports))


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Watch a folder for CSV files and append their valid reports from the search area."""
    folder = resolve_output_folder(spark, output_dir, "stream_file_ingest")
    deliveries = split_by_file(
        read_table(spark, data_dir, "ais_csv_lines"), REPLAY_DELIVERIES
    )
    return FileIngest(spark, folder, settings).replay(deliveries)


def stream_unique_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate a stream's on-time positions and quarantine reports that are not on time."""
    folder = resolve_output_folder(spark, output_dir, "stream_unique_reports")
    return _replay_reports(UniqueReports(spark, folder, settings), data_dir)


def stream_latest_positions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a live table of every vessel's last known position."""
    folder = resolve_output_folder(spark, output_dir, "stream_latest_positions")
    return _replay_reports(LatestPositions(spark, folder, settings), data_dir)


def stream_speed_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Alert when a vessel's reports in the stream imply an implausibly high speed."""
    folder = resolve_output_folder(spark, output_dir, "stream_speed_alerts")
    return _replay_reports(SpeedAlerts(spark, folder, settings), data_dir)


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Alert when a vessel under way in the search area stops reporting."""
    folder = resolve_output_folder(spark, output_dir, "stream_silence_alerts")
    return _replay_reports(SilenceAlerts(spark, folder, settings), data_dir)


def stream_encounter_candidates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect close encounters in a report stream."""
    folder = resolve_output_folder(spark, output_dir, "stream_encounter_candidates")
    return _replay_reports(EncounterCandidates(spark, folder, settings), data_dir)


def stream_encounter_episodes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain one alert per encounter episode between two vessels in a report stream."""
    folder = resolve_output_folder(spark, output_dir, "stream_encounter_episodes")
    return _replay_reports(EncounterEpisodes(spark, folder, settings), data_dir)


def stream_area_traffic(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate traffic per watch area over a one-hour sliding window."""
    folder = resolve_output_folder(spark, output_dir, "stream_area_traffic")
    areas = read_table(spark, data_dir, "watch_areas")
    return _replay_reports(AreaTraffic(spark, folder, areas, settings), data_dir)
