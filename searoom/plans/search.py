"""Queries for the end-to-end encounter search and for each of its stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searoom.jobs import charts, search
from searoom.jobs.clean_store import CleanStore
from searoom.jobs.dossiers import write_dossiers
from searoom.jobs.separate_searches import backfill_daily_searches, search_watch_areas
from searoom.operators import cases, encounters
from searoom.plans.stages import PipelineStages, resolve_output_folder
from searoom.primitives.copies import expand_copies
from searoom.settings import DEFAULTS, Settings
from searoom.sources import result_files
from searoom.sources.deliveries import deliver_csv_files
from searoom.sources.position_csv import read_position_files
from searoom.sources.reports import read_reports
from searoom.sources.scratch import materialize, new_scratch_path
from searoom.sources.tables import collect_to_local_relation, read_table


def _restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    folder = new_scratch_path(spark)
    deliver_csv_files(read_table(spark, data_dir, "ais_csv_lines"), folder)
    return folder


def load_position_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived daily CSV files and read them into one typed DataFrame."""
    return read_position_files(spark, _restore_csv_files(spark, data_dir))


def valid_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return reports that are complete, within the study period and sent by a vessel."""
    return PipelineStages(spark, data_dir, settings).valid


def area_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid reports in the search area, with their distance from its centre."""
    return PipelineStages(spark, data_dir, settings).in_area


def implied_speeds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each report in the search area with its implied speed and a plausibility flag."""
    stages = PipelineStages(spark, data_dir, settings)
    return expand_copies(materialize(stages.steps))


def clean_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return plausible reports of moving vessels that are not stationary, fishing or on duty."""
    stages = PipelineStages(spark, data_dir, settings)
    search.log_clean_row_count(stages.clean)
    return expand_copies(stages.clean)


def bucketed_positions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Store clean positions with their grid cell and minute so later searches can skip cleaning."""
    store = CleanStore(
        spark, resolve_output_folder(spark, output_dir, "bucketed_positions")
    )
    store.replace(PipelineStages(spark, data_dir, settings).clean, settings)
    return store.rows()


def encounter_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all report pairs in which two vessels under way come close on different courses."""
    candidates, _ = search.materialize_candidates(
        PipelineStages(spark, data_dir, settings).clean, settings
    )
    return candidates


def top_encounters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the `settings.top_k` closest candidates and write them to a CSV file."""
    stages = PipelineStages(spark, data_dir, settings)
    top = collect_to_local_relation(
        encounters.top_encounters(stages.candidates, settings.top_k)
    )
    result_files.write_top_encounters(
        top, resolve_output_folder(spark, output_dir, "top_encounters")
    )
    return top


def closest_encounter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the closest encounter as one row with both vessels, their reports and the midpoint."""
    stages = PipelineStages(spark, data_dir, settings)
    return encounters.closest_encounter(stages.candidates)


def closest_encounter_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return labelled summary lines for the closest encounter and write them to a text file."""
    lines = collect_to_local_relation(
        cases.build_summary_lines(closest_encounter(spark, data_dir, settings))
    )
    folder = resolve_output_folder(spark, output_dir, "closest_encounter_summary")
    if texts := [text for _, text in sorted(lines.collect())]:
        result_files.write_summary(spark, [*cases.SUMMARY_HEADING, *texts], folder)
    else:
        result_files.truncate_stale_results(spark, folder, [result_files.SUMMARY_FILE])
    return lines


def closest_encounter_tracks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return both vessels' clean reports around the closest encounter and write them to CSV."""
    stages = PipelineStages(spark, data_dir, settings)
    event = encounters.closest_encounter(stages.candidates)
    tracks = materialize(
        encounters.extract_event_tracks(stages.clean, event.first(), settings)
    )
    result_files.write_tracks(
        tracks, resolve_output_folder(spark, output_dir, "closest_encounter_tracks")
    )
    return expand_copies(tracks).select(*result_files.TRACK_HEADER)


def closest_encounter_job(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the main job on the archived CSVs: clean, search and write the three result files."""
    folder = resolve_output_folder(spark, output_dir, "closest_encounter_job")
    return search.search_files(
        spark, _restore_csv_files(spark, data_dir), folder, settings
    )


def search_run_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the main job and report matched files, days without data, counts and the event."""
    folder = resolve_output_folder(spark, output_dir, "search_run_report")
    return search.run_search_with_diagnostics(
        spark, _restore_csv_files(spark, data_dir), folder, settings
    )


def encounter_dossier_job(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a dossier of participant and witness tracks per encounter, from the clean store."""
    clean_dir = data_dir
    if not CleanStore(spark, data_dir).exists:
        clean_dir = new_scratch_path(spark)
        bucketed_positions(spark, data_dir, settings, clean_dir)
    folder = resolve_output_folder(spark, output_dir, "encounter_dossier_job")
    return write_dossiers(spark, clean_dir, folder, settings)


def plot_data_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare chart data for each archived run: lines, labels, endpoints and the event."""
    folder = resolve_output_folder(spark, output_dir, "plot_data_job")
    return charts.chart_results(spark, data_dir, folder)


def search_then_plot_job(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the search, then prepare chart data from its output files."""
    folder = resolve_output_folder(spark, output_dir, "search_then_plot_job")
    return charts.search_then_chart(read_reports(spark, data_dir), folder, settings)


def daily_search_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Search each delivery day's reports separately and return the closest encounter per day."""
    folder = resolve_output_folder(spark, output_dir, "daily_search_backfill")
    return backfill_daily_searches(read_reports(spark, data_dir), folder, settings)


def multi_area_search(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Search each watch area separately and return the closest encounter per area."""
    stages = PipelineStages(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output_dir, "multi_area_search")
    return search_watch_areas(stages.raw, stages.table("watch_areas"), folder, settings)
