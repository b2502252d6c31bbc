"""Prepare chart data from search results, as a standalone job or directly after a search."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from searoom.functions import rules
from searoom.functions.columns import first_failed_rule
from searoom.jobs.search import run_search
from searoom.operators.cases import (
    EVENT_COLUMNS,
    TRACK_SORT_COLUMNS,
    parse_case_events,
    chart_marks,
    build_chart_points,
)
from searoom.settings import DEFAULTS, Settings
from searoom.sources import result_files
from searoom.sources.files import Files
from searoom.sources.scratch import materialize
from searoom.sources.stored_table import StoredTable
from searoom.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

ARCHIVE_TABLES = ("case_summaries", "case_tracks")


def chart_results(spark: SparkSession, results_dir: str, output_dir: str) -> DataFrame:
    """Run `prepare_charts` on a directory of search results.

    The directory can contain a single run's output, one subdirectory per run, or an archive of
    runs stored as the `case_summaries` and `case_tracks` tables.
    """
    fs = Files(spark)
    if all(fs.exists(table_path(results_dir, name)) for name in ARCHIVE_TABLES):
        summaries, tracks = (
            read_table(spark, results_dir, name) for name in ARCHIVE_TABLES
        )
    elif fs.matches(f"{results_dir}/*/{result_files.SUMMARY_FILE}"):
        summaries, tracks = result_files.read_cases(spark, f"{results_dir}/*")
    else:
        result_files.require_case_files(spark, results_dir)
        summaries, tracks = result_files.read_cases(spark, results_dir)
    return prepare_charts(summaries, tracks, output_dir)


def prepare_charts(
    summaries: DataFrame, tracks: DataFrame, output_dir: str
) -> DataFrame:
    """Write the `chart_lines`, `chart_marks` and `skipped_cases` tables and return the markers.

    Cases that cannot be charted are recorded with a reason and don't fail the job.
    """
    spark = summaries.sparkSession
    lines_table, markers_table, skipped_table = (
        StoredTable(spark, f"{output_dir}/{name}")
        for name in ("chart_lines", "chart_marks", "skipped_cases")
    )
    events = materialize(parse_case_events(summaries))
    lines_table.replace(build_chart_points(events, tracks).orderBy(*TRACK_SORT_COLUMNS))
    markers_table.replace(chart_marks(events, lines_table.read()))
    skipped_table.replace(_skipped_cases(summaries, tracks, events))
    for row in skipped_table.read().groupBy("reason").count().collect():
        log.warning("%d cases have no chart: %s", row["count"], row["reason"])
    return markers_table.read()


def _skipped_cases(
    summaries: DataFrame, tracks: DataFrame, events: DataFrame
) -> DataFrame:
    validation_rules = {
        "no_summary": col("has_summary"),
        "no_tracks": col("has_tracks"),
        "bad_summary": rules.has_fields(*EVENT_COLUMNS),
    }
    cases_with_tracks = tracks.select(
        "case_id", lit(True).alias("has_tracks")
    ).distinct()
    return (
        summaries.select("case_id", lit(True).alias("has_summary"))
        .join(events, "case_id", "left")
        .join(cases_with_tracks, "case_id", "full")
        .select("case_id", first_failed_rule(validation_rules).alias("reason"))
        .filter(col("reason").isNotNull())
    )


def search_then_chart(
    raw: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the search, then prepare chart data using only the search's output files.

    Returns one marker row per vessel, or no rows if there is no candidate. If the search fails,
    the chart stage does not run.
    """
    spark = raw.sparkSession
    if run_search(raw, output_dir, settings).summary:
        result_files.require_case_files(spark, output_dir)
    # Each file is read by a single task anyway; an explicit coalesce(1) avoids downstream shuffles.
    summary, tracks = (
        df.coalesce(1) for df in result_files.read_cases(spark, output_dir)
    )
    return prepare_charts(summary, tracks, output_dir).drop("case_id")
