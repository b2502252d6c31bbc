"""The main job: find the closest encounter and write its summary, tracks and the top encounters."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, to_date, when

from searoom.functions import rules
from searoom.functions.columns import all_of
from searoom.operators.cases import SUMMARY_HEADING, build_summary_lines
from searoom.operators.cleaning import clean_positions, count_reports, parse_reports
from searoom.operators.encounters import (
    candidates_to_events,
    extract_event_tracks,
    find_candidates,
    top_encounters,
)
from searoom.settings import DEFAULTS, Settings
from searoom.sources import result_files
from searoom.sources.position_csv import (
    MAX_NAMES_SHOWN,
    PositionFiles,
    read_position_files,
)
from searoom.sources.scratch import materialize_with_count
from searoom.sources.tables import create_local_relation, collect_to_local_relation

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchResult:
    """The result of a search. `event` and `summary` are empty if there are no candidates."""

    n_clean: int
    n_candidates: int
    event: DataFrame
    summary: list[str]


def search_files(
    spark: SparkSession, pattern: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run `search_reports` on the CSV files that match a pattern. Raise an error if none match."""
    return search_reports(read_position_files(spark, pattern), output_dir, settings)


def search_reports(
    raw: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Call `run_search` and return any closest encounter with `n_clean` and `n_candidates`."""
    result = run_search(raw, output_dir, settings)
    counts = {"n_clean": result.n_clean, "n_candidates": result.n_candidates}
    return result.event.withColumns(
        {name: lit(n).cast("bigint") for name, n in counts.items()}
    )


def run_search(
    raw: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> SearchResult:
    """Run the full search and write its three result files, overwriting any previous results.

    If there are no candidates, no result files are created and existing ones are truncated.
    """
    spark = raw.sparkSession
    result_files.write_status(spark, output_dir, has_results=False)
    clean = clean_positions(raw, settings)
    n_clean = log_clean_row_count(clean)
    candidates, n_candidates = materialize_candidates(clean, settings)

    top = collect_to_local_relation(top_encounters(candidates, settings.top_k))
    event = candidates_to_events(top.filter(col("rank_no") == 1))
    summary = [line.line_text for line in build_summary_lines(event).collect()]
    if summary:
        result_files.write_summary(spark, [*SUMMARY_HEADING, *summary], output_dir)
        result_files.write_top_encounters(top, output_dir)
        result_files.write_tracks(
            extract_event_tracks(clean, event.first(), settings), output_dir
        )
        log.info(
            "closest encounter, written to %s:\n%s", output_dir, "\n".join(summary)
        )
    else:
        result_files.truncate_stale_results(spark, output_dir)
        log.info("no encounter was found")
    counts = {"n_clean": n_clean, "n_candidates": n_candidates}
    result_files.write_status(spark, output_dir, has_results=bool(summary), **counts)
    return SearchResult(n_clean, n_candidates, event, summary)


def run_search_with_diagnostics(
    spark: SparkSession, pattern: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Search CSV files and return input and result diagnostics as (`item`, `item_value`) rows.

    An unattended run can succeed on the wrong input. To help detect this, the diagnostics list the
    matched files and the days in the period that have no valid reports.
    """
    files = PositionFiles(spark, pattern)
    valid_day = when(all_of(rules.validity_rules(settings).values()), to_date("ts"))
    reports = parse_reports(
        files.reports().drop("file_name", "rot", "heading", "imo", "callsign")
    )
    parsed, n_read, days = materialize_with_count(reports, collect_set(valid_day))
    missing_days = ",".join(
        day.isoformat() for day in _days_of_period(settings) if day not in days
    )
    log.info("%d rows read; days without reports: %s", n_read, missing_days or "none")

    result = run_search(parsed.drop("ts"), output_dir, settings)
    items = [
        ("files_matched", str(len(files.names))),
        *(
            (f"file_{n}", name)
            for n, name in enumerate(files.names[:MAX_NAMES_SHOWN], start=1)
        ),
        ("rows_read", str(n_read)),
        ("days_without_reports", missing_days),
        ("clean_rows", str(result.n_clean)),
        ("candidates", str(result.n_candidates)),
        *(tuple(line.split(": ", 1)) for line in result.summary),
    ]
    return create_local_relation(spark, items, "item string, item_value string")


def log_clean_row_count(clean: DataFrame) -> int:
    """Log and return the number of reports left after cleaning."""
    n_clean = count_reports(clean)
    log.info("%d clean reports", n_clean)
    return n_clean


def materialize_candidates(
    clean: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, int]:
    """Materialize the encounter candidates to files, log their count and return both."""
    candidates, n_candidates = materialize_with_count(find_candidates(clean, settings))
    log.info("%d encounter candidates", n_candidates)
    return candidates, n_candidates


def _days_of_period(settings: Settings) -> list[date]:
    last = settings.period_end - timedelta(microseconds=1)
    return [
        *map(
            date.fromordinal,
            range(settings.period_start.toordinal(), last.toordinal() + 1),
        )
    ]
