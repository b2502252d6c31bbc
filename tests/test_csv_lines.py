"""Tests that all CSV readers parse edge-case lines consistently. The test data is synthetic."""

from __future__ import annotations

import pytest

from searoom.jobs.ingest import Ingest
from searoom.jobs.search import run_search_with_diagnostics, search_files
from searoom.plans import search
from searoom.sources.position_csv import read_position_files
from searoom.streaming.positions import FileIngest
from tests.builders import (
    A,
    B,
    C,
    csv_line,
    make_encounter,
    make_report,
    collect_sorted_rows,
    write_csv,
    write_tables,
)

FIRST, SECOND = map(csv_line, make_encounter(A, B))
WIDE_LINE = "," * 2_000_000
FILES = {
    "blank first.csv": ["", FIRST, "\t", "  "],
    "data first.csv": [csv_line(make_report(C)), WIDE_LINE, f'{SECOND},"x"{WIDE_LINE}'],
    "only header.csv": ["# Timestamp"],
}
EXPECTED_ROWS = [
    ("blank first.csv", None),
    ("blank first.csv", A),
    ("data first.csv", None),
    ("data first.csv", B),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("files")
    for name, lines in FILES.items():
        (path / name).write_text("\n".join(lines))
    return str(path)


def test_readers_skip_first_line_and_tolerate_malformed_lines(spark, folder, tmp_path):
    lines = [
        (name, *line)
        for name, file_lines in FILES.items()
        for line in enumerate(file_lines, 1)
    ]
    restored_df = search.load_position_files(
        spark, write_tables(tmp_path, ais_csv_lines=lines)
    )
    for df in (read_position_files(spark, folder), restored_df):
        assert collect_sorted_rows(df, "file_name", "mmsi") == EXPECTED_ROWS


def test_only_headers_are_skipped_across_partition_and_batch_boundaries(
    spark, tmp_path
):
    session = spark.newSession()
    options = {
        "files.maxPartitionBytes": 2000,
        "files.openCostInBytes": 1,
        "execution.arrow.maxRecordsPerBatch": 3,
    }
    for name, value in options.items():
        session.conf.set(f"spark.sql.{name}", value)
    for n_rows in (0, 1, 2, 3, 5, 100):
        write_csv(tmp_path / f"{n_rows}.csv", [make_report(n_rows)] * n_rows)
    counts_df = read_position_files(session, str(tmp_path)).groupBy("mmsi").count()
    assert collect_sorted_rows(counts_df) == [
        (n_rows, n_rows) for n_rows in (1, 2, 3, 5, 100)
    ]


def test_ingest_counts_reconcile_with_loaded_rows(spark, folder, tmp_path):
    ingest = Ingest(spark, str(tmp_path))
    ingest.load_files(folder)
    totals_df = ingest.account().groupBy("file_name").sum("n_lines")
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        read_position_files(spark, folder).groupBy("file_name").count()
    )
    assert collect_sorted_rows(ingest.reports.read(), "mmsi") == [(A,), (B,)]
    assert collect_sorted_rows(ingest.quarantine.read(), "line_no", "outcome") == [
        (2, "bad_timestamp"),
        (3, "short_line"),
    ]


def test_search_and_stream_read_both_valid_reports(spark, folder, tmp_path):
    event_df = search_files(spark, folder, f"{tmp_path}/search")
    assert collect_sorted_rows(event_df, "mmsi_a", "mmsi_b", "n_clean") == [(A, B, 2)]
    stream = FileIngest(spark, f"{tmp_path}/stream")
    stream.run(folder)
    assert collect_sorted_rows(stream.result(), "mmsi") == [(A,), (B,)]


def test_diagnostics_list_files_missing_days_and_event(spark, folder, tmp_path):
    diagnostics = dict(
        run_search_with_diagnostics(spark, folder, str(tmp_path)).collect()
    )
    assert [diagnostics.get(f"file_{n}") for n in (1, 2, 3, 4)] == [*FILES, None]
    counts = [
        diagnostics[name]
        for name in ("files_matched", "rows_read", "clean_rows", "candidates")
    ]
    assert counts == ["3", "4", "2", "1"]
    missing_days = [f"2021-12-{day:02d}" for day in range(1, 32) if day != 10]
    assert diagnostics["days_without_reports"] == ",".join(missing_days)
    assert (diagnostics["Timestamp"], diagnostics["Min distance"]) == (
        "2021-12-10 12:00:00",
        "100.0 m",
    )

    header_only_diagnostics = dict(
        run_search_with_diagnostics(spark, f"{folder}/only*", str(tmp_path)).collect()
    )
    assert (
        header_only_diagnostics["rows_read"],
        header_only_diagnostics["candidates"],
        len(header_only_diagnostics),
    ) == ("0", "0", 6)
