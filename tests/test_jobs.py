"""Tests for batch job output files, crash recovery and idempotent reruns."""

from __future__ import annotations

import csv
import json
import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from searoom.jobs.charts import chart_results, search_then_chart
from searoom.jobs.ingest import Ingest
from searoom.jobs.merges import EncounterTable, PositionTable, VesselRegistry
from searoom.jobs.repair import repair_reports
from searoom.jobs.search import search_reports
from searoom.jobs.separate_searches import backfill_daily_searches
from searoom.operators.encounters import CANDIDATE_COLUMNS
from searoom.plans import search
from searoom.sources.result_files import (
    RESULT_FILES,
    STATUS_FILE,
    SUMMARY_FILE,
    TOP_ENCOUNTERS_FILE,
    TRACKS_FILE,
)
from searoom.sources.stored_table import StoredTable
from tests.builders import (
    A,
    B,
    C,
    D,
    at,
    delay_reports,
    make_encounter,
    north,
    raw,
    make_report,
    collect_sorted_rows,
    make_voyage,
    write_csv,
    write_tables,
)
from tests.comparison import assert_same_rows, run_reference_query
from tests.faults import SimulatedCrash, stopping_before_commit

DAY = 86_400


def read_csv(path):
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.DictReader(file))


def get_files_by_day(table):
    return {path.split("=")[1][:10]: path for path in table.read().inputFiles()}


def test_closest_encounter_job_outputs_match_reference_sql(
    spark, awkward_dir, tmp_path
):
    reports = run_reference_query("load_position_files", awkward_dir).drop_columns(
        "file_name"
    )
    placeholder_dates = pa.repeat(date(2021, 12, 1), reports.num_rows)
    pq.write_table(
        reports.append_column("file_date", placeholder_dates),
        tmp_path / "ais_reports.parquet",
    )

    def get_expected(query_name):
        return run_reference_query(query_name, str(tmp_path))

    output_dir = tmp_path / "new" / "folder"
    event_df = search.closest_encounter_job(
        spark, awkward_dir, output_dir=str(output_dir)
    )
    assert_same_rows(
        event_df.drop("n_clean", "n_candidates"), get_expected("closest_encounter")
    )
    expected_counts = (
        get_expected("clean_positions").num_rows,
        get_expected("encounter_candidates").num_rows,
    )
    assert collect_sorted_rows(event_df, "n_clean", "n_candidates") == [expected_counts]

    _, separator, *lines = (
        (output_dir / SUMMARY_FILE).read_text(encoding="utf-8").splitlines()
    )
    expected_summary = get_expected("closest_encounter_summary").sort_by("line_no")
    assert (separator, lines) == ("=" * 40, expected_summary["line_text"].to_pylist())

    top_encounters = read_csv(output_dir / TOP_ENCOUNTERS_FILE)
    expected_distances = (
        get_expected("top_encounters").sort_by("rank_no")["dist_m"].to_pylist()
    )
    assert tuple(top_encounters[0]) == CANDIDATE_COLUMNS
    assert [float(row["dist_m"]) for row in top_encounters] == pytest.approx(
        expected_distances
    )

    tracks = [(row["MMSI"], row["ts"]) for row in read_csv(output_dir / TRACKS_FILE)]
    expected_points = get_expected("closest_encounter_tracks").to_pylist()
    assert tracks == sorted(
        (str(point["mmsi"]), str(point["ts"])) for point in expected_points
    )


def test_search_then_chart_preserves_names_and_duplicates_and_overwrites_on_rerun(
    spark, tmp_path
):
    vessel_name = ' Ærø, "Nord": 2 '
    track_a = make_voyage(A, [-300, 0, 0, 300], vessel_name=vessel_name)
    track_b = make_voyage(B, [-60, 0], north(100), cog=90.0, vessel_name=None)
    markers_df = search_then_chart(raw(spark, track_a + track_b), str(tmp_path))

    latitude = float(f"{(55.225 + north(100)[0]) / 2:.6f}")
    expected_event = (
        at(0),
        latitude,
        14.245,
        pytest.approx(1 / math.cos(math.radians(latitude))),
    )

    def get_endpoints(track):
        return [
            track[index][axis]
            for index in (0, -1)
            for axis in ("latitude", "longitude")
        ]

    assert collect_sorted_rows(markers_df) == [
        (A, f"{vessel_name} ({A})", 4, *get_endpoints(track_a), *expected_event),
        (B, f"{B} ({B})", 2, *get_endpoints(track_b), *expected_event),
    ]
    rerun_df = search_then_chart(raw(spark, make_encounter(C, D)), str(tmp_path))
    assert collect_sorted_rows(rerun_df, "mmsi") == [(C,), (D,)]
    assert search_then_chart(raw(spark, [make_report()]), str(tmp_path)).isEmpty()
    assert [(tmp_path / file_name).read_text() for file_name in RESULT_FILES] == [
        "",
        "",
        "",
    ]
    assert not list(tmp_path.glob("_draft*"))


def test_search_without_candidates_writes_only_status_file(spark, tmp_path):
    assert search_reports(raw(spark, [make_report()]), str(tmp_path)).isEmpty()
    assert [file.name for file in tmp_path.iterdir()] == [STATUS_FILE]
    status = json.loads((tmp_path / STATUS_FILE).read_text())
    assert status == {"has_results": False, "n_clean": 1, "n_candidates": 0}


def test_failed_search_skips_chart(spark, tmp_path):
    with pytest.raises(AnalysisException):
        search_then_chart(raw(spark, make_encounter(A, B)).drop("sog"), str(tmp_path))
    assert not (tmp_path / "chart_marks").exists()


def test_chart_results_records_invalid_runs_and_sorts_valid_tracks_by_time(
    spark, tmp_path
):
    summary = "Timestamp: 2021-12-10 12:00:00\nLatitude: 60\nLongitude: 14\n"
    csv_lines = [f"{A},X,{at(second)},55,14,10\n" for second in (30, 10, 20)]
    tracks_csv = "".join(["MMSI,Name,ts,Latitude,Longitude,SOG\n", *csv_lines])
    runs = {
        "good": {SUMMARY_FILE: summary, TRACKS_FILE: tracks_csv},
        "bad_summary": {SUMMARY_FILE: summary[:20], TRACKS_FILE: tracks_csv},
        "no_tracks": {SUMMARY_FILE: summary},
        "no_summary": {TRACKS_FILE: tracks_csv},
    }
    for run, files in runs.items():
        (tmp_path / "runs" / run).mkdir(parents=True)
        for file_name, text in files.items():
            (tmp_path / "runs" / run / file_name).write_text(text)

    markers_df = chart_results(spark, f"{tmp_path}/runs", str(tmp_path))
    assert collect_sorted_rows(markers_df, "label", "aspect") == [
        (f"X ({A})", pytest.approx(2))
    ]
    lines_df = StoredTable(spark, f"{tmp_path}/chart_lines").read()
    assert [point.ts for point in lines_df.collect()] == [at(10), at(20), at(30)]
    skipped_cases = collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/skipped_cases").read()
    )
    assert len(skipped_cases) == 3 and all(
        case.endswith(reason) for case, reason in skipped_cases
    )
    with pytest.raises(FileNotFoundError, match=TRACKS_FILE):
        chart_results(spark, f"{tmp_path}/runs/no_tracks", str(tmp_path))


def test_ingest_stores_each_line_exactly_once_across_crashes_and_reruns(
    spark, tmp_path
):
    store_dir = f"{tmp_path}/store"
    input_dir = tmp_path / "files"
    write_csv(input_dir / "a.csv", [make_report(A), make_report(5), make_report(A)])
    Ingest(spark, store_dir).load_files(str(input_dir))
    write_csv(input_dir / "b.csv", [make_report(B, DAY), make_report(B, sog=None)])
    with stopping_before_commit(f"{store_dir}/quarantine"), pytest.raises(
        SimulatedCrash
    ):
        Ingest(spark, store_dir).load_files(str(input_dir))
    ingest = Ingest(spark, store_dir)
    ingest.load_files(str(input_dir))

    assert collect_sorted_rows(ingest.account()) == [
        ("a.csv", "accepted", 2, 2),
        ("a.csv", "bad_mmsi", 1, 3),
        ("b.csv", "accepted", 1, 2),
        ("b.csv", "missing_field", 1, 3),
    ]
    assert collect_sorted_rows(ingest.reports.read(), "mmsi", "ts") == [
        (A, at(0)),
        (A, at(0)),
        (B, at(DAY)),
    ]
    assert sorted(get_files_by_day(ingest.reports)) == ["2021-12-10", "2021-12-11"]
    assert collect_sorted_rows(ingest.quarantine.read(), "file_name", "line_no") == [
        ("a.csv", 3),
        ("b.csv", 3),
    ]


def test_late_report_merge_is_idempotent_and_rewrites_only_affected_partition(
    spark, tmp_path
):
    on_time_reports = [make_report(), make_report(), make_report(second=DAY)]
    late_reports = delay_reports([make_report(place=north(50))], 5)
    positions = PositionTable(spark, str(tmp_path))
    positions.merge(raw(spark, on_time_reports))
    files_before = get_files_by_day(positions.table)
    with stopping_before_commit(str(tmp_path)), pytest.raises(SimulatedCrash):
        positions.merge(raw(spark, late_reports))

    positions = PositionTable(spark, str(tmp_path))
    for batch in (on_time_reports + late_reports, late_reports):
        positions.merge(raw(spark, batch))
    assert collect_sorted_rows(
        positions.read(), "latitude", "file_date", "first_file_date", "n_received"
    ) == [
        (55.225, date(2021, 12, 11), date(2021, 12, 11), 1),
        (north(50)[0], date(2021, 12, 15), date(2021, 12, 10), 3),
    ]
    files_after = get_files_by_day(positions.table)
    assert [day for day in files_before if files_before[day] != files_after[day]] == [
        "2021-12-10"
    ]


def test_registry_upsert_does_not_overwrite_with_stale_or_unknown_values(
    spark, tmp_path
):
    batches = [
        [make_report(A, DAY, vessel_name=" NEW ", ship_type="Undefined")],
        [make_report(A, 2 * DAY, vessel_name="Unknown", ship_type=None)],
        delay_reports([make_report(A, 0, vessel_name="OLD", ship_type="Tanker")], 9),
    ]
    for batch in [*batches, batches[0]]:
        VesselRegistry(spark, str(tmp_path)).merge(raw(spark, batch))
    registry_df = VesselRegistry(spark, str(tmp_path)).read()
    assert collect_sorted_rows(registry_df) == [
        (A, "NEW", "Tanker", None, None, at(0), at(2 * DAY), 3)
    ]


def test_refresh_reports_each_change_type_and_is_idempotent(spark, tmp_path):
    initial_reports = (
        make_encounter(A, B) + make_encounter(A, B, DAY) + make_encounter(C, D, 2 * DAY)
    )
    closer_reports = delay_reports(make_encounter(A, B, DAY, 40), 5)
    stationary_reports = [make_report(D, 9 * DAY, sog=0.0)] * 20
    updated_df = raw(
        spark,
        initial_reports
        + closer_reports
        + stationary_reports
        + make_encounter(A, C, 8 * DAY),
    )
    table = EncounterTable(spark, str(tmp_path))
    table.refresh(raw(spark, initial_reports))
    unchanged_file = get_files_by_day(table.table)["2021-12-10"]

    changes = [
        change
        for _, change in collect_sorted_rows(
            table.refresh(updated_df), "time_1", "change_type"
        )
    ]
    assert changes == ["kept", "moved", "removed", "added"]
    assert collect_sorted_rows(table.read(), "time_1") == [
        (at(0),),
        (at(DAY),),
        (at(8 * DAY),),
    ]
    files = get_files_by_day(table.table)
    assert files["2021-12-10"] == unchanged_file
    assert (
        collect_sorted_rows(table.refresh(updated_df), "change_type") == [("kept",)] * 3
    )
    assert get_files_by_day(table.table) == files


def test_backfill_resumes_after_crash_without_rewriting_completed_days(spark, tmp_path):
    reports_df = raw(
        spark,
        make_encounter(A, B) + make_encounter(C, D, DAY) + [make_report(5, 2 * DAY)],
    )

    def open_top_encounters():
        return StoredTable(
            spark, f"{tmp_path}/top_encounters", partition_by="file_date"
        )

    backfill_daily_searches(reports_df, str(tmp_path), last_day=date(2021, 12, 10))
    completed_files = get_files_by_day(open_top_encounters())
    with stopping_before_commit(f"{tmp_path}/days"), pytest.raises(SimulatedCrash):
        backfill_daily_searches(reports_df, str(tmp_path), days_per_step=1)
    daily_results_df = backfill_daily_searches(reports_df, str(tmp_path))

    assert collect_sorted_rows(
        daily_results_df, "file_date", "n_clean", "n_candidates", "mmsi_1"
    ) == [
        (date(2021, 12, 10), 2, 1, A),
        (date(2021, 12, 11), 2, 1, C),
        (date(2021, 12, 12), 0, 0, None),
    ]
    assert collect_sorted_rows(open_top_encounters().read(), "mmsi_1") == [(A,), (C,)]
    assert completed_files.items() < get_files_by_day(open_top_encounters()).items()


def test_repair_accounts_for_every_report_and_preserves_originals(spark, tmp_path):
    recoverable_report = make_report(ts_text=str(at(5)))
    unrecoverable_report = make_report(5, latitude=math.inf)
    repair_reports(
        raw(
            spark,
            [make_report(), make_report(), recoverable_report, unrecoverable_report],
        ),
        str(tmp_path),
    )
    recovered, quarantine = (
        StoredTable(spark, f"{tmp_path}/{name}") for name in ("recovered", "quarantine")
    )
    assert recovered.progress == {"valid": 2, "recovered": 1, "rejected": 1}
    assert [(row.ts, row.original.asDict()) for row in recovered.read().collect()] == [
        (at(5), recoverable_report)
    ]
    assert [row.asDict() for row in quarantine.read().collect()] == [
        unrecoverable_report
    ]


def test_dossiers_are_keyed_by_episode_and_overwritten_on_rerun(spark, tmp_path):
    for mmsi_1, mmsi_2 in ((A, B), (C, D)):
        reports = make_encounter(mmsi_1, mmsi_2) * 2 + make_encounter(
            mmsi_1, mmsi_2, 60, 40
        )
        data_dir = write_tables(tmp_path / str(mmsi_1), ais_reports=reports)
        search.encounter_dossier_job(spark, data_dir, output_dir=str(tmp_path))
    summaries_df, tracks_df = (
        StoredTable(spark, f"{tmp_path}/{name}").read()
        for name in ("summaries", "tracks")
    )
    lines = collect_sorted_rows(
        summaries_df, "mmsi_1", "start_ts", "line_no", "line_text"
    )
    assert len(lines) == 8 and lines[-1] == (C, at(0), 10, "Min distance: 40.0 m")
    assert collect_sorted_rows(tracks_df, "mmsi_1", "mmsi", "ts") == [
        (C, mmsi, at(second)) for mmsi in (C, D) for second in (0, 0, 60)
    ]
