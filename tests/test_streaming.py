"""Tests for streaming jobs with daily input, covering late data, restarts and mid-batch failures."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from searoom import Settings
from searoom.plans import streams
from searoom.primitives import joins
from searoom.sources.deliveries import deliver_reports
from searoom.sources.stored_table import StoredTable
from searoom.streaming.alerts import SilenceAlerts, SpeedAlerts
from searoom.streaming.encounters import (
    EncounterCandidates,
    EncounterEpisodes,
    get_num_salts,
)
from searoom.streaming.positions import FileIngest, LatestPositions, UniqueReports
from searoom.streaming.traffic import AreaTraffic
from tests.builders import (
    CENTRE,
    A,
    B,
    C,
    at,
    delay_reports,
    make_df,
    make_encounter,
    north,
    raw,
    make_report,
    collect_sorted_rows,
    write_csv,
)
from tests.comparison import run_reference_query
from tests.faults import stopping_before_commit

DAY = 86_400


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that delivers any given reports and runs a new job instance on the same folders."""

    def run_job(job_type, reports=(), **options):
        if reports:
            deliver_reports(raw(spark, reports), f"{tmp_path}/feed")
        job = job_type(spark, f"{tmp_path}/job", **options)
        job.run(f"{tmp_path}/feed")
        return job

    return run_job


def test_file_ingest_appends_each_file_once_regardless_of_lateness(spark, tmp_path):
    for name, reports in {
        "a": [make_report(A, 9 * DAY)] * 2,
        "b": [make_report(B), make_report(5)],
    }.items():
        write_csv(tmp_path / "feed" / f"{name}.csv", reports)
        job = FileIngest(spark, f"{tmp_path}/job")
        job.run(f"{tmp_path}/feed")
    assert collect_sorted_rows(job.result(), "mmsi") == [(A,), (A,), (B,)]
    assert (tmp_path / "job" / "positions" / "report_date=2021-12-19").is_dir()
    with pytest.raises(FileExistsError, match="new folder"):
        job.replay([])


def test_deduplication_emits_each_on_time_report_once(spark, awkward_dir, tmp_path):
    valid_rows = run_reference_query("valid_rows", awkward_dir).to_pylist()
    on_time_rows = [
        row
        for row in valid_rows
        if (row["file_date"] - row["ts"].date()).days in (0, 1)
    ]
    unique_df = streams.stream_unique_reports(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    input_rows = {
        tuple(row[name] for name in unique_df.columns) for row in on_time_rows
    }
    output_rows = collect_sorted_rows(unique_df)
    assert set(output_rows) <= input_rows
    assert [row[:4] for row in output_rows] == sorted({row[:4] for row in input_rows})
    assert (
        UniqueReports(spark, str(tmp_path)).untimely().count()
        == len(valid_rows) - len(on_time_rows)
        > 0
    )


def test_future_dated_report_does_not_drop_on_time_reports(feed):
    first_second = -DAY // 2
    last_second = DAY + DAY // 2 - 1
    future_reports = delay_reports([make_report(C, 15 * DAY)], -14)
    feed(UniqueReports, [make_report(A), make_report(A, last_second), *future_reports])
    feed(UniqueReports, delay_reports([make_report(A)], 1))
    job = feed(UniqueReports, delay_reports([make_report(B, first_second)], 1))
    expected = [(A, at(0)), (A, at(last_second)), (B, at(first_second))]
    assert collect_sorted_rows(job.result(), "mmsi", "ts") == expected
    assert collect_sorted_rows(job.untimely(), "mmsi") == [(C,)]


def test_older_report_does_not_overwrite_latest_position(feed):
    feed(LatestPositions, [make_report(A, 100), make_report(B, 100)])
    job = feed(
        LatestPositions,
        delay_reports([make_report(A, 50), make_report(B, 200), make_report(C)], 9),
    )
    assert collect_sorted_rows(job.result(), "mmsi", "ts") == [
        (A, at(100)),
        (B, at(200)),
        (C, at(0)),
    ]


def test_speed_alert_uses_event_time_and_is_finalized_once(feed, tmp_path):
    def collect_alerts(job):
        return collect_sorted_rows(job.results.read(), "ts", "prev_ts", "stage")

    distant_position = north(20_000)
    assert collect_alerts(
        feed(SpeedAlerts, [make_report(), make_report(A, 100, distant_position)])
    ) == [(at(100), at(0), "open")]
    next_batch = delay_reports([make_report(A, 50, distant_position)], 1) + [
        make_report(B, 5 * DAY)
    ]
    with stopping_before_commit(f"{tmp_path}/job/results"), pytest.raises(
        StreamingQueryException
    ):
        feed(SpeedAlerts, next_batch)
    assert collect_alerts(feed(SpeedAlerts, [make_report(B, 9 * DAY)])) == [
        (at(50), at(0), "final")
    ]


def test_silence_alert_is_written_immediately_then_closed_or_retracted(feed):
    moored_report = make_report(C, 1700, sog=0.0)
    job = feed(SilenceAlerts, [make_report(A), make_report(B), moored_report])
    assert collect_sorted_rows(job.result()) == [(A, at(0), None), (B, at(0), None)]
    job = feed(
        SilenceAlerts,
        delay_reports([make_report(B, 900, sog=0.0)], 1)
        + [make_report(C, 6 * DAY, sog=0.0)],
    )
    assert collect_sorted_rows(job.result()) == [(A, at(0), None)]
    job = feed(SilenceAlerts, [make_report(A, 9 * DAY)])
    assert collect_sorted_rows(job.result()) == [(A, at(0), at(9 * DAY))]


def test_candidates_match_across_delivery_days_and_ignore_duplicates(feed):
    report_a, report_b = make_encounter(A, B)
    assert feed(EncounterCandidates, [report_a]).result().isEmpty()
    job = feed(
        EncounterCandidates,
        delay_reports([report_a, report_b, report_b, report_b | {"sog": 11.0}], 1),
    )
    assert collect_sorted_rows(job.result(), "mmsi_1", "mmsi_2", "time_1") == [
        (A, B, at(0))
    ]


def test_late_candidate_merges_episodes_after_crash_recovery(feed, tmp_path):
    assert (
        feed(EncounterEpisodes, make_encounter(A, B) + make_encounter(A, B, 1200))
        .result()
        .count()
        == 2
    )
    with stopping_before_commit(f"{tmp_path}/job/results"), pytest.raises(
        StreamingQueryException
    ):
        feed(EncounterEpisodes, delay_reports(make_encounter(A, B, 600, 20), 1))
    episodes_df = feed(EncounterEpisodes).result()
    assert collect_sorted_rows(episodes_df, "start_ts", "end_ts", "closest_ts") == [
        (at(0), at(1200), at(600))
    ]


def test_late_reports_update_stored_window_counts(spark, feed):
    areas_df = make_df(spark, [(1, "area", *CENTRE, 5.0)], "watch_areas")
    feed(AreaTraffic, [make_report(A), make_report(A)], areas=areas_df)
    late_reports = delay_reports([make_report(A, 899), make_report(B, 900, sog=1.0)], 1)
    assert collect_sorted_rows(
        feed(AreaTraffic, late_reports, areas=areas_df).result()
    ) == [
        (1, at(-2700), 3, 1, 1),
        *((1, at(start), 4, 2, 1) for start in (-1800, -900, 0)),
        (1, at(900), 1, 1, 0),
    ]


def write_backlog(folder, batches):
    """Write one CSV file per batch, with increasing modification times, and return their glob pattern."""
    for index, reports in enumerate(batches):
        path = folder / f"{reports[0]['file_date']}-{index}.csv"
        write_csv(path, reports)
        os.utime(path, (1e9 + index, 1e9 + index))
    return f"{folder}/*.csv"


def test_backlog_is_processed_in_micro_batches_with_bounded_state(spark, tmp_path):
    job = UniqueReports(spark, f"{tmp_path}/job", Settings(stream_batch_bytes=500))
    job.run(
        write_backlog(
            tmp_path / "feed", [[make_report(A, day * DAY)] for day in range(-9, 11)]
        )
    )
    checkpoint = tmp_path / "job" / "checkpoints" / "positions"
    assert (
        job.result().count() == 20
        and len(list(checkpoint.glob("commits/[0-9]*"))) == 10
    )
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets" / "0").read_text()
    assert spark.read.format("statestore").load(str(checkpoint)).count() <= 5


def test_out_of_order_backlog_logs_skipped_rows(spark, tmp_path, caplog):
    job = UniqueReports(spark, f"{tmp_path}/job", Settings(stream_batch_bytes=1))
    job.run(
        write_backlog(
            tmp_path / "feed", [[make_report(A, day * DAY)] for day in (8, 9, 0)]
        )
    )
    assert job.result().count() == 2 and "1 rows were skipped" in caplog.text


def test_speed_alerts_write_each_fix_once_and_limit_retained_versions(spark, tmp_path):
    hourly_batches = [
        [make_report(A, hour * 3600 + n) for n in range(20)]
        for hour in (0, 1, 2, 96, 97, 98)
    ]
    hourly_batches[1][0] |= {"latitude": 56.0}
    job = SpeedAlerts(spark, f"{tmp_path}/job", Settings(stream_batch_bytes=1))
    job.run(write_backlog(tmp_path / "feed", hourly_batches))
    assert collect_sorted_rows(job.result(), "prev_ts", "ts") == [
        (at(19), at(3600)),
        (at(3600), at(3601)),
    ]
    assert (job.fixes.read().count(), job.state.read().count()) == (60, 7)
    assert len(list(tmp_path.glob("job/fixes/data/*/write=*"))) == 3
    assert len(job.results.superseded_folders()) <= 3


def test_salt_count_is_fixed_by_shuffle_partitions_at_first_start(spark, tmp_path):
    large_cluster_session = spark.newSession()
    large_cluster_session.conf.set("spark.sql.shuffle.partitions", 1000)
    assert get_num_salts(EncounterCandidates(spark, f"{tmp_path}/small")) == 2
    assert [
        get_num_salts(EncounterCandidates(session, f"{tmp_path}/job"))
        for session in (large_cluster_session, spark)
    ] == [10, 10]


def assert_recent_reports_deduplicated(spark, tmp_path, job_type):
    job = job_type(
        spark, f"{tmp_path}/job", Settings(stream_batch_bytes=1, stream_salts=6)
    )
    job.run(
        write_backlog(
            tmp_path / "feed",
            [make_encounter(A, B, day * DAY) * 3 for day in (0, 5, 6)],
        )
    )
    assert job.result().count() == 3
    assert not list(tmp_path.glob("job/checkpoints/*/state"))
    recent_table = StoredTable(spark, f"{tmp_path}/job/recent", partition_by="part")
    expected = [(mmsi, at(day * DAY)) for mmsi in (A, B) for day in (5, 6)]
    assert (
        collect_sorted_rows(recent_table.read(), "mmsi", "ts") == expected
        and not recent_table.superseded_folders()
    )


def test_candidates_job_retains_only_recent_deduplicated_reports(spark, tmp_path):
    assert_recent_reports_deduplicated(spark, tmp_path, EncounterCandidates)


def test_candidate_is_not_duplicated_by_retry_or_changed_speed(feed, tmp_path, caplog):
    with stopping_before_commit(f"{tmp_path}/job/recent"), pytest.raises(
        StreamingQueryException
    ):
        feed(EncounterCandidates, make_encounter(A, B))
    next_batch = delay_reports(
        make_encounter(A, B, sog=11.0) + make_encounter(A, C)[1:], 1
    ) + make_encounter(A, B, -5 * DAY)
    job = feed(EncounterCandidates, next_batch)
    assert collect_sorted_rows(job.result(), "mmsi_1", "mmsi_2") == [(A, B), (A, C)]
    assert "2 rows were skipped" in caplog.text


def test_episodes_job_retains_only_recent_deduplicated_reports(spark, tmp_path):
    assert_recent_reports_deduplicated(spark, tmp_path, EncounterEpisodes)


def test_replay_stages_one_delivery_at_a_time(spark, tmp_path):
    staged_row_counts = []

    class InstrumentedJob(EncounterEpisodes):
        def deliver(self, df, feed_dir):
            super().deliver(df, feed_dir)
            staged_row_counts.append(spark.read.parquet(feed_dir).count())

    batches = (
        make_encounter(A, B) + make_encounter(A, B, 1200),
        delay_reports(make_encounter(A, B, 600, 20), 1),
    )
    episodes_df = InstrumentedJob(spark, f"{tmp_path}/job").replay(
        raw(spark, batch) for batch in batches
    )
    assert collect_sorted_rows(episodes_df, "start_ts", "end_ts", "closest_ts") == [
        (at(0), at(1200), at(600))
    ]
    assert staged_row_counts == [4, 2]


def test_episodes_self_join_reuses_shuffle_exchange(feed, capsys):
    class PlanPrintingJob(EncounterEpisodes):
        def merge(self, df):
            df.collect()
            df.explain()
            return super().merge(df)

    for reports in (make_encounter(A, B), delay_reports(make_encounter(A, C), 1)):
        feed(PlanPrintingJob, reports)
        assert (
            "ReusedExchange [bucket"
            in capsys.readouterr().out.split("SortMergeJoin")[1]
        )


def test_self_join_shuffle_files_are_cleaned_up_within_batch(spark, feed):
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    leaked_files = []

    class InstrumentedJob(EncounterEpisodes):
        def merge(self, df):
            df.collect()
            deadline = time.monotonic() + 30
            while list_shuffle_files() - existing_files and time.monotonic() < deadline:
                time.sleep(0.1)
            leaked_files.append(list_shuffle_files() - existing_files)
            return super().merge(df)

    feed(InstrumentedJob, make_encounter(A, B))
    assert leaked_files == [set()]


@pytest.mark.parametrize("job_type", [EncounterCandidates, EncounterEpisodes])
def test_finds_all_encounters_in_skewed_cell(feed, monkeypatch, job_type):
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 2)
    job = feed(
        job_type,
        make_encounter(A, B) + make_encounter(A, C) + make_encounter(B, C, 3600),
    )
    assert collect_sorted_rows(job.result(), "mmsi_1", "mmsi_2") == [
        (A, B),
        (A, C),
        (B, C),
    ]
