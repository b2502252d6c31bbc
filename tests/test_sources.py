"""Tests for CSV and data folder readers, stored tables and scratch storage."""

from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from searoom.sources import deliveries, position_csv
from searoom.sources.files import Files
from searoom.sources.reports import read_reports
from searoom.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialize_with_count,
    release,
    get_shared_folder,
)
from searoom.sources.stored_table import StoredTable
from tests.builders import (
    HEADER,
    A,
    B,
    csv_line,
    make_df,
    raw,
    make_report,
    collect_sorted_rows,
    write_csv,
)
from tests.faults import SimulatedCrash, stopping_before_commit


def make_keyed_df(spark, *rows):
    return make_df(spark, rows, "day int, text string")


def test_malformed_lines_are_parsed_permissively(spark, tmp_path):
    # Synthetic lines, intentionally malformed.
    lines = [
        HEADER,
        csv_line(make_report(1, vessel_name=" A, \\B ")) + ",extra,fields",
        "   ",
        csv_line(make_report(2, sog="Unknown", vessel_name="Unknown")),
        "10/12/2021 12:00:00,Class A,3",
        csv_line(make_report("4.5", vessel_name="")),
        "," * 30_000,
    ]
    (tmp_path / "day.csv").write_text("\r\n".join(lines))
    df = position_csv.read_position_files(spark, f"{tmp_path}/*.csv")
    assert collect_sorted_rows(df, "mmsi", "sog", "vessel_name", "file_name") == [
        (None, None, None, "day.csv"),
        (None, 10.0, None, "day.csv"),
        (1, 10.0, " A, \\B ", "day.csv"),
        (2, None, "Unknown", "day.csv"),
        (3, None, None, "day.csv"),
    ]


def test_reads_gzip_files_with_custom_null_tokens(spark, tmp_path):
    text = f"{HEADER}\n{csv_line(make_report(vessel_name='Unknown'))}\n"
    (tmp_path / "day.csv.gz").write_bytes(gzip.compress(text.encode()))
    df = position_csv.read_position_files(spark, str(tmp_path), null_tokens=["Unknown"])
    assert collect_sorted_rows(df, "mmsi", "vessel_name") == [(A, None)]


@pytest.mark.parametrize("pattern", ["*.csv", "missing.csv", ""])
def test_raises_when_no_files_match_pattern(spark, tmp_path, pattern):
    with pytest.raises(FileNotFoundError, match="no input file matches"):
        position_csv.read_position_files(spark, f"{tmp_path}/{pattern}")


def test_normalizes_column_names(spark):
    df = spark.range(1).selectExpr("id as `# Timestamp`", "id as ` Ship type `")
    assert position_csv.normalize_column_names(df).columns == ["Timestamp", "Ship_type"]


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    expected = [
        (name, line_no, f"line {line_no}")
        for name in ("a.csv", "b +%.csv")
        for line_no in range(1, 301)
    ]
    for name in ("a.csv", "b +%.csv"):
        (tmp_path / name).write_text(
            "".join(f"line {line_no}\n" for line_no in range(1, 301))
        )
    assert (
        collect_sorted_rows(position_csv.read_numbered_lines(session, str(tmp_path)))
        == expected
    )


def test_chunked_csv_delivery_preserves_file_name_and_data_lines(spark, tmp_path):
    lines = [csv_line(make_report(mmsi)) for mmsi in range(1, 8)]
    lines_df = make_df(
        spark, [("a b%.csv", *line) for line in enumerate(lines, 1)], "ais_csv_lines"
    )
    deliveries.deliver_csv_files(lines_df, str(tmp_path), lines_per_piece=3)
    df = position_csv.read_position_files(spark, str(tmp_path))
    assert len(df.inputFiles()) == 3
    assert collect_sorted_rows(df, "file_name", "mmsi") == [
        ("a b%.csv", mmsi) for mmsi in range(2, 8)
    ]


def test_split_by_file_date_batches_whole_days_in_order(spark):
    reports_df = raw(
        spark, [make_report(second=day * 86_400) for day in (3, 0, 0, 1, 7)]
    )
    batches = deliveries.split_by_file_date(reports_df, 2)
    days = [
        [file_date.day for (file_date,) in collect_sorted_rows(batch_df, "file_date")]
        for batch_df in batches
    ]
    assert days == [[10, 10, 11], [13, 17]]
    assert [
        batch_df.count()
        for batch_df in deliveries.split_by_file_date(reports_df, 1, max_rows=2)
    ] == [2, 2, 1]


def test_read_reports_accepts_folder_of_daily_csv_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="neither"):
        read_reports(spark, str(tmp_path))
    write_csv(tmp_path / "positions-2021-12-11.csv", [make_report(A)])
    reports_df = read_reports(spark, str(tmp_path))
    assert reports_df.dtypes == raw(spark, []).dtypes
    assert collect_sorted_rows(reports_df, "mmsi", "file_date") == [
        (A, date(2021, 12, 11))
    ]

    write_csv(tmp_path / "undated.csv", [make_report(B)])
    reports_df = read_reports(spark, str(tmp_path))
    assert collect_sorted_rows(reports_df, "mmsi") == [(A,), (B,)]
    with pytest.raises(PySparkException, match="undated.csv"):
        reports_df.select("file_date").collect()


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), partition_by="day")
    table.append(
        make_keyed_df(spark, (1, "a"), (10, "b"), (2, "c")), step=1, source="first"
    )
    snapshot_df = table.read()
    table.replace(make_keyed_df(spark, (1, "new")), partitions=[1, 2], step=2)

    reopened = StoredTable(spark, str(tmp_path), partition_by="day")
    assert collect_sorted_rows(reopened.read()) == [(1, "new"), (10, "b")]
    assert collect_sorted_rows(reopened.read([10, 99])) == [(10, "b")]
    assert reopened.progress == {"step": 2, "source": "first"}
    assert len(reopened.superseded_folders()) == 2
    assert snapshot_df.count() == 3


def test_crash_before_commit_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_keyed_df(spark), step=1)
    with stopping_before_commit(table.path), pytest.raises(SimulatedCrash):
        table.append(make_keyed_df(spark, (1, "a")), step=2)
    reopened = StoredTable(spark, str(tmp_path))
    assert (collect_sorted_rows(reopened.read()), reopened.progress) == (
        [],
        {"step": 1},
    )


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (StoredTable(spark, str(tmp_path)) for _ in range(2))
    first_writer.append(make_keyed_df(spark, (1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.append(make_keyed_df(spark, (2, "b")))


def test_table_instance_discards_only_its_own_superseded_writes(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(
        make_keyed_df(spark, (1, "of an earlier run"))
    )
    table = StoredTable(spark, str(tmp_path))
    previous_run_df = table.read()
    for text in ("first", "second"):
        table.replace(make_keyed_df(spark, (1, text)))
    table.discard_own_superseded()
    assert len(list((tmp_path / "data").glob("write=*"))) == 2
    assert collect_sorted_rows(previous_run_df.union(table.read()), "text") == [
        ("of an earlier run",),
        ("second",),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get(CHECKPOINT_DIR_KEY)).as_uri())


def test_materialize_with_count_returns_metrics_and_release_deletes_files(spark):
    materialized_df, n_rows, max_id = materialize_with_count(
        spark.range(5, numPartitions=1), F.max("id")
    )
    assert (n_rows, max_id) == (5, 4) and materialize_with_count(
        materialized_df.limit(0)
    )[1] == 0
    release(materialized_df)
    assert not Files(spark).exists(materialized_df.inputFiles()[0])


def test_put_in_place_overwrites_destination_when_plain_rename_fails(
    spark, tmp_path, monkeypatch
):
    fs = Files(spark)
    original_locate = fs._locate

    def locate_on_mock_hdfs(path):
        jvm_fs, jvm_path = original_locate(path)
        return Mock(rename=lambda *_: False, getUri=jvm_fs.getUri), jvm_path

    monkeypatch.setattr(fs, "_locate", locate_on_mock_hdfs)
    for name in ("draft", "result"):
        (tmp_path / name).write_text(name)
    fs.put_in_place(f"{tmp_path}/draft", f"{tmp_path}/result")
    assert [(file.name, file.read_text()) for file in tmp_path.iterdir()] == [
        ("result", "draft")
    ]


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(cluster_session)
