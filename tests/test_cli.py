"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from searoom.cli import build_parser, main
from searoom.sources.result_files import SUMMARY_FILE
from tests.builders import A, B, make_encounter, collect_sorted_rows, write_csv

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def daily_files(tmp_path):
    write_csv(tmp_path / "in" / "positions-2021-12-10.csv", make_encounter(A, B))
    return str(tmp_path / "in")


def test_run_falls_back_to_env_vars_for_omitted_arguments(
    daily_files, tmp_path, monkeypatch
):
    monkeypatch.setenv("DATA_GLOB", f"{daily_files}/*.csv")
    monkeypatch.setenv("OUTPUT_DIR", f"{tmp_path}/unused")
    assert main(["run", "--output", f"{tmp_path}/out"]) == 0
    assert f"Vessel B MMSI: {B}" in (tmp_path / "out" / SUMMARY_FILE).read_text()
    assert (tmp_path / "out" / "chart_lines").is_dir()
    assert not (tmp_path / "unused").exists()


def test_run_logs_matched_files_and_result(daily_files, tmp_path, caplog):
    assert main(["run", "--data", daily_files, "--output", f"{tmp_path}/out"]) == 0
    assert "1 files matched, first positions-2021-12-10.csv" in caplog.text
    assert "Min distance: 100.0 m" in caplog.text


def test_uses_default_paths_without_arguments_or_env_vars(monkeypatch):
    for env_var in ("DATA_GLOB", "OUTPUT_DIR"):
        monkeypatch.delenv(env_var, raising=False)
    args = build_parser().parse_args(["report"])
    assert (args.data, args.output) == ("/data/*.csv", "/output")


def test_missing_input_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert (
        main(["search", "--data", f"{tmp_path}/*.csv", "--output", f"{tmp_path}/out"])
        == 1
    )
    assert "no input file matches" in capsys.readouterr().err


def test_query_reports_missing_table_and_existing_output_dir(daily_files, capsys):
    assert main(["query", "stationary_stops", "--tables", daily_files]) == 1
    assert "ports.parquet is missing" in capsys.readouterr().err
    assert (
        main(
            [
                "query",
                "valid_reports",
                "--tables",
                daily_files,
                "--save-as",
                daily_files,
            ]
        )
        == 1
    )
    assert "exists already" in capsys.readouterr().err


def test_query_runs_on_daily_files_with_custom_settings(spark, daily_files, tmp_path):
    (tmp_path / "settings.json").write_text(json.dumps({"radius_nm": 0.01}))
    options = [
        "--settings",
        f"{tmp_path}/settings.json",
        "--save-as",
        f"{tmp_path}/saved",
    ]
    assert main(["query", "area_positions", "--tables", daily_files, *options]) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/saved"), "mmsi") == [
        (A,)
    ]


def test_unknown_setting_is_rejected(daily_files, tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"radius": 5}))
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                "valid_reports",
                "--tables",
                daily_files,
                "--settings",
                str(settings_path),
            ]
        )
    assert "unknown settings: radius" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        "ingest --data",
        "report --data",
        "merge-vessels --tables",
        "stream file-ingest --feed",
    ],
)
def test_jobs_print_results(daily_files, tmp_path, capsys, command):
    assert main([*command.split(), daily_files, "--output", f"{tmp_path}/out"]) == 0
    assert "2021-12-10" in capsys.readouterr().out


def test_stream_reads_daily_csv_files(daily_files, tmp_path, capsys):
    path_args = ["--feed", f"{daily_files}/*.csv", "--output", f"{tmp_path}/out"]
    assert main(["stream", "unique-reports", *path_args]) == 0
    assert str(B) in capsys.readouterr().out
