"""The command line: `python -m searoom <command>`, or the same through `spark-submit`."""

from __future__ import annotations

import argparse
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from searoom.jobs.charts import chart_results, search_then_chart
from searoom.jobs.dossiers import write_dossiers
from searoom.jobs.ingest import Ingest
from searoom.jobs.merges import EncounterTable, PositionTable, VesselRegistry
from searoom.jobs.repair import repair_reports
from searoom.jobs.search import run_search_with_diagnostics, search_files
from searoom.jobs.separate_searches import (
    DAYS_PER_BATCH,
    backfill_daily_searches,
    search_watch_areas,
)
from searoom.plans.catalogue import all_queries, run_query
from searoom.session import (
    SHUFFLE_PARTITIONS_KEY,
    session_builder,
    get_shuffle_partitions,
)
from searoom.settings import DEFAULTS, Settings
from searoom.sources.files import Files
from searoom.sources.position_csv import read_position_files
from searoom.sources.reports import read_reports
from searoom.sources.tables import read_table
from searoom.streaming.alerts import SilenceAlerts, SpeedAlerts
from searoom.streaming.encounters import EncounterCandidates, EncounterEpisodes
from searoom.streaming.positions import FileIngest, LatestPositions, UniqueReports
from searoom.streaming.traffic import AreaTraffic

Parser = argparse.ArgumentParser
Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

DEFAULT_DATA = "/data/*.csv"
DEFAULT_OUTPUT = "/output"

STREAM_JOBS = {
    "file-ingest": FileIngest,
    "unique-reports": UniqueReports,
    "latest-positions": LatestPositions,
    "speed-alerts": SpeedAlerts,
    "silence-alerts": SilenceAlerts,
    "encounter-candidates": EncounterCandidates,
    "encounter-episodes": EncounterEpisodes,
    "area-traffic": AreaTraffic,
}


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Search CSV files for the closest encounter, then prepare its chart."""
    return search_then_chart(
        read_position_files(spark, args.data), args.output, args.settings
    )


def search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Search CSV files and write the summary, the top encounters and the tracks."""
    return search_files(spark, args.data, args.output, args.settings)


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Search CSV files and list what was read, which days are missing and what was found."""
    return run_search_with_diagnostics(spark, args.data, args.output, args.settings)


def dossiers(spark: SparkSession, args: Arguments) -> DataFrame:
    """File every encounter in a stored table of clean positions, with its witnesses."""
    return write_dossiers(spark, args.clean, args.output, args.settings)


def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Mend the invalid reports that can be mended and quarantine the others."""
    return repair_reports(read_reports(spark, args.tables), args.output, args.settings)


def chart(spark: SparkSession, args: Arguments) -> DataFrame:
    """Prepare the charts of the results in a folder."""
    return chart_results(spark, args.results or args.output, args.output)


def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the valid lines of CSV files and quarantine the others."""
    job = Ingest(spark, args.output, args.settings)
    job.load_files(args.data)
    return job.account()


def merge_positions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new delivery days into a table with one position per vessel and second."""
    table = PositionTable(spark, args.output, args.settings)
    table.merge(read_reports(spark, args.tables))
    return table.read()


def merge_vessels(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new delivery days into the vessel register."""
    register = VesselRegistry(spark, args.output, args.settings)
    register.merge(read_reports(spark, args.tables))
    return register.read()


def refresh_encounters(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring the table of encounter candidates up to date and count the changes."""
    table = EncounterTable(spark, args.output, args.settings)
    return (
        table.refresh(read_reports(spark, args.tables)).groupBy("change_type").count()
    )


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Search each delivery day on its own, skipping days that are finished."""
    reports = read_reports(spark, args.tables)
    return backfill_daily_searches(
        reports,
        args.output,
        args.settings,
        args.first_day,
        args.last_day,
        args.days_per_step,
    )


def search_areas(spark: SparkSession, args: Arguments) -> DataFrame:
    """Search each watched area on its own."""
    areas = read_table(spark, args.tables, "watch_areas")
    return search_watch_areas(
        read_reports(spark, args.tables), areas, args.output, args.settings
    )


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on a feed folder, going on from where it last stopped."""
    if STREAM_JOBS[args.job] is AreaTraffic:
        if not args.tables:
            raise FileNotFoundError(
                "area-traffic needs --tables, a data folder with watch_areas"
            )
        areas = read_table(spark, args.tables, "watch_areas")
        job = AreaTraffic(spark, args.output, areas, args.settings)
    else:
        job = STREAM_JOBS[args.job](spark, args.output, args.settings)
    job.run(args.feed, args.every)
    return job.result()


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a data folder."""
    options = {
        "settings": args.settings,
        "output_dir": args.output,
        "model_dir": args.model,
    }
    return run_query(args.name, spark, args.tables, **options)


def build_parser() -> Parser:
    """The parser of all commands. `--data` and `--output` fall back on DATA_GLOB and OUTPUT_DIR."""
    parser = Parser(prog="searoom", description="Vessel encounter analytics on Spark.")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *inputs: Callable[[Parser], None]) -> Parser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for add_input in inputs:
            add_input(options)
        options.add_argument(
            "--save-as", help="a new Parquet folder for the rows that are shown"
        )
        return options

    for command in (run, search, report, ingest):
        add(command, _csv_input, _output_folder, _settings_file)
    for command in (
        merge_positions,
        merge_vessels,
        refresh_encounters,
        search_areas,
        repair,
    ):
        add(command, _table_input, _output_folder, _settings_file)

    options = add(dossiers, _output_folder, _settings_file)
    options.add_argument(
        "--clean", required=True, help="the output folder of bucketed_positions"
    )

    options = add(chart, _output_folder)
    options.add_argument(
        "--results", help="one run's folder, or many runs; by default --output"
    )

    options = add(backfill, _table_input, _output_folder, _settings_file)
    options.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    options.add_argument("--last-day", type=date.fromisoformat, default=date.max)
    options.add_argument(
        "--days-per-step",
        type=int,
        default=DAYS_PER_BATCH,
        help="days to finish at a time",
    )

    options = add(stream, _output_folder, _settings_file)
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument(
        "--feed", required=True, help="a folder of Parquet files, or '<folder>/*.csv'"
    )
    options.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )
    options.add_argument(
        "--tables", help="a data folder with watch_areas, for area-traffic"
    )

    options = add(query, _table_input, _settings_file)
    options.add_argument(
        "name", choices=all_queries(), metavar="name", help="%(choices)s"
    )
    options.add_argument(
        "--output", help="the folder for the files that the query writes, if any"
    )
    options.add_argument(
        "--model", help="an earlier run's output, to score without training"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the first rows of its result. Returns the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("searoom").setLevel(logging.INFO)
    spark = session_builder().config("spark.log.level", "WARN").getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions(spark))
    try:
        _read_result(spark, args).show(truncate=False)
    except (FileNotFoundError, FileExistsError) as error:
        print(f"searoom: {error}", file=sys.stderr)
        return 1
    return 0


def _read_result(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.save_as and Files(spark).exists(args.save_as):
        raise FileExistsError(
            f"{args.save_as} exists already; --save-as needs a new folder"
        )
    try:
        result = args.command(spark, args)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(
            f"{error.getMessageParameters()['path']} is missing"
        ) from error
    if not args.save_as:
        return result
    result.write.parquet(args.save_as)
    return spark.read.parquet(args.save_as)


def _csv_input(options: Parser) -> None:
    _add_env_argument(
        options,
        "--data",
        "DATA_GLOB",
        DEFAULT_DATA,
        "a file, folder or pattern of daily CSV files",
    )


def _table_input(options: Parser) -> None:
    options.add_argument(
        "--tables", required=True, help="a folder of tables or daily CSV files"
    )


def _output_folder(options: Parser) -> None:
    _add_env_argument(
        options, "--output", "OUTPUT_DIR", DEFAULT_OUTPUT, "the results' folder"
    )


def _settings_file(options: Parser) -> None:
    options.add_argument(
        "--settings",
        type=_read_settings,
        default=DEFAULTS,
        help="a JSON file of settings to change",
    )


def _add_env_argument(
    options: Parser, flag: str, variable: str, usual: str, purpose: str
) -> None:
    default = os.environ.get(variable) or usual
    options.add_argument(
        flag, default=default, help=f"{purpose}; else ${variable}, else {usual}"
    )


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
