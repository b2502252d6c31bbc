"""Write search result files to an output folder and read them back as cases."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from searoom.functions.times import format_result_time
from searoom.primitives.copies import expand_copies_in_place
from searoom.sources.files import Files
from searoom.sources.tables import create_local_relation

# Result file names, and the mapping from column name to CSV header for the track file.
SUMMARY_FILE = "collision_summary.txt"
TOP_ENCOUNTERS_FILE = "top_encounters.csv"
TRACKS_FILE = "trajectories.csv"
RESULT_FILES = (SUMMARY_FILE, TOP_ENCOUNTERS_FILE, TRACKS_FILE)
TRACK_HEADER = {
    "mmsi": "MMSI",
    "vessel_name": "Name",
    "ts": "ts",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "sog": "SOG",
}

# Records whether the result files in the same folder belong to the latest run.
STATUS_FILE = "run_status.json"

_TRACK_SCHEMA = "mmsi bigint, vessel_name string, ts_text string, latitude double, longitude double, sog double"
# Preserve strings verbatim: don't trim whitespace, and escape quotes by doubling them.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_summary(spark: SparkSession, lines: Sequence[str], folder: str) -> None:
    """Write the given lines to the summary file."""
    Files(spark).write_text(
        f"{folder}/{SUMMARY_FILE}", "".join(f"{line}\n" for line in lines)
    )


def write_top_encounters(ranked_df: DataFrame, folder: str) -> None:
    """Write ranked candidates to a single CSV file, nearest first, without the rank column."""
    sorted_df = ranked_df.coalesce(1).sortWithinPartitions("rank_no").drop("rank_no")
    _write_csv_file(sorted_df, folder, TOP_ENCOUNTERS_FILE)


def write_tracks(counted_tracks_df: DataFrame, folder: str) -> None:
    """Write the tracks around one event to a single CSV file, sorted by vessel and time.

    The input holds distinct rows with duplicate counts. Only those rows are shuffled and sorted;
    duplicates are expanded on write.
    """
    sorted_df = counted_tracks_df.repartition(1).sortWithinPartitions(
        "mmsi", "ts", "latitude", "longitude", "sog", "vessel_name"
    )
    output_cols = (col(name).alias(header) for name, header in TRACK_HEADER.items())
    _write_csv_file(
        expand_copies_in_place(sorted_df).select(*output_cols), folder, TRACKS_FILE
    )


def truncate_stale_results(
    spark: SparkSession, folder: str, file_names: Sequence[str] = RESULT_FILES
) -> None:
    """Truncate any existing result files in the folder so readers don't see a stale event."""
    fs = Files(spark)
    for name in file_names:
        if fs.exists(f"{folder}/{name}"):
            fs.write_text(f"{folder}/{name}", "")


def write_status(
    spark: SparkSession, folder: str, has_results: bool, **counts: Any
) -> None:
    """Record whether the folder's result files come from its latest run, with that run's counts."""
    Files(spark).write_json(
        f"{folder}/{STATUS_FILE}", {"has_results": has_results, **counts}
    )


def require_case_files(spark: SparkSession, folder: str) -> None:
    """Raise `FileNotFoundError` if the summary or track file is missing from the folder."""
    fs = Files(spark)
    missing = [
        name
        for name in (SUMMARY_FILE, TRACKS_FILE)
        if not fs.exists(f"{folder}/{name}")
    ]
    if missing:
        raise FileNotFoundError(
            f"{folder} lacks {' and '.join(missing)}; run the search first"
        )


def read_cases(spark: SparkSession, folder_glob: str) -> tuple[DataFrame, DataFrame]:
    """Read the summaries and tracks from the run folders matching a glob pattern.

    A run's `case_id` is its folder path. Files marked stale by a later run are skipped.
    """
    case_id = regexp_replace("_metadata.file_path", "/[^/]+$", "").alias("case_id")

    def read_files(
        file_name: str, file_format: str, schema: str, **options: Any
    ) -> DataFrame:
        pattern = f"{folder_glob}/{file_name}"
        if not Files(spark).matches(pattern):
            return create_local_relation(spark, [], f"case_id string, {schema}")
        return spark.read.load(pattern, file_format, schema, **options).select(
            case_id, "*"
        )

    summaries_df = read_files(
        SUMMARY_FILE, "text", "summary_text string", wholetext=True
    )
    # Use a null marker that never occurs, so an empty field reads as null and "" as an empty name.
    tracks_df = read_files(
        TRACKS_FILE,
        "csv",
        _TRACK_SCHEMA,
        multiLine=True,
        nullValue="\0",
        **_CSV_OPTIONS,
    )
    statuses_df = read_files(STATUS_FILE, "json", "has_results boolean", multiLine=True)
    stale_df = statuses_df.filter(~col("has_results"))
    return (
        summaries_df.join(stale_df, "case_id", "left_anti"),
        tracks_df.join(stale_df, "case_id", "left_anti"),
    )


def _write_csv_file(df: DataFrame, folder: str, file_name: str) -> None:
    """Write a single-partition DataFrame to a staging folder, then rename its part file."""
    formatted_timestamps = {
        column: format_result_time(column)
        for column, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    fs = Files(df.sparkSession)
    staging_dir = f"{folder}/_draft-{uuid.uuid4().hex}"
    df.withColumns(formatted_timestamps).write.csv(staging_dir, **_CSV_OPTIONS)
    (part_file,) = fs.glob(f"{staging_dir}/part-*")
    fs.put_in_place(part_file, f"{folder}/{file_name}")
    fs.remove(staging_dir)
