"""Read raw position reports from a data directory or feed, in Parquet or CSV format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, raise_error, regexp_extract
from pyspark.sql.streaming import DataStreamReader

from searoom.sources.files import Files
from searoom.sources.position_csv import read_position_files, stream_position_files
from searoom.sources.tables import REPORT_FIELDS, SCHEMAS, read_table, table_path

REPORTS_TABLE = "ais_reports"


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reports with their 14 fields and delivery date (`file_date`).

    Uses the `ais_reports` table if it exists, otherwise daily CSV files with a date in their names.
    """
    fs = Files(spark)
    csv_pattern = f"{data_dir}/*.csv"
    if fs.exists(table_path(data_dir, REPORTS_TABLE)):
        return read_table(spark, data_dir, REPORTS_TABLE)
    if not fs.matches(csv_pattern):
        raise FileNotFoundError(
            f"{data_dir} holds neither {REPORTS_TABLE}.parquet nor CSV files"
        )
    return _with_file_date(read_position_files(spark, csv_pattern))


def stream_reports(reader: DataStreamReader, feed_path: str) -> DataFrame:
    """Stream reports from a Parquet directory or a pattern ending in `.csv`; see `read_reports`."""
    if feed_path.endswith(".csv"):
        return _with_file_date(stream_position_files(reader, feed_path))
    return reader.schema(SCHEMAS[REPORTS_TABLE]).parquet(feed_path)


def _with_file_date(df: DataFrame) -> DataFrame:
    parsed_date = regexp_extract("file_name", r"\d{4}-\d\d-\d\d", 0).try_cast("date")
    missing_date_error = raise_error(
        concat(lit("no yyyy-MM-dd date in the name of "), "file_name")
    )
    return df.select(
        *REPORT_FIELDS, coalesce(parsed_date, missing_date_error).alias("file_date")
    )
