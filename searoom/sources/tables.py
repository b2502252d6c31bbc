"""Fixed schemas and readers for the input tables, stored as `<name>.parquet` in a data folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The 14 fields of a position report, in the column order of the daily files.
REPORT_FIELDS = {
    "ts_text": "string",
    "type_of_mobile": "string",
    "mmsi": "bigint",
    "latitude": "double",
    "longitude": "double",
    "navigational_status": "string",
    "rot": "double",
    "sog": "double",
    "cog": "double",
    "heading": "double",
    "imo": "string",
    "callsign": "string",
    "vessel_name": "string",
    "ship_type": "string",
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


SCHEMAS = {
    "ais_reports": to_ddl({**REPORT_FIELDS, "file_date": "date"}),
    "ais_csv_lines": "file_name string, line_no bigint, line_text string",
    "incident_reports": (
        "incident_id bigint, mmsi_a bigint, mmsi_b bigint, event_ts timestamp_ntz, "
        "verdict string, remarks string"
    ),
    "case_summaries": "case_id bigint, summary_text string",
    "case_tracks": (
        "case_id bigint, mmsi bigint, vessel_name string, ts_text string, "
        "latitude double, longitude double, sog double"
    ),
    "watch_areas": (
        "area_id bigint, area_name string, center_lat double, center_lon double, radius_nm double"
    ),
    "ports": "port_id bigint, port_name string, latitude double, longitude double, radius_m double",
}


def create_local_relation(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, inlining its rows in the plan to avoid Python tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def collect_to_local_relation(small_df: DataFrame) -> DataFrame:
    """Collect a DataFrame known to be small, so it is computed once and inlined in later plans."""
    return small_df.sparkSession.createDataFrame(small_df.toArrow(), small_df.schema)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data folder, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
