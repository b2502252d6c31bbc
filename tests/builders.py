"""Builders for small test inputs. All vessels, IDs and events are synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searoom.operators.cleaning import valid_reports
from searoom.operators.tracks import track_points
from searoom.sources.tables import REPORT_FIELDS, SCHEMAS, table_path

Report = dict[str, Any]
LatLon = tuple[float, float]

NOON = datetime(2021, 12, 10, 12)
CENTRE: LatLon = (55.225, 14.245)
A = 211_000_001
B = 211_000_002
C = 211_000_003
D = 211_000_004
HEADER = (
    "# Timestamp,Type of mobile,MMSI,Latitude,Longitude,Navigational status,ROT,SOG,COG,Heading,"
    "IMO,Callsign,Name,Ship type"
)


def at(second: float) -> datetime:
    """Return the timestamp `second` seconds after noon on the test day."""
    return NOON + timedelta(seconds=second)


def destination_point(place: LatLon, course: float, distance_m: float) -> LatLon:
    """Return the great-circle destination point, rounded to six decimals as in a report."""
    lat = math.radians(place[0])
    bearing = math.radians(course)
    angular_distance = distance_m / 6371000
    end_lat = math.asin(
        math.sin(lat) * math.cos(angular_distance)
        + math.cos(lat) * math.sin(angular_distance) * math.cos(bearing)
    )
    delta_lon = math.atan2(
        math.sin(bearing) * math.sin(angular_distance) * math.cos(lat),
        math.cos(angular_distance) - math.sin(lat) * math.sin(end_lat),
    )
    return round(math.degrees(end_lat), 6), round(
        (place[1] + math.degrees(delta_lon) + 180) % 360 - 180, 6
    )


def north(distance_m: float) -> LatLon:
    """Return the point `distance_m` metres north of the search centre."""
    return destination_point(CENTRE, 0, distance_m)


def great_circle_distance_m(start: LatLon, end: LatLon) -> float:
    """Compute great-circle distance from chord length, independently of the library's formula."""

    def to_unit_vector(place: LatLon) -> tuple[float, float, float]:
        lat, lon = map(math.radians, place)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371000
        * math.asin(min(1.0, math.dist(to_unit_vector(start), to_unit_vector(end)) / 2))
    )


def make_report(
    mmsi: int | None = A, second: int = 0, place: LatLon = CENTRE, **overrides: Any
) -> Report:
    """Build a raw report that passes every cleaning rule unless `overrides` invalidate it."""
    return {
        **dict.fromkeys(REPORT_FIELDS),
        "ts_text": at(second).strftime("%d/%m/%Y %H:%M:%S"),
        "type_of_mobile": "Class A",
        "mmsi": mmsi,
        "latitude": place[0],
        "longitude": place[1],
        "navigational_status": "Under way using engine",
        "sog": 10.0,
        "cog": 0.0,
        "vessel_name": f"VESSEL {mmsi}",
        "ship_type": "Cargo",
        "file_date": at(second).date(),
    } | overrides


def make_voyage(
    mmsi: int,
    seconds: Iterable[int],
    through: LatLon = CENTRE,
    when: int = 0,
    cog: float = 0.0,
    sog: float = 10.0,
    **overrides: Any,
) -> list[Report]:
    """Build reports for a vessel on a straight course that reaches `through` at second `when`."""
    speed_mps = sog * 1852 / 3600
    report_fields = {"cog": cog, "sog": sog, **overrides}
    return [
        make_report(
            mmsi,
            second,
            destination_point(through, cog, (second - when) * speed_mps),
            **report_fields,
        )
        for second in seconds
    ]


def make_encounter(
    mmsi_a: int,
    mmsi_b: int,
    second: int = 0,
    distance_m: float = 100.0,
    **overrides: Any,
) -> list[Report]:
    """Build two reports that form one encounter candidate."""
    return [
        make_report(mmsi_a, second, **overrides),
        make_report(mmsi_b, second, north(distance_m), cog=90.0, **overrides),
    ]


def delay_reports(reports: Iterable[Report], days: int) -> list[Report]:
    """Return the reports with `file_date` shifted by `days` to simulate late arrival."""
    return [
        row | {"file_date": row["file_date"] + timedelta(days=days)} for row in reports
    ]


def csv_line(row: Report) -> str:
    """Format a report as a line of a daily CSV file."""
    values = ("" if row[name] is None else str(row[name]) for name in REPORT_FIELDS)
    return ",".join(f'"{value}"' if "," in value else value for value in values)


def write_csv(path: Path, reports: Iterable[Report]) -> None:
    """Write reports as a daily CSV file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in [HEADER, *map(csv_line, reports)]), "utf-8"
    )


def make_arrow_table(rows: Sequence[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples and a DDL schema. Needs an active SparkSession."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from rows; `schema` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def raw(spark: SparkSession, reports: Sequence[Report]) -> DataFrame:
    """Build a DataFrame of raw reports with the `ais_reports` schema."""
    return make_df(spark, reports, "ais_reports")


def make_track_points(spark: SparkSession, reports: Sequence[Report]) -> DataFrame:
    """Build track points from the reports that pass validation."""
    return track_points(valid_reports(raw(spark, reports)))


def write_tables(data_dir: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write every input table to `data_dir` and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
