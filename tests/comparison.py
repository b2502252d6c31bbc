"""Helpers for comparing query results against the reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from searoom.plans.catalogue import build_reference_sql
from searoom.sources.tables import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(parquet_glob)).create_view(name)
    return connection


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL against the tables in `data_dir`."""
    return connect(data_dir).sql(build_reference_sql(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (_to_sorted_table(data) for data in (actual, expected))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls in {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-7, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
