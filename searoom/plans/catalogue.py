"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from searoom.plans import (
    audits,
    encounters,
    maintenance,
    models,
    search,
    streams,
    tracks,
    traffic,
)

_QUERY_MODULES = (
    search,
    maintenance,
    audits,
    encounters,
    tracks,
    traffic,
    streams,
    models,
)
_SQL_FOLDER = files("searoom.plans") / "sql"
_USES_PREFIX = "-- uses:"
_CENTRAL_ANGLE = re.compile(r"central_angle\(([\w.]+), ([\w.]+), ([\w.]+), ([\w.]+)\)")
_HAVERSINE = (
    r"(2 * asin(sqrt(pow(sin(radians(\3 - \1) / 2), 2)"
    r" + cos(radians(\1)) * cos(radians(\3)) * pow(sin(radians(\4 - \2) / 2), 2))))"
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(
    name: str, spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Run a query, passing only the options it accepts, such as `settings` or `output_dir`."""
    query = all_queries()[name]
    params = inspect.signature(query).parameters
    return query(
        spark,
        data_dir,
        **{key: value for key, value in options.items() if key in params},
    )


def has_reference_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_reference_sql(name: str) -> str:
    """Build a query's reference SQL as a single DuckDB statement over the input tables.

    The SQL favours obvious correctness over speed. Each file declares its dependencies in a
    `-- uses:` line, and they are prepended as common table expressions (CTEs). The macro
    `central_angle(lat1, lon1, lat2, lon2)` is expanded to the haversine formula.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes[cte_name] = _CENTRAL_ANGLE.sub(_HAVERSINE, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
