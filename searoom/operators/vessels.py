"""Per-vessel activity summaries, current attributes and attribute history."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    struct,
    translate,
    trim,
    when,
)

from searoom.functions import rules
from searoom.functions.columns import greatest_by, is_true, least_by, total
from searoom.operators.cleaning import (
    FIX_COLUMNS,
    REPORT_ORDER,
    is_moving_vessel,
    mean_sog,
)
from searoom.primitives.sequences import with_neighbours, with_running_count
from searoom.settings import DEFAULTS, Settings

VESSEL_ATTRIBUTES = ("vessel_name", "ship_type", "imo", "callsign")
# Placeholder values that transponders send for unknown attributes.
PLACEHOLDERS = ("", "Unknown", "Undefined")


def cleaning_totals(settings: Settings) -> dict[str, Column]:
    """Build aggregates that count a vessel's remaining reports after each successive cleaning rule.

    The expressions apply to the output of `implied_speeds`, grouped by vessel.
    """
    is_plausible = col("plausible")
    passes_status = is_plausible & rules.has_allowed_status(settings)
    passes_speed = passes_status & rules.is_moving(settings)
    passes_keywords = passes_speed & ~rules.is_service_craft(settings)
    moving_flag = is_moving_vessel(mean_sog(passes_status), settings).cast("int")
    return {
        "implied_speed": total("copies", is_plausible),
        "status": total("copies", passes_status),
        "mean_speed": total("copies", passes_status) * moving_flag,
        "row_speed": total("copies", passes_speed) * moving_flag,
        "keywords": total("copies", passes_keywords) * moving_flag,
    }


def vessel_activity(steps: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize each vessel's name, first and last positions, and cleaning results.

    `steps` is the output of `implied_speeds`.
    """
    earliest_name = least_by(*REPORT_ORDER[:-1], where=col("vessel_name").isNotNull())[
        "vessel_name"
    ]
    mean_speed = mean_sog(col("plausible") & rules.has_allowed_status(settings))
    endpoint_cols = [
        agg_func(*FIX_COLUMNS)[field].alias(f"{prefix}_{name}")
        for prefix, agg_func in (("first", least_by), ("last", greatest_by))
        for field, name in zip(FIX_COLUMNS, ("ts", "lat", "lon"))
    ]
    return steps.groupBy("mmsi").agg(
        coalesce(earliest_name, col("mmsi").cast("string")).alias("display_name"),
        F.sum("copies").alias("n_reports"),
        total("copies", ~col("plausible")).alias("n_implausible"),
        *endpoint_cols,
        mean_speed.alias("mean_sog"),
        is_moving_vessel(mean_speed, settings).alias("moving"),
        cleaning_totals(settings)["keywords"].alias("n_clean"),
    )


def to_register_entries(valid_reports: DataFrame) -> DataFrame:
    """Convert reports to `merge_register_entries` input, timestamping each known attribute."""

    def to_timestamped_value(name: str) -> Column:
        value = trim(name)
        return when(
            ~value.isin(*PLACEHOLDERS), struct("ts", value.alias("value"))
        ).alias(name)

    return valid_reports.select(
        "mmsi",
        *(to_timestamped_value(name) for name in _get_attribute_columns(valid_reports)),
        col("ts").alias("first_seen"),
        col("ts").alias("last_seen"),
        lit(1).cast("bigint").alias("n_reports"),
    )


def merge_register_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one per vessel. The merge is associative and commutative."""
    return entries.groupBy("mmsi").agg(
        *(F.max(name).alias(name) for name in _get_attribute_columns(entries)),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_reports").alias("n_reports"),
    )


def extract_current_attributes(entries: DataFrame) -> DataFrame:
    """Replace the timestamped attribute structs in merged entries with their values."""
    return entries.withColumns(
        {name: col(f"{name}.value") for name in _get_attribute_columns(entries)}
    )


def vessel_register(valid_reports: DataFrame) -> DataFrame:
    """Return each vessel's latest known value for every attribute column present in the reports."""
    return extract_current_attributes(
        merge_register_entries(to_register_entries(valid_reports))
    )


def _get_attribute_columns(df: DataFrame) -> list[str]:
    return [name for name in VESSEL_ATTRIBUTES if name in df.columns]


def vessel_name_history(valid_reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of vessel names, with a validity period for each version."""
    upper_name = translate(
        "vessel_name", string.ascii_lowercase, string.ascii_uppercase
    )
    name = col("vessel_name")
    names_per_second = (
        valid_reports.select(
            "mmsi", "ts", btrim(upper_name, lit(" @")).alias("vessel_name")
        )
        .filter(~name.isin("", "UNKNOWN"))
        .groupBy("mmsi", "ts")
        .agg(F.max(name).alias("vessel_name"))
    )
    changes = (
        with_neighbours(names_per_second, ["mmsi"], ["ts"], ["vessel_name"])
        .filter(~is_true(col("previous.vessel_name") == name))
        .select("mmsi", "vessel_name", col("ts").alias("valid_from"))
    )
    versions = with_running_count(
        changes, ["mmsi"], "valid_from", lit(True), "version_no"
    )
    valid_to = col("following.valid_from").alias("valid_to")
    with_next = with_neighbours(
        versions, ["mmsi"], ["valid_from"], ["valid_from"], following=True
    )
    return with_next.select("mmsi", "version_no", "vessel_name", "valid_from", valid_to)
