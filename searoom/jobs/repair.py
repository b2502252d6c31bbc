"""Recover reports that fail validation by repairing timestamps and imputing missing values."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, struct, when

from searoom.functions import rules
from searoom.functions.columns import all_of, is_true, least_by
from searoom.functions.times import (
    timestamp_literal,
    parse_result_time,
    interval_seconds,
    seconds_between,
)
from searoom.operators.cleaning import REPORT_COLUMNS, parse_reports
from searoom.operators.encounters import build_vessel_windows
from searoom.operators.episodes import join_points_to_windows
from searoom.primitives.joins import lookup_join
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize_with_count
from searoom.sources.stored_table import StoredTable
from searoom.units import DAY_S

log = logging.getLogger(__name__)

# The GPS week number has ten bits; a receiver that misses the rollover is 1024 weeks behind.
ROLLOVER_DAYS = 1024 * 7
MISSING_CALLSIGN_VALUES = ("", "Unknown")
SPEED_IMPUTATION_WINDOW_S = 60


def repair_reports(
    raw: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Repair invalid reports where possible and return those that then pass validation.

    `repairs` lists the fixes applied: `time_format`, `rollover`, `id` and `speed`. Values are
    imputed only from reports that were valid as received. The `recovered` table also stores each
    `original` row, and `quarantine` stores the rows that are still invalid, unchanged. Row counts
    are logged and recorded in the `progress` metadata of `recovered`.
    """
    is_valid = is_true(all_of(rules.validity_rules(settings).values()))
    parsed = parse_reports(raw.withColumn("original", struct("*"))).withColumn(
        "valid", is_valid
    )
    original = when(~col("valid"), col("original")).alias("original")
    validated, _, n_valid = materialize_with_count(
        parsed.select(*REPORT_COLUMNS, "type_of_mobile", "callsign", "valid", original),
        count_if("valid"),
    )

    valid = validated.filter("valid")
    rejected = validated.filter(~col("valid")).withColumn(
        "repairs", lit(None).cast("string")
    )
    imputed = _impute_speeds(
        _impute_ids(_repair_timestamps(rejected, settings), valid), valid
    )
    repaired, n_invalid, n_recovered = materialize_with_count(
        imputed, count_if(is_valid)
    )
    counts = {
        "valid": n_valid,
        "recovered": n_recovered,
        "rejected": n_invalid - n_recovered,
    }

    quarantine = StoredTable(raw.sparkSession, f"{output_dir}/quarantine")
    quarantine.replace(repaired.filter(~is_valid).select("original.*"))
    recovered = StoredTable(raw.sparkSession, f"{output_dir}/recovered")
    recovered_reports = repaired.filter(is_valid).select(
        *REPORT_COLUMNS, "repairs", "original"
    )
    recovered.replace(recovered_reports, **counts)
    log.info(
        "%d reports were valid, %d recovered and %d still rejected", *counts.values()
    )
    return recovered.read().drop("original")


def _apply_repair(
    df: DataFrame, label: str, column: str, is_invalid: Column, value: Column
) -> DataFrame:
    """Replace invalid values in `column` with a non-null `value` and add `label` to `repairs`."""
    can_fix = is_invalid & value.isNotNull()
    repairs = col("repairs")
    return df.withColumns(
        {
            column: when(can_fix, value).otherwise(col(column)),
            "repairs": when(can_fix, concat_ws(",", repairs, lit(label))).otherwise(
                repairs
            ),
        }
    )


def _repair_timestamps(df: DataFrame, settings: Settings) -> DataFrame:
    ts = col("ts")
    reparsed = _apply_repair(
        df, "time_format", "ts", ts.isNull(), parse_result_time("original.ts_text")
    )
    is_too_old = ts < timestamp_literal(datetime(settings.period_start.year, 1, 1))
    return _apply_repair(
        reparsed,
        "rollover",
        "ts",
        is_too_old,
        ts + interval_seconds(ROLLOVER_DAYS * DAY_S),
    )


def _impute_ids(df: DataFrame, valid: DataFrame) -> DataFrame:
    """Impute a missing MMSI from the callsign, if that callsign maps to exactly one vessel."""
    mmsi_by_callsign = (
        valid.filter(~col("callsign").isin(*MISSING_CALLSIGN_VALUES))
        .groupBy("callsign")
        .agg(when(F.min("mmsi") == F.max("mmsi"), F.min("mmsi")).alias("owner"))
        .dropna()
    )
    joined = lookup_join(df, mmsi_by_callsign, ["callsign"], "left")
    return _apply_repair(joined, "id", "mmsi", col("mmsi").isNull(), col("owner")).drop(
        "owner"
    )


def _impute_speeds(df: DataFrame, valid: DataFrame) -> DataFrame:
    """Impute a missing speed from the vessel's track point nearest in time (earlier on ties)."""
    is_missing = col("sog").isNull()
    targets = (
        df.filter(is_missing)
        .select("mmsi", "ts")
        .dropna()
        .distinct()
        .toDF("vessel", "asked_ts")
    )
    windows = build_vessel_windows(
        targets,
        ["vessel"],
        "asked_ts",
        -SPEED_IMPUTATION_WINDOW_S,
        SPEED_IMPUTATION_WINDOW_S,
    )
    nearest_sog = least_by(F.abs(seconds_between("asked_ts", "ts")), "ts", "sog")["sog"]
    speeds = (
        join_points_to_windows(valid.select(*REPORT_COLUMNS), windows, through="sog")
        .groupBy("mmsi", "asked_ts")
        .agg(nearest_sog)
        .toDF("mmsi", "ts", "nearest_sog")
    )
    joined = lookup_join(df, speeds, ["mmsi", "ts"], "left")
    return _apply_repair(joined, "speed", "sog", is_missing, col("nearest_sog")).drop(
        "nearest_sog"
    )
