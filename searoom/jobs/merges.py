"""Stored tables that are updated incrementally as daily files arrive."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from searoom.functions.columns import any_of, least_by
from searoom.operators.cleaning import clean_positions, valid_reports
from searoom.operators.encounters import (
    CANDIDATE_COLUMNS,
    CANDIDATE_KEY,
    PAIR_POSITIONS,
    find_candidates,
)
from searoom.operators.vessels import (
    extract_current_attributes,
    merge_register_entries,
    to_register_entries,
)
from searoom.settings import DEFAULTS, Settings
from searoom.sources.deliveries import list_file_dates, filter_by_file_dates
from searoom.sources.scratch import materialize, materialize_with_count
from searoom.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


def get_unloaded_days(table: StoredTable, raw: DataFrame) -> list[date]:
    """Return the file dates in `raw` that the table has not recorded as loaded."""
    loaded = set(table.progress.get("file_dates", []))
    return [day for day in list_file_dates(raw) if day.isoformat() not in loaded]


def merge_loaded_days(table: StoredTable, days: list[date]) -> list[str]:
    """Return the sorted union of the table's recorded `file_dates` and `days`, as ISO strings."""
    return sorted(
        {*table.progress.get("file_dates", []), *(day.isoformat() for day in days)}
    )


class PositionTable:
    """One position per vessel and second, from the latest file date. Partitioned by report date."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self.table = StoredTable(spark, path, partition_by="report_date")
        self._settings = settings

    def merge(self, raw: DataFrame) -> None:
        """Upsert a batch of complete file dates, in any order, skipping dates already loaded.

        Only the report date partitions affected by the batch are rewritten.
        """
        days = get_unloaded_days(self.table, raw)
        if self.table.exists and not days:
            return
        value_cols = ["latitude", "longitude", "sog", "cog", "file_date"]
        valid = valid_reports(
            filter_by_file_dates(raw, days), self._settings, ["file_date"]
        ).select(
            "mmsi",
            "ts",
            *value_cols,
            col("file_date").alias("first_file_date"),
            lit(1).cast("bigint").alias("n_received"),
            to_date("ts").alias("report_date"),
        )
        incoming, _, affected_dates = materialize_with_count(
            valid, collect_set("report_date")
        )
        latest = least_by(-unix_date("file_date"), *value_cols)
        merged = (
            self.table.together_with(incoming, affected_dates)
            .groupBy("mmsi", "ts", "report_date")
            .agg(
                *(latest[name].alias(name) for name in value_cols),
                F.min("first_file_date").alias("first_file_date"),
                F.sum("n_received").alias("n_received"),
            )
        )
        self.table.replace(
            merged, affected_dates, file_dates=merge_loaded_days(self.table, days)
        )
        log.info(
            "merged %d delivery days into %d report days",
            len(days),
            len(affected_dates),
        )

    def read(self) -> DataFrame:
        """Return the current positions."""
        return self.table.read().drop("report_date")


class VesselRegistry:
    """Registry of each vessel's latest known name, type and identifiers, and when it was seen."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self.table = StoredTable(spark, path)
        self._settings = settings

    def merge(self, raw: DataFrame) -> None:
        """Upsert a batch of complete file dates, in any order, skipping dates already loaded."""
        days = get_unloaded_days(self.table, raw)
        if self.table.exists and not days:
            return
        valid = valid_reports(
            filter_by_file_dates(raw, days), self._settings, ["imo", "callsign"]
        )
        merged = merge_register_entries(
            self.table.together_with(to_register_entries(valid))
        )
        self.table.replace(merged, file_dates=merge_loaded_days(self.table, days))

    def read(self) -> DataFrame:
        """Return the current attributes of each vessel."""
        return extract_current_attributes(self.table.read())


class EncounterTable:
    """Table of encounter candidates, partitioned by encounter date."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self.table = StoredTable(spark, path, partition_by="encounter_date")
        self._settings = settings

    def refresh(self, raw: DataFrame) -> DataFrame:
        """Recompute the candidates from all reports, update the table and return the diff.

        The search needs the full history, because a new day shifts a vessel's mean speed, which can
        add or remove its encounters on any other day. Only changed partitions are rewritten.
        """
        date_col = to_date("time_1").alias("encounter_date")
        clean = clean_positions(raw, self._settings)
        candidates = find_candidates(clean, self._settings).select("*", date_col)
        if not self.table.exists:
            self.table.replace(candidates)
            new = self.table.read()
            return _classify_changes(_join_old_and_new(new.limit(0), new))

        joined = materialize(_join_old_and_new(self.table.read(), candidates))
        changed = joined.filter(~col("old").eqNullSafe(col("new")))
        days = [
            row.encounter_date for row in changed.select(date_col).distinct().collect()
        ]
        if days:
            current = joined.filter(col("new").isNotNull()).select("new.*", date_col)
            self.table.replace(current.filter(col("encounter_date").isin(days)), days)
        log.info("candidates changed on %d days", len(days))
        return _classify_changes(joined)

    def read(self) -> DataFrame:
        """Return the current candidates."""
        return self.table.read().select(*CANDIDATE_COLUMNS)


def _join_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    old, new = (
        snapshot.select(*CANDIDATE_KEY, struct(*CANDIDATE_COLUMNS).alias(name))
        for name, snapshot in (("old", old), ("new", new))
    )
    return old.join(new, list(CANDIDATE_KEY), "full")


def _classify_changes(joined: DataFrame) -> DataFrame:
    has_moved = any_of(
        col(f"old.{name}") != col(f"new.{name}") for name in PAIR_POSITIONS
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(has_moved, "moved")
        .otherwise("kept")
    )
    return joined.select(
        *CANDIDATE_KEY,
        change_type.alias("change_type"),
        col("old.dist_m").alias("old_dist_m"),
        col("new.dist_m").alias("new_dist_m"),
    )
