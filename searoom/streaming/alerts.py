"""Streaming per-vessel alerts for implausible speeds and reporting gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, when

from searoom.functions import rules
from searoom.functions.columns import greatest_by, is_true
from searoom.functions.times import EPOCH, interval_seconds, time_bucket
from searoom.operators.cleaning import (
    FIX_COLUMNS,
    area_positions,
    valid_reports,
    with_implied_speed,
)
from searoom.primitives.sequences import adjacent, as_span, sessionize
from searoom.settings import DEFAULTS, Settings
from searoom.sources.stored_table import StoredTable
from searoom.streaming.job import is_timely
from searoom.streaming.settling import WatermarkedJob
from searoom.units import HOUR_S


class SpeedAlerts(WatermarkedJob):
    """Alert on each report implausibly far from the previous one, in event-time order.

    Position fixes since the watermark are written once to the `fixes` table, partitioned by hour.
    The state holds only each vessel's first and last fix per hour and the alerts between them.
    Each batch recomputes these only for the hours it affects.
    """

    newest_column = "ts"

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.fixes = StoredTable(spark, f"{folder}/fixes", partition_by="hour")

    def observe(self, feed_df: DataFrame) -> DataFrame:
        positions_df = area_positions(feed_df, self.settings, keep=["file_date"])
        return positions_df.filter(is_timely()).select("mmsi", *FIX_COLUMNS)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.fixes.progress.get("batch_id", -1) < batch_id:
            watermark_hour = (self.horizon - EPOCH).total_seconds() // HOUR_S
            expired_hours = [
                hour for hour in self.fixes.partitions() if int(hour) < watermark_hour
            ]
            bucketed_df = batch_df.distinct().withColumn(
                "hour", time_bucket("ts", HOUR_S)
            )
            self.fixes.replace(bucketed_df, expired_hours, batch_id=batch_id)
            self.fixes.discard_own_superseded()
        affected_fixes_df = self.fixes.read(self.fixes.partitions(of_last_write=True))
        super().apply_batch(self._condensed(affected_fixes_df), batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        return df

    def derive(self, state_df: DataFrame, max_event_time: Column) -> DataFrame:
        previous_boundary = adjacent(
            "ts", FIX_COLUMNS, 1, Window.partitionBy("mmsi").orderBy(*FIX_COLUMNS)
        )
        boundaries_df = state_df.filter("at_end").withColumn(
            "previous", coalesce("previous", previous_boundary)
        )
        with_previous_df = boundaries_df.unionByName(state_df.filter(~col("at_end")))
        alerts_df = with_implied_speed(with_previous_df, self.settings).filter(
            ~col("plausible")
        )
        return alerts_df.drop("plausible", "at_end").withColumn(
            "settles_at", col("ts") + interval_seconds(1)
        )

    def still_needed(self, state_df: DataFrame, watermark: Column) -> DataFrame:
        affected_hours = [
            int(hour) for hour in self.fixes.partitions(of_last_write=True)
        ]
        is_recent = col("ts") >= watermark
        is_recomputed = time_bucket("ts", HOUR_S).isin(affected_hours)
        last_fix = greatest_by(*FIX_COLUMNS, "previous", "at_end").alias("last")
        last_finalized_df = (
            state_df.filter(~is_recent)
            .groupBy("mmsi")
            .agg(last_fix)
            .select("mmsi", "last.*")
        )
        return state_df.filter(is_recent & ~is_recomputed).unionByName(
            last_finalized_df
        )

    def _condensed(self, fixes_df: DataFrame) -> DataFrame:
        """Reduce full hourly partitions to state rows, each with the previous fix in its hour."""
        hour_window = Window.partitionBy("mmsi", "hour").orderBy(*FIX_COLUMNS)
        is_boundary = (
            lag("ts").over(hour_window).isNull() | lead("ts").over(hour_window).isNull()
        )
        with_previous_df = fixes_df.distinct().withColumns(
            {
                "before": adjacent("ts", FIX_COLUMNS, 1, hour_window),
                "at_end": is_boundary,
            }
        )
        speeds_df = with_implied_speed(
            with_previous_df.withColumn("previous", col("before")), self.settings
        )
        retained_df = speeds_df.filter(col("at_end") | ~col("plausible"))
        return retained_df.select(
            "mmsi", *FIX_COLUMNS, col("before").alias("previous"), "at_end"
        )


class SilenceAlerts(WatermarkedJob):
    """Alert when a vessel under way in the search area stops reporting for `silence_s` seconds.

    The state holds each vessel's recent reporting sessions. An alert is written as soon as event
    time passes the timeout, and its `resumed_ts` is set when the vessel's next session starts.
    """

    newest_column = "end_ts"

    def observe(self, feed_df: DataFrame) -> DataFrame:
        is_monitored = rules.is_under_way(self.settings) & rules.in_search_area(
            self.settings
        )
        timely_df = valid_reports(feed_df, self.settings, keep=["file_date"]).filter(
            is_timely()
        )
        return timely_df.select(
            "mmsi", *as_span("ts"), when(is_monitored, col("ts")).alias("last_ts")
        )

    def merge(self, df: DataFrame) -> DataFrame:
        # Sessions are more than `silence_s` apart, so even a high-volume vessel has few of them.
        next_session_start = lead("start_ts").over(
            Window.partitionBy("mmsi").orderBy("session_no")
        )
        sessions_df = sessionize(
            df, ["mmsi"], self.settings.silence_s, {"last_ts": F.max}
        )
        return sessions_df.withColumn("resumed_ts", next_session_start).drop(
            "session_no"
        )

    def derive(self, state_df: DataFrame, max_event_time: Column) -> DataFrame:
        ended_under_way = col("last_ts") == col("end_ts")
        timeout_ts = col("end_ts") + interval_seconds(self.settings.silence_s)
        is_silent = coalesce("resumed_ts", max_event_time) > timeout_ts
        return state_df.filter(ended_under_way & is_silent).select(
            "mmsi", "last_ts", "resumed_ts", col("resumed_ts").alias("settles_at")
        )

    def still_needed(self, state_df: DataFrame, watermark: Column) -> DataFrame:
        return state_df.filter(~is_true(col("resumed_ts") <= watermark)).drop(
            "resumed_ts"
        )
