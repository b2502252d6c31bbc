"""Streaming traffic counts per watch area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from searoom.functions import rules
from searoom.functions.times import floor_time, interval_seconds
from searoom.operators.cleaning import valid_reports
from searoom.operators.places import join_watch_areas
from searoom.settings import DEFAULTS, Settings
from searoom.streaming.job import is_timely
from searoom.streaming.settling import WatermarkedJob
from searoom.units import HOUR_S


class AreaTraffic(WatermarkedJob):
    """Maintain exact report and vessel counts per watch area over a sliding window.

    The state holds one row per area, vessel and slide interval, so reports are pre-aggregated
    before they are expanded into overlapping windows.
    """

    newest_column = "step_start"
    window_s = HOUR_S
    step_s = HOUR_S // 4

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        areas: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, job_dir, settings)
        self._areas = areas

    def observe(self, reports_df: DataFrame) -> DataFrame:
        valid_df = valid_reports(
            reports_df.filter(rules.has_valid_coordinates()),
            self.settings,
            keep=["file_date"],
        )
        return join_watch_areas(valid_df.filter(is_timely()), self._areas).select(
            "area_id",
            floor_time("ts", self.step_s).alias("step_start"),
            "mmsi",
            lit(1).cast("bigint").alias("n_reports"),
            rules.is_under_way(self.settings).alias("under_way"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return self._per_vessel(df, col("step_start"))

    def derive(self, state_df: DataFrame, max_event_time: Column) -> DataFrame:
        window = F.window(
            "step_start", f"{self.window_s} seconds", f"{self.step_s} seconds"
        )
        return (
            self._per_vessel(state_df, window)
            .groupBy("area_id", col("window.start").alias("window_start"))
            .agg(
                F.sum("n_reports").alias("n_reports"),
                count("*").alias("n_vessels"),
                count_if("under_way").alias("n_under_way"),
            )
            .withColumn(
                "settles_at", col("window_start") + interval_seconds(self.window_s)
            )
        )

    def still_needed(self, state_df: DataFrame, watermark: Column) -> DataFrame:
        return state_df.filter(
            col("step_start") + interval_seconds(self.window_s) > watermark
        )

    @staticmethod
    def _per_vessel(df: DataFrame, period: Column) -> DataFrame:
        return df.groupBy("area_id", period, "mmsi").agg(
            F.sum("n_reports").alias("n_reports"),
            bool_or("under_way").alias("under_way"),
        )
