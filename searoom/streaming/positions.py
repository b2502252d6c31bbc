"""Streaming jobs that maintain tables of validated, deduplicated and latest vessel positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from searoom.functions import rules
from searoom.functions.columns import greatest_by
from searoom.operators.cleaning import FIX_COLUMNS, area_positions, valid_reports
from searoom.operators.encounters import select_motion_columns
from searoom.primitives.copies import deduplicate_within_batches
from searoom.settings import DEFAULTS, Settings
from searoom.sources.deliveries import deliver_csv_files
from searoom.sources.position_csv import stream_position_files
from searoom.sources.stored_table import StoredTable
from searoom.streaming.job import (
    RETAINED_VERSIONS,
    StreamJob,
    is_timely,
    with_event_time,
)

_MOTION_SCHEMA = "mmsi bigint, ts timestamp_ntz, latitude double, longitude double, sog double, cog double"
_REPORT_SCHEMA = f"{_MOTION_SCHEMA}, navigational_status string, vessel_name string, ship_type string"


class FileIngest(StreamJob):
    """Ingest valid reports in the search area from new CSV files, partitioned by report date."""

    def read_feed(self, reader: DataStreamReader, feed_dir: str) -> DataFrame:
        return stream_position_files(reader, feed_dir)

    def deliver(self, df: DataFrame, feed_dir: str) -> None:
        deliver_csv_files(df, feed_dir)

    def sinks(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        positions_df = area_positions(feed_df, self.settings).withColumn(
            "report_date", to_date("ts")
        )
        return {
            "positions": self.parquet_sink(positions_df, "positions").partitionBy(
                "report_date"
            )
        }

    def result(self) -> DataFrame:
        schema = f"{_REPORT_SCHEMA}, dist_from_center_nm double, report_date date"
        return self.read_sink("positions", schema).drop("report_date")


class UniqueReports(StreamJob):
    """Deduplicate timely positions and route valid but untimely reports to a side table."""

    def sinks(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = valid_reports(feed_df, self.settings, keep=["file_date"])
        timely_df = with_event_time(
            deduplicate_within_batches(
                select_motion_columns(valid_df.filter(is_timely()))
            )
        )
        unique_df = select_motion_columns(
            timely_df.dropDuplicates(["mmsi", "event_time", "latitude", "longitude"])
        )
        return {
            "positions": self.parquet_sink(unique_df, "positions"),
            "untimely": self.parquet_sink(valid_df.filter(~is_timely()), "untimely"),
        }

    def result(self) -> DataFrame:
        return self.read_sink("positions", _MOTION_SCHEMA)

    def untimely(self) -> DataFrame:
        """Return the valid reports that were too late or future-dated, with their file date."""
        return self.read_sink("untimely", f"{_REPORT_SCHEMA}, file_date date")


class LatestPositions(StreamJob):
    """Maintain each vessel's last known position, regardless of late or out-of-order reports."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.table = StoredTable(spark, f"{folder}/latest")

    def sinks(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = select_motion_columns(
            valid_reports(feed_df.filter(rules.has_valid_coordinates()), self.settings)
        )
        return {"latest": valid_df.writeStream.foreachBatch(self.apply_batch)}

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert each vessel's latest position. Taking the maximum makes retries idempotent."""
        latest = greatest_by(*FIX_COLUMNS, "sog", "cog").alias("latest")
        merged_df = self.table.together_with(batch_df).groupBy("mmsi").agg(latest)
        self.table.replace(merged_df.select("mmsi", "latest.*"), batch_id=batch_id)
        self.table.discard_own_superseded(RETAINED_VERSIONS)

    def result(self) -> DataFrame:
        return self.table.read()
