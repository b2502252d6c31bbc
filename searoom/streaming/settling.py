"""Streaming results that are published immediately, updated by late reports and then finalized.

Spark's session windows and chained aggregations emit a row only after the watermark passes it,
which here would be two days after the event, and never for the last days of a feed. Keyed state
would also put two days of a high-volume vessel's reports in a single task. Instead, these jobs
store recent state in a table and update their results with the batch operators. The cost per batch
depends only on those recent days, not on the full history.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from searoom.functions.columns import is_true
from searoom.functions.times import timestamp_literal
from searoom.settings import DEFAULTS, Settings
from searoom.sources.stored_table import StoredTable
from searoom.streaming.job import MAX_DAYS_LATE, RETAINED_VERSIONS, StreamJob

OPEN, FINAL = "open", "final"


class WatermarkedJob(StreamJob):
    """A job that maintains `state` and `results` tables and tracks its own watermark.

    The watermark (`horizon`) is the earliest event time that a timely report can still have.
    Results that no report at or after it can change are appended exactly once to the `stage=final`
    partition; all others overwrite the `stage=open` partition on every batch.
    """

    newest_column: str
    """The event-time column of the state whose maximum drives the watermark."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.state = StoredTable(spark, f"{folder}/state")
        self.results = StoredTable(spark, f"{folder}/results", partition_by="stage")

    @abstractmethod
    def observe(self, feed_df: DataFrame) -> DataFrame:
        """Transform the feed into a stream of rows with the state schema."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge incoming rows and previous state into the new state."""

    @abstractmethod
    def derive(self, state_df: DataFrame, max_event_time: Column) -> DataFrame:
        """Compute results, each with the watermark that finalizes it (`settles_at`), if known."""

    @abstractmethod
    def still_needed(self, state_df: DataFrame, watermark: Column) -> DataFrame:
        """Return the state rows needed by results that are not yet final at the watermark."""

    @property
    def horizon(self) -> datetime:
        """The watermark of the published results."""
        return datetime.fromisoformat(
            self.results.progress.get("horizon", "0001-01-02")
        )

    def sinks(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "results": self.observe(feed_df).writeStream.foreachBatch(self.apply_batch)
        }

    def result(self) -> DataFrame:
        return self.results.read().drop("stage")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the state, then the results. Both writes are idempotent per batch ID."""
        prev_watermark = self.horizon
        if self.state.progress.get("batch_id", -1) < batch_id:
            if self.state.exists:
                batch_df = batch_df.unionByName(
                    self.still_needed(
                        self.state.read(), timestamp_literal(prev_watermark)
                    )
                )
            self.state.replace(self.merge(batch_df), batch_id=batch_id)
            self.state.discard_own_superseded()
        else:
            # Upstream stateful operators commit only if the retried batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        if self.results.progress.get("batch_id", -1) < batch_id:
            self._publish(prev_watermark, batch_id)

    def _publish(self, prev_watermark: datetime, batch_id: int) -> None:
        state_df = self.state.read()
        max_event_time = (
            state_df.agg(F.max(self.newest_column)).first()[0] or prev_watermark
        )
        watermark = max(
            prev_watermark,
            datetime.combine(max_event_time, time.min) - timedelta(days=MAX_DAYS_LATE),
        )
        settles_at = col("settles_at")
        results_df = (
            self.derive(state_df, timestamp_literal(max_event_time))
            .filter(~is_true(settles_at <= timestamp_literal(prev_watermark)))
            .withColumn(
                "stage",
                when(settles_at <= timestamp_literal(watermark), FINAL).otherwise(OPEN),
            )
            .drop("settles_at")
        )
        self.results.replace(
            results_df, [OPEN], batch_id=batch_id, horizon=watermark.isoformat()
        )
        self.results.discard_own_superseded(RETAINED_VERSIONS)
