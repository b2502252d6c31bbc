"""Base class and helpers for streaming jobs: late data, checkpointing and archive replay."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import datediff, timestamp_seconds, to_date
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from searoom.functions.times import time_bucket
from searoom.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
    temporary_options,
)
from searoom.settings import DEFAULTS, Settings
from searoom.sources.deliveries import deliver_reports
from searoom.sources.files import Files
from searoom.sources.reports import stream_reports
from searoom.sources.scratch import new_scratch_path
from searoom.units import DAY_S

log = logging.getLogger(__name__)

# A report is timely if its file is dated the same day or at most this many days later.
MAX_DAYS_LATE = 1
OUT_OF_ORDER_WARNING = (
    "%d rows were skipped because files did not appear oldest day first"
)
# Tables rewritten on every batch retain this many previous versions for in-flight readers.
RETAINED_VERSIONS = 3
# Use on-disk RocksDB state with changelog checkpointing unless the session overrides it.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Without this option, shuffle files from a batch's completed steps remain until garbage collection.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_timely() -> Column:
    """Check that a report is within the allowed lateness and not dated after its file."""
    return datediff("file_date", to_date("ts")).between(0, MAX_DAYS_LATE)


def with_event_time(timely_df: DataFrame, bucket_s: int = 1) -> DataFrame:
    """Add the start of each report's time bucket as the watermarked column `event_time`.

    Files arrive oldest first, so timely reports always fall within the watermark delay. Filter out
    future-dated reports beforehand, or they would advance the watermark past valid ones.
    """
    bucket_start = timestamp_seconds(time_bucket("ts", bucket_s) * bucket_s)
    delay_s = (MAX_DAYS_LATE + 1) * DAY_S + bucket_s
    return timely_df.withColumn("event_time", bucket_start).withWatermark(
        "event_time", f"{delay_s} seconds"
    )


class StreamJob(ABC):
    """A job that streams from a feed folder and stores its results and checkpoints in `folder`.

    When restarted with the same folder, it resumes without losing or duplicating rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings

    @abstractmethod
    def sinks(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def read_feed(self, reader: DataStreamReader, feed_dir: str) -> DataFrame:
        """Read the feed as a stream of raw reports."""
        return stream_reports(reader, feed_dir)

    def deliver(self, df: DataFrame, feed_dir: str) -> None:
        """Write archived rows to the feed folder in the format that `read_feed` expects."""
        deliver_reports(df, feed_dir)

    def run(self, feed_dir: str, interval: str | None = None) -> None:
        """Poll for new files every `interval` (e.g. `5 minutes`), or once if it is omitted.

        A backlog is processed in batches of `stream_batch_bytes`, ordered by file modification
        time, so the watermark can evict old state between batches.
        """
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", self.settings.stream_batch_bytes
        )
        self._run(self.sinks(self.read_feed(reader, feed_dir)), interval)

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Replay archived batches through a new job, resuming from the checkpoint for each one.

        Each batch's staged files are deleted once it commits, so only one is on disk at a time.
        """
        fs = Files(self.spark)
        if fs.exists(f"{self.folder}/checkpoints"):
            raise FileExistsError(
                f"{self.folder} has been fed before; a replay needs a new folder"
            )
        feed_dir = new_scratch_path(self.spark)
        sinks = None
        for batch_df in batches:
            self.deliver(batch_df, feed_dir)
            sinks = sinks or self.sinks(self.read_feed(self.spark.readStream, feed_dir))
            self._run(sinks)
            fs.remove(feed_dir)
        return self.result()

    def parquet_sink(self, df: DataFrame, table: str) -> DataStreamWriter:
        """Return a writer that appends to a job table. Spark's sink log makes it exactly-once."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{table}")

    def read_sink(self, table: str, schema: str) -> DataFrame:
        """Read a table written by `parquet_sink`, which may still be empty."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")

    def _run(
        self, sinks: Mapping[str, DataStreamWriter], interval: str | None = None
    ) -> None:
        """Start the streaming queries and await termination. If one fails, stop the others."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        options = {
            SHUFFLE_PARTITIONS_KEY: get_shuffle_partitions(self.spark),
            SHUFFLE_CLEANUP_KEY: self.spark.conf.get(SHUFFLE_CLEANUP_KEY, "true"),
            # No output waits on the watermark, so state eviction can wait for the next data batch.
            "spark.sql.streaming.noDataMicroBatches.enabled": False,
            **{
                key: self.spark.conf.get(key, default)
                for key, default in STATE_DEFAULTS.items()
            },
        }
        queries: list[StreamingQuery] = []
        try:
            with temporary_options(self.spark, options):
                for name, sink in sinks.items():
                    checkpoint = f"{self.folder}/checkpoints/{name}"
                    queries.append(
                        sink.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            while not all([query.awaitTermination(timeout=5) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
                _warn_if_out_of_order(query)


def _warn_if_out_of_order(query: StreamingQuery) -> None:
    """Log a warning if the watermark dropped any rows.

    Timely reports fall behind the watermark only if their file arrived after much newer ones.
    """
    operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    if n_dropped := sum(op.numRowsDroppedByWatermark for op in operators):
        log.warning(OUT_OF_ORDER_WARNING, n_dropped)
