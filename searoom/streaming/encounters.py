"""Streaming detection of close encounters.

A stream-stream join would store each report once per cell and salt in its state stores, and again
in their changelogs and snapshots. Instead, these jobs store the last few days of reports once, in a
table, and join each micro-batch against it using the batch search, which also handles skewed cells.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from searoom.functions import rules
from searoom.functions.columns import evaluate_once
from searoom.functions.times import floor_time, interval_seconds, time_bucket
from searoom.operators.cleaning import area_positions
from searoom.operators.encounters import (
    CANDIDATE_KEY,
    PAIR_POSITIONS,
    VESSEL_PAIR,
    is_encounter_eligible,
    find_encounter_pairs,
    select_motion_columns,
)
from searoom.primitives.sequences import as_span, sessionize
from searoom.session import get_shuffle_partitions
from searoom.settings import Settings
from searoom.sources.files import Files
from searoom.sources.scratch import (
    materialize,
    materialize_with_count,
    short_lived_scratch,
)
from searoom.sources.stored_table import StoredTable
from searoom.sources.tables import create_local_relation
from searoom.streaming.job import (
    OUT_OF_ORDER_WARNING,
    MAX_DAYS_LATE,
    StreamJob,
    is_timely,
)
from searoom.streaming.settling import WatermarkedJob
from searoom.units import DAY_S

log = logging.getLogger(__name__)

MIN_SALTS = 2
_CANDIDATE_SCHEMA = (
    "mmsi_1 bigint, mmsi_2 bigint, time_1 timestamp_ntz, time_2 timestamp_ntz, "
    "lat_1 double, lon_1 double, lat_2 double, lon_2 double, dist_m double"
)


def get_num_salts(job: StreamJob) -> int:
    """Return the number of partitions per day of stored reports, fixed on the job's first run.

    A batch reads only the partitions it affects. The count grows slowly with cluster size because
    each partition is a separate folder.
    """
    fs = Files(job.spark)
    layout_path = f"{job.folder}/layout.json"
    if not fs.exists(layout_path):
        default_salts = max(
            MIN_SALTS, round(math.cbrt(get_shuffle_partitions(job.spark)))
        )
        has_checkpoints = fs.exists(f"{job.folder}/checkpoints")
        num_salts = job.settings.stream_salts or (
            MIN_SALTS if has_checkpoints else default_salts
        )
        fs.publish_json(layout_path, {"salts": num_salts})
    return fs.read_json(layout_path)["salts"]


def filter_eligible_reports(feed_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the timely reports that are eligible for encounter detection.

    Only row-level rules apply; implied and mean speeds depend on reports that have yet to arrive.
    """
    return select_motion_columns(
        area_positions(feed_df, settings, keep=["file_date"]).filter(
            is_timely()
            & is_encounter_eligible(settings)
            & rules.has_allowed_status(settings)
            & ~rules.is_service_craft(settings)
        )
    )


class IncrementalPairJoiner:
    """Join each batch from `filter_eligible_reports` with itself and the job's `recent` table.

    `on_pairs` receives all pairs in the affected time buckets and the batch ID; `is_known` flags
    pairs already produced by an earlier batch. It may receive the same batch again after a restart.
    """

    def __init__(
        self, job: StreamJob, on_pairs: Callable[[DataFrame, int], None]
    ) -> None:
        self._job = job
        self._take = on_pairs
        self._part_s = math.ceil(DAY_S / get_num_salts(job))
        self._recent = StoredTable(
            job.spark, f"{job.folder}/recent", partition_by="part"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Emit the pairs before storing the reports, so a retry produces the same pairs."""
        if self._recent.progress.get("batch_id", -1) >= batch_id:
            return
        settings = self._job.settings
        partition_col = col("part")
        oldest_partition = self._recent.progress.get("oldest_part")
        within_retention = (
            lit(True) if oldest_partition is None else partition_col >= oldest_partition
        )
        partition_expr = time_bucket(floor_time("ts", settings.bucket_s), self._part_s)
        with short_lived_scratch(self._job.spark):
            incoming_df, _, partitions, n_skipped = materialize_with_count(
                batch_df.distinct().withColumn("part", partition_expr),
                collect_set(when(within_retention, partition_col)),
                count_if(~within_retention),
            )
            if n_skipped:
                log.warning(OUT_OF_ORDER_WARNING, n_skipped)
            reports_df = self._with_known(
                incoming_df.filter(within_retention), partitions
            )
            is_known = col("a.is_known") & col("b.is_known")
            pairs_df = find_encounter_pairs(reports_df.drop("part"), settings)
            # Prevent column pruning: if pruned to the fields the callback reads, the join sides
            # would no longer share one shuffle, and Spark would fail to plan the skewed-cell join.
            unpruned_df = pairs_df.select(evaluate_once(*pairs_df.columns))
            self._take(unpruned_df.withColumn("is_known", is_known), batch_id)
            self._keep(
                reports_df.filter(~col("is_known")).drop("is_known"),
                partitions,
                batch_id,
            )

    def _with_known(self, incoming_df: DataFrame, partitions: list[int]) -> DataFrame:
        """Union incoming reports with stored ones from the same time buckets and deduplicate."""
        if not set(self._recent.partitions()) & set(map(str, partitions)):
            return incoming_df.withColumn("is_known", lit(False))
        bucket = time_bucket("ts", self._job.settings.bucket_s)
        buckets_df = broadcast(incoming_df.select(bucket.alias("bucket")).distinct())
        known_df = self._recent.read(partitions).join(
            buckets_df, bucket == col("bucket"), "left_semi"
        )
        in_stored_partition = col("part").isin(
            [int(partition) for partition in self._recent.partitions()]
        )
        incoming_df = incoming_df.withColumn("is_known", lit(False))
        deduplicated_df = materialize(
            incoming_df.filter(in_stored_partition)
            .unionByName(known_df.withColumn("is_known", lit(True)))
            .groupBy(*known_df.columns)
            .agg(bool_or("is_known").alias("is_known"))
        )
        return incoming_df.filter(~in_stored_partition).unionByName(deduplicated_df)

    def _keep(
        self, new_reports_df: DataFrame, partitions: list[int], batch_id: int
    ) -> None:
        """Store the reports that can still match a timely report, and drop expired partitions."""
        if not partitions:
            return
        stored_partitions = [int(partition) for partition in self._recent.partitions()]
        oldest_partition = max(stored_partitions + partitions) - math.ceil(
            (MAX_DAYS_LATE + 1) * DAY_S / self._part_s
        )
        expired_partitions = [
            partition for partition in stored_partitions if partition < oldest_partition
        ]
        retained_df = new_reports_df.filter(col("part") >= oldest_partition)
        self._recent.replace(
            retained_df,
            expired_partitions,
            batch_id=batch_id,
            oldest_part=oldest_partition,
        )
        self._recent.discard_own_superseded()


class EncounterCandidates(StreamJob):
    """Append each pair of close positions exactly once, as soon as both have arrived."""

    @property
    def candidates(self) -> StoredTable:
        """The candidates table at its latest commit."""
        return StoredTable(self.spark, f"{self.folder}/candidates")

    def sinks(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = filter_eligible_reports(feed_df, self.settings).writeStream
        return {
            "candidates": writer.foreachBatch(
                IncrementalPairJoiner(self, self._append).apply_batch
            )
        }

    def result(self) -> DataFrame:
        if not self.candidates.exists:
            return create_local_relation(self.spark, [], _CANDIDATE_SCHEMA)
        return self.candidates.read()

    def _append(self, pairs_df: DataFrame, batch_id: int) -> None:
        if self.candidates.progress.get("batch_id", -1) < batch_id:
            # Known positions resent with a different speed or course are not new candidates.
            candidates_df = pairs_df.groupBy(*CANDIDATE_KEY, *PAIR_POSITIONS).agg(
                F.min("dist_m").alias("dist_m"), bool_or("is_known").alias("is_known")
            )
            new_candidates_df = candidates_df.filter(~col("is_known")).drop("is_known")
            self.candidates.append(new_candidates_df, batch_id=batch_id)


class EncounterEpisodes(WatermarkedJob):
    """Maintain one alert per encounter episode. A late candidate may extend one or merge two."""

    newest_column = "end_ts"

    def sinks(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        def process_pairs(pairs_df: DataFrame, batch_id: int) -> None:
            self.apply_batch(self.observe(pairs_df), batch_id)

        writer = filter_eligible_reports(feed_df, self.settings).writeStream
        return {
            "results": writer.foreachBatch(
                IncrementalPairJoiner(self, process_pairs).apply_batch
            )
        }

    def observe(self, feed_df: DataFrame) -> DataFrame:
        """Convert a batch of pairs to state rows, skipping known pairs already in the state."""
        closest = struct(
            col("dist_m").alias("min_dist_m"), col("time_1").alias("closest_ts")
        )
        new_pairs_df = feed_df.filter(~col("is_known"))
        return new_pairs_df.select(
            *VESSEL_PAIR, *as_span("time_1"), closest.alias("closest")
        )

    def merge(self, df: DataFrame) -> DataFrame:
        episodes_df = sessionize(
            df, VESSEL_PAIR, self.settings.episode_gap_s, {"closest": F.min}
        )
        return episodes_df.drop("session_no")

    def derive(self, state_df: DataFrame, max_event_time: Column) -> DataFrame:
        settles_at = self._settles_at().alias("settles_at")
        return state_df.select("*", "closest.*", settles_at).drop("closest")

    def still_needed(self, state_df: DataFrame, watermark: Column) -> DataFrame:
        return state_df.filter(self._settles_at() > watermark)

    def _settles_at(self) -> Column:
        return col("end_ts") + interval_seconds(self.settings.episode_gap_s + 1)
