"""Shuffle a corpus into shards with equal row counts, using only built-in Spark functions.

This is a two-pass external shuffle. The first pass distributes records across small buckets by a
seeded hash. The second applies a Fisher-Yates shuffle to each bucket and writes it. Concatenating
the buckets gives a uniformly random order, which is split into equal contiguous shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    count,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from searoom.llm.columns import text_bytes
from searoom.llm.crowds import with_skew_salt
from searoom.primitives.joins import lookup_join
from searoom.session import get_shuffle_partitions
from searoom.sources.scratch import materialize

BUCKET_ROWS = 128
BUCKET_BYTES = 8 << 20
TASK_BYTES = 128 << 20
# Random variation alone will not make a bucket this large, but several duplicated keys can.
# Such buckets are shuffled in runs of at most this length.
MAX_RUN_LENGTH = 4 * BUCKET_ROWS


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the record terminator."""
    return octet_length(text_bytes()).cast("long") + 1


def shuffle_into_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Shuffle all rows, write them to a new directory partitioned by shard, and read them back.

    Adds or replaces the `shard` and `slot` columns and preserves the rest. Slots are consecutive
    from 0, each file holds a contiguous, sorted range of slots, and shard row counts differ by at
    most one. The order depends on the rows and the seed, not on the input partitioning.

    `keys` should uniquely identify a row, but rows with null or duplicate keys are all kept. Up to
    `BUCKET_ROWS` rows with the same key share a bucket; larger groups are distributed row by row,
    including exact duplicates. Null text is treated as empty, and empty input produces no shards.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    spark = docs.sparkSession
    n_rows, n_bytes = docs.agg(
        count("*"), coalesce(F.sum(record_size()), lit(0))
    ).first()
    n_buckets = max(
        1, math.ceil(n_rows / BUCKET_ROWS), math.ceil(n_bytes / BUCKET_BYTES)
    )
    n_tasks = min(
        n_buckets, max(get_shuffle_partitions(spark), math.ceil(n_bytes / TASK_BYTES))
    )

    task = _integer_divide(col("bucket") * n_tasks, n_buckets).cast("int")
    bucketed = assign_buckets(
        docs.drop("shard", "slot"), n_buckets, seed, keys
    ).withColumn("task", task)
    offsets = _compute_bucket_offsets(bucketed).repartitionById(n_tasks, "task")
    with_offsets = bucketed.repartitionById(n_tasks, "task").join(
        offsets.hint("shuffle_hash"), ["task", "bucket"]
    )
    position = col("position")
    shard = _integer_divide(position * n_shards, max(n_rows, 1))
    slot = position - _integer_divide(shard * n_rows + n_shards - 1, n_shards)
    sharded = _shuffle_buckets(with_offsets, seed).select(
        "record.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    stored = spark.read.schema(sharded.schema).parquet(path)
    return stored.to(sharded.schema.toNullable())


def assign_buckets(
    docs: DataFrame, n_buckets: int, seed: int, keys: Sequence[str]
) -> DataFrame:
    """Return each row as a `record` struct with its `bucket` and initial sort key, `arrival`."""
    records = docs.select(
        xxhash64(lit(seed), *keys).alias("lot"),
        xxhash64(*keys, "text").alias("arrival"),
        struct("*").alias("record"),
    )
    bucket = pmod(xxhash64("lot", "crowd_place"), lit(n_buckets)).alias("bucket")
    salted = with_skew_salt(records, ["lot"], ["arrival"], BUCKET_ROWS)
    return salted.select(bucket, "arrival", "record")


def fisher_yates_position(index: Column, size: Column, key: Column) -> Column:
    """Return the final position of item `index` in a shuffle of `size` items seeded by `key`.

    Step k swaps item k with a pseudorandom position from 0 to k. An item therefore moves to its
    own swap target first, then to k whenever a later step k targets its current position. Each row
    can replay these swaps independently, which avoids collecting the records into an array.
    """

    def get_swap_target(step: Column) -> Column:
        return pmod(xxhash64(key, step), step + 1)

    def apply_swap(pos: Column, step: Column) -> Column:
        return (
            when(step == index, get_swap_target(step))
            .when(get_swap_target(step) == pos, step)
            .otherwise(pos)
        )

    return aggregate(sequence(index, size - 1), index, apply_swap)


def _shuffle_buckets(bucketed: DataFrame, seed: int) -> DataFrame:
    """Shuffle within each bucket and return every `record` with its global `position`."""
    bucket_window = Window.partitionBy("task", "bucket").orderBy("arrival")
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = bucketed.withColumns(
        {
            "number": row_number().over(bucket_window).cast("long") - 1,
            "size": count("*").over(unbounded_window),
        }
    )
    index = col("number") % MAX_RUN_LENGTH
    run_offset = col("number") - index
    run_records = numbered.select(
        "record",
        index.alias("index"),
        least(col("size") - run_offset, lit(MAX_RUN_LENGTH)).alias("size"),
        (col("start") + run_offset).alias("start"),
    )
    shuffled_index = fisher_yates_position(
        col("index"), col("size"), xxhash64(lit(seed), "start")
    )
    return run_records.select(
        "record", (col("start") + shuffled_index).alias("position")
    )


def _compute_bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Compute the starting row offset of each bucket, reading only the keys."""
    sizes = materialize(bucketed.groupBy("task", "bucket").count())
    # One row per task, regardless of corpus size.
    task_counts = sizes.groupBy("task").agg(F.sum("count").alias("count"))
    task_offset = F.sum("count").over(Window.orderBy("task")) - col("count")
    local_offset = F.sum("count").over(
        Window.partitionBy("task").orderBy("bucket")
    ) - col("count")
    joined = lookup_join(
        sizes, task_counts.select("task", task_offset.alias("base")), ["task"]
    )
    return joined.select("task", "bucket", (col("base") + local_offset).alias("start"))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
