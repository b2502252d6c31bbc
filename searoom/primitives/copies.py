"""Represent duplicates as one row with a count, so heavy duplication never creates a hot key."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
)
from pyspark.sql.types import LongType, StructField, StructType

from searoom.session import get_shuffle_partitions

COPIES_PER_BLOCK = 100_000
ROWS_PER_TASK = 400_000


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their count in `copies`, pre-aggregated before the shuffle."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch without a shuffle; duplicates across batches remain.

    On a stream, Spark deduplicates only after the shuffle, which would send all copies of a row to
    one task. This step reduces them to one copy in ten thousand.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


def count_copies_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate and count per Arrow batch without a shuffle; duplicates across batches remain.

    Unlike `deduplicate_with_counts`, which buffers all distinct rows of a task, it holds one batch.
    """

    def count_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.schema.names
            groups = pa.table(batch).group_by(columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).select(
                [*columns, "count_all"]
            )
            yield from counts.rename_columns([*columns, "copies"]).to_batches()

    return rows.mapInArrow(
        count_copies, StructType([*rows.schema, StructField("copies", LongType())])
    )


def expand_copies(counted: DataFrame, block: int = COPIES_PER_BLOCK) -> DataFrame:
    """Repeat each row the number of times given by its `copies` column.

    Rows with more than `block` copies are first split into blocks and repartitioned across tasks.
    The input is scanned twice, so it should be cheap to re-read.
    """
    blocks = _split_into_blocks(counted.filter(col("copies") > block), block)
    repartitioned = spread(blocks, *blocks.columns).drop("_offset")
    return _explode_copies(
        counted.filter(col("copies") <= block).unionByName(repartitioned)
    )


def expand_copies_in_place(
    counted: DataFrame, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat rows like `expand_copies`, but without a shuffle and preserving row order."""
    return _explode_copies(_split_into_blocks(counted, block).drop("_offset"))


def _split_into_blocks(counted: DataFrame, block: int) -> DataFrame:
    offsets = explode(sequence(lit(0), col("copies") - 1, lit(block)))
    block_copies = least(lit(block), col("copies") - col("_offset"))
    return counted.withColumn("_offset", offsets).withColumn("copies", block_copies)


def _explode_copies(counted: DataFrame) -> DataFrame:
    exploded = explode(array_repeat(lit(True), col("copies").cast("int")))
    return counted.withColumn("_copy", exploded).drop("_copy", "copies")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by keys into partitions AQE won't coalesce, for work that is costly per byte."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def estimate_num_partitions(rows: DataFrame, n_rows: int) -> int:
    """Return a partition count that scales with `n_rows` to keep the rows per task bounded."""
    return max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(n_rows / ROWS_PER_TASK)
    )
