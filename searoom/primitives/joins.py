"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from searoom.functions.columns import all_of, is_true, total
from searoom.functions.times import time_bucket
from searoom.primitives.copies import spread
from searoom.session import get_shuffle_partitions
from searoom.sources.scratch import materialize, materialize_with_count

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20
# Up to this many IDs are excluded with a filter, which unlike a broadcast isn't rebuilt per action.
MAX_LISTED_IDS = 200
# A stream's keys cannot be counted in advance, so every key gets this many salts.
STREAM_SALTS = 16
SALTS_PER_TASK = 4
# A key is skewed if it produces more pairs than a key with this many rows on both sides.
MAX_ROWS_PER_KEY = 1_000
BLOCK_ROWS = 250
WINDOW_BIN_S = 600


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a narrow lookup table that has few rows per key.

    The lookup is materialized once and its size estimated. Within `MAX_BROADCAST_ROWS` and
    `MAX_BROADCAST_BYTES` it is broadcast to avoid shuffling `rows`. Otherwise a shuffle join is
    used: the keys of `rows` are counted first, and skewed keys are salted in proportion to size.

    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    lookup, n_rows, n_bytes = materialize_with_count(
        lookup, total(_estimate_row_bytes(lookup))
    )
    is_id_filter = how == "left_anti" and lookup.select(*keys).dtypes == [
        (keys[0], "bigint")
    ]
    if is_id_filter and n_rows <= MAX_LISTED_IDS:
        excluded_ids = (
            [key for (key,) in lookup.select(*keys).collect()] if n_rows else []
        )
        unmatched = rows.filter(~is_true(col(keys[0]).isin(excluded_ids)))
        return unmatched.select(*keys, *rows.drop(*keys).columns)
    if n_bytes > MAX_BROADCAST_BYTES:
        return _salted_join(rows, lookup, keys, how)
    return sized_lookup_join(rows, lookup, n_rows, keys, how)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an approximate upper bound on each row's in-memory size in bytes."""
    size = lit(8 * len(rows.columns) + 8).cast("bigint")
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            # An eight-byte element takes at least three characters when cast to a string.
            size += 3 * zeroifnull(octet_length(col(field.name).cast("string")))
    return size


def sized_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    max_lookup_rows: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like `lookup_join`, given at most `max_lookup_rows` rows of a few numeric columns."""
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return _salted_join(rows, lookup, keys, how)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a salted shuffle join, replicating lookup rows for skewed keys (all keys on a stream)."""
    if rows.isStreaming:
        salted, replicated = (
            side.withColumn("_salt", lit(STREAM_SALTS)) for side in (rows, lookup)
        )
    else:
        skewed_keys = broadcast(_find_skewed_keys(rows, keys))
        if skewed_keys.isEmpty():
            return rows.join(lookup.hint("merge"), list(keys), how)
        is_skewed = all_of(col(key).eqNullSafe(col("_key")[key]) for key in keys)
        salted, replicated = (
            side.join(skewed_keys, is_skewed, "left").drop("_key")
            for side in (rows, lookup)
        )
    n_salts = coalesce("_salt", lit(1))
    # Use a row hash instead of a random number so the salt is deterministic across task retries.
    salted = salted.withColumn("_salt", pmod(F.hash(*rows.columns), n_salts))
    replicated = replicated.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each `_key` that needs multiple salts, with the salt count as `_salt`.

    The salt budget is fixed per shuffle partition, which bounds the number of keys returned.
    """
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    frequent_keys, _, n_rows = materialize_with_count(
        key_counts.filter(col("_rows") > MAX_ROWS_PER_KEY), total("_rows")
    )
    n_salts = SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    salts_per_key = ceil(col("_rows") / max(n_rows / n_salts, MAX_ROWS_PER_KEY))
    return frequent_keys.filter(salts_per_key > 1).select(
        struct(*keys).alias("_key"), salts_per_key.alias("_salt")
    )


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if its known row count bound is within the limit."""
    return broadcast(rows) if max_rows <= MAX_BROADCAST_ROWS else rows


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ascending: tuple[str, str] | None = None,
    no_skew_result: DataFrame | None = None,
) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per key. Both are read repeatedly.

    If `ascending` names a left and a right column, only pairs whose left value is lower are kept.
    `no_skew_result` is a cheaper plan for the same pairs, returned if no key is skewed.

    The cost of a key is the product of its row counts on both sides, so Spark's own skew handling,
    which is based on byte size, triggers far too late. The keys are therefore counted first, and
    skewed keys are joined separately, each distributed over many tasks.
    """
    left_value, right_value = map(col, ascending) if ascending else (lit(0), lit(1))
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    n_pairs = count_if("_left").cast("double") * count_if(~col("_left"))
    pair_counts = tagged_keys.groupBy(*keys).agg(n_pairs.alias("_pairs"))
    is_skewed = col("_pairs") > MAX_ROWS_PER_KEY**2
    skewed_keys, n_skewed = materialize_with_count(
        pair_counts.filter(is_skewed).select(*keys)
    )
    if not n_skewed and no_skew_result is not None:
        return no_skew_result
    if not n_skewed:
        # Ordered pairs come from a self-join, where neither side is worth broadcasting.
        hinted_right = right.hint("merge") if ascending else right
        return left.join(hinted_right, list(keys)).filter(left_value < right_value)

    unskewed_left, unskewed_right, skewed_left, skewed_right = (
        sized_lookup_join(side, skewed_keys, n_skewed, keys, how)
        for how in ("left_anti", "left_semi")
        for side in (left, right)
    )
    skewed_pairs = _join_in_blocks(
        skewed_left, skewed_right, keys, left_value, right_value
    )
    return (
        unskewed_left.join(unskewed_right, list(keys))
        .unionByName(skewed_pairs)
        .filter(left_value < right_value)
    )


def _join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_value: Column,
    right_value: Column,
) -> DataFrame:
    """Split each key's right rows into blocks and replicate left rows to the blocks they may match.

    Blocks are ordered by `right_value`, and a left row goes only to those with a value above its
    `left_value`. This avoids comparing one vessel's many reports with each other. A block that
    receives too many left rows is itself replicated, and those rows are salted across its replicas.
    """
    # A row ID distinguishes exact duplicates. Materialize it so it is stable across task retries.
    right = materialize(
        right.withColumns(
            {"_value": right_value, "_serial": monotonically_increasing_id()}
        )
    )
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_value"))
    row_ranges, n_ranges = materialize_with_count(
        right.groupBy(*keys, "_value")
        .count()
        .select(
            *keys,
            "_value",
            (running_count - col("count")).alias("_start"),
            running_count.alias("_end"),
        )
    )
    start, end = col("_start"), col("_end")
    block_ids = sequence(floor(start / BLOCK_ROWS), floor((end - 1) / BLOCK_ROWS))
    blocks = (
        row_ranges.withColumn("_block", explode(block_ids))
        .groupBy(*keys, "_block")
        .agg(F.max("_value").alias("_highest"))
    )
    row_offset = start + pmod(xxhash64("_serial"), end - start)
    right_blocks = (
        sized_lookup_join(right, row_ranges, n_ranges, [*keys, "_value"])
        .withColumn("_block", floor(row_offset / BLOCK_ROWS))
        .drop("_value", "_serial", "_start", "_end")
    )
    # Repartition first: replication is costly, and a skewed key's left rows may all be in one file.
    left_with_id = materialize(
        left.withColumn("_serial", monotonically_increasing_id())
    )
    left_blocks = lookup_join(spread(left_with_id, "_serial"), blocks, keys).filter(
        left_value < col("_highest")
    )

    block_key = [*keys, "_block"]
    salted_key = [*keys, "_block", "_share"]
    n_salts = ceil(count("*") * BLOCK_ROWS / MAX_ROWS_PER_KEY**2).alias("_share")
    salt_counts, n_blocks = materialize_with_count(
        left_blocks.groupBy(*block_key).agg(n_salts)
    )
    left_blocks, right_blocks = (
        sized_lookup_join(side, salt_counts, n_blocks, block_key)
        for side in (left_blocks, right_blocks)
    )
    left_blocks = left_blocks.withColumn("_share", pmod(xxhash64("_serial"), "_share"))
    right_blocks = right_blocks.withColumn(
        "_share", explode(sequence(lit(0), col("_share") - 1))
    )
    joined = spread(left_blocks, *salted_key).join(
        spread(right_blocks, *salted_key).hint("merge"), salted_key
    )
    return joined.drop("_block", "_share", "_serial", "_highest")


def window_join(windows: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
    """Range-join windows (`mmsi`, `from_ts`, `to_ts`) to the same vessel's rows on `ts`.

    The join key includes a time bin, so a window is compared only with the rows in its own bins,
    not the vessel's whole track. `how` is `inner`, or `left` to keep unmatched windows.
    """
    binned, join_condition = _bin_windows(windows)
    joined = binned.join(rows, join_condition, how).drop(
        "mmsi", "_bin", "from_ts", "to_ts"
    )
    return joined.withColumnRenamed("_vessel", "mmsi")


def filter_to_windows(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the rows that fall in at least one of their vessel's windows, once each."""
    binned, join_condition = _bin_windows(
        windows.select("mmsi", "from_ts", "to_ts").distinct()
    )
    return rows.join(binned, join_condition, "left_semi")


def _bin_windows(windows: DataFrame) -> tuple[DataFrame, Column]:
    bins = sequence(
        time_bucket("from_ts", WINDOW_BIN_S), time_bucket("to_ts", WINDOW_BIN_S)
    )
    join_condition = (
        (col("_vessel") == col("mmsi"))
        & (col("_bin") == time_bucket("ts", WINDOW_BIN_S))
        & col("ts").between(col("from_ts"), col("to_ts"))
    )
    return (
        windows.withColumnRenamed("mmsi", "_vessel").withColumn("_bin", explode(bins)),
        join_condition,
    )
