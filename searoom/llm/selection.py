"""Row selection: bounded sampling and applying deduplication decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from searoom.llm.columns import document_id, unique_column_name
from searoom.primitives.joins import broadcast_if_small
from searoom.sources.scratch import materialize

# The Bloom filter is a (word, bits) table of at most 48 MiB. Each key sets bits in a single word.
MAX_FILTER_WORDS = 1 << 21
BITS_PER_KEY = 3


def text_hash() -> Column:
    """Hash the raw text to distinguish rows that share a doc id."""
    return xxhash64("text").alias("text_hash")


def hash_sample(
    rows: DataFrame, key: str, n_rows: int, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to `max_rows` of `n_rows` rows, selected and ordered by a hash of the unique `key`.

    Rows are prefiltered because the limit would otherwise take `max_rows` from every task.
    """
    key_hash = xxhash64(lit(seed), key)
    return (
        rows.filter(pmod(key_hash, lit(max(n_rows, 1))) < 2 * max_rows + 64)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def bloom_prefilter(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Return all rows whose `key` (a 64-bit hash) is in `lookup_keys`, plus some false positives.

    The keys are broadcast as a Bloom filter of bounded size, so `rows` is never shuffled. The
    false positive rate reaches 10% at 25 million keys and keeps rising beyond that.
    """
    n_words = min(lookup_keys.count() // 2 + 1, MAX_FILTER_WORDS)
    word = pmod(key, lit(n_words)).alias("word")
    # shiftleft uses only the lowest six bits of the shift amount.
    bit_exprs = (f"shiftleft(1L, hash({key}, {n}))" for n in range(BITS_PER_KEY))
    mask = expr(" | ".join(bit_exprs))
    bloom = broadcast(lookup_keys.groupBy(word).agg(bit_or(mask).alias("bits")))
    return rows.join(
        bloom, (word == bloom.word) & (bloom.bits.bitwiseAND(mask) == mask), "semi"
    )


def select_representatives(
    docs: DataFrame, decisions: DataFrame, group: str
) -> DataFrame:
    """Return one row of `docs` for each group that has a row marked `kept`.

    `decisions` has one row per document: `doc_id`, `text_hash`, `kept` and the column named by
    `group`. Duplicate ids can leave a group with several kept rows, in which case content hashes
    break the tie. The join uses only the keys that have rows to drop, so the texts are not
    shuffled as long as there are few such keys.
    """
    key = struct(document_id(), text_hash())
    temp_col = unique_column_name(docs, "listed")
    counts = decisions.groupBy(group, "kept", "doc_id", "text_hash").count()
    tiebreak_window = Window.partitionBy(group, "doc_id").orderBy("text_hash")
    is_retained = col("kept") & (row_number().over(tiebreak_window) == 1)
    affected_keys = materialize(
        counts.select(
            struct("doc_id", "text_hash").alias("key"),
            is_retained.alias("stays"),
            "count",
        )
        .filter(~col("stays") | (col("count") > 1))
        .drop("count")
    )

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        lookup = broadcast_if_small(
            keys.select(col("key").alias(temp_col)), keys.count()
        )
        return docs.join(lookup, key == col(temp_col), how)

    unique_docs = join_docs(affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter("stays")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = join_docs(duplicate_keys, "left_semi").select(
        key.alias("key"), struct("*").alias("row")
    )
    representative = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unique_docs.union(
        duplicates.groupBy("key").agg(representative).select("row.*")
    )
