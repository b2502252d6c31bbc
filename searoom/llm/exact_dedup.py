"""Exact deduplication using a minimal perfect hash over the distinct digests seen so far.

Texts are duplicates if they are identical after ASCII lowercasing, and are keyed by their SHA-256
digests. The digest index can be persisted, so later batches can be deduplicated against this
history without the original texts. Each lookup is verified twice: the slot must hold the full
digest, and input texts that map to the same slot must match byte for byte.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from searoom.functions.columns import is_true
from searoom.llm.arrays import to_binary_array, flatten_bytes
from searoom.llm.columns import document_id
from searoom.llm.perfect_hash import NO_SLOT, PerfectHash
from searoom.llm.selection import select_representatives, bloom_prefilter, text_hash
from searoom.primitives.joins import lookup_join, sized_lookup_join
from searoom.session import get_shuffle_partitions
from searoom.sources.files import Files
from searoom.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
)

DIGEST_BYTES = 32
ROWS_PER_GROUP = 250_000
_ENTRY_SCHEMA = "digest binary, winner long, copies long"
_SHARD_SCHEMA = (
    "shard long, hash_words binary, level_words array<long>, "
    "digests binary, winners array<long>, copies array<long>"
)
_SLOT_SCHEMA = "keep_id long, group_size long"


@dataclass(frozen=True)
class DigestIndex:
    """A persisted digest index, hash-partitioned into shards that each fit in one task.

    Each shard is a single row containing its perfect hash function and slots. A slot stores the
    full digest, the id of the retained document, and the number of occurrences seen.
    """

    shards: DataFrame
    n_shards: int

    @classmethod
    def write(cls, entries: DataFrame, path: str) -> DigestIndex:
        """Write an index of distinct digests (`digest`, `winner`, `copies`) to a new directory."""
        spark = entries.sparkSession
        entries = materialize(entries)
        n_shards = max(
            get_shuffle_partitions(spark), math.ceil(entries.count() / ROWS_PER_GROUP)
        )
        shards = (
            _with_shard(entries, n_shards)
            .groupBy("shard")
            .applyInArrow(_build_shard, _SHARD_SCHEMA)
        )
        shards.write.option("parquet.page.size.row.check.min", 1).parquet(
            f"{path}/shards"
        )
        Files(spark).publish_json(f"{path}/index.json", {"shards": n_shards})
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load the index stored at `path`."""
        n_shards = Files(spark).read_json(f"{path}/index.json")["shards"]
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"), n_shards)

    def entries(self) -> DataFrame:
        """Return one row per slot, with columns `digest`, `winner` and `copies`."""
        return self.shards.mapInArrow(
            lambda batches: map(_unpack_shard_entries, batches), _ENTRY_SCHEMA
        )

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add the `keep_id` and `group_size` stored for each `digest`, or nulls if not indexed.

        `rows` must be distinct and is scanned three times. Rows are cogrouped with their shard in
        groups of bounded size. To handle skew from heavily duplicated digests, rows are salted and
        each shard is replicated once per salt value (`lane`).
        """
        rows_per_group = min(ROWS_PER_GROUP, 2 * rows.count() // self.n_shards + 1)
        sharded = _with_shard(rows, self.n_shards)
        salt_counts = sharded.groupBy("shard").agg(
            ceil(count("*") / rows_per_group).alias("lanes")
        )
        salted_rows = lookup_join(sharded, salt_counts, ["shard"]).select(
            *rows.columns, "shard", pmod(xxhash64(*rows.columns), "lanes").alias("lane")
        )
        all_salts = explode(sequence(lit(0), col("lanes") - 1))
        replicated_shards = lookup_join(self.shards, salt_counts, ["shard"]).withColumn(
            "lane", all_salts
        )
        groups = salted_rows.groupBy("shard", "lane").cogroup(
            replicated_shards.groupBy("shard", "lane")
        )
        schema = StructType([*rows.schema, *StructType.fromDDL(_SLOT_SCHEMA)])
        return groups.applyInArrow(_probe_shard, schema)


def deduplicate(
    docs: DataFrame, history: DigestIndex | None = None, check_texts: bool = True
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash` per row.

    A text found in `history` is a duplicate of the document retained there, and its group size
    includes the historical occurrences. New texts are deduplicated against each other, keeping the
    largest doc id.

    `check_texts` compares rows with the same digest byte for byte and puts differing texts in
    separate groups. This rescans the texts and shuffles the duplicated ones, or most texts if there
    are hundreds of millions of duplicates. If disabled, SHA-256 is assumed to be collision-free and
    no text is shuffled.

    Null text is treated as empty, and texts are hashed without truncation. A null doc id ranks
    below any other. All rows with the retained id are marked as kept; `drop_exact_copies` returns
    only one of them. Other columns are ignored, and empty input produces an empty result.
    """
    rows = _compute_digests(docs)
    index = DigestIndex.write(
        _aggregate_by_digest(rows, history), new_scratch_path(docs.sparkSession)
    )
    return _build_dedup_results(docs, index.look_up(rows), lit(False), check_texts)


def deduplicate_incremental(
    docs: DataFrame, is_history: Column, check_texts: bool = True
) -> DataFrame:
    """Deduplicate as in `deduplicate`, using the rows where `is_history` is true as history.

    Historical rows are indexed and new rows are looked up. Matches are duplicates of the retained
    historical document regardless of their ids, and unmatched rows are deduplicated against each
    other. Both historical and new rows appear in the result and count toward the group size.
    """
    spark = docs.sparkSession
    rows = _compute_digests(docs, is_true(is_history).alias("historical"))
    history = _write_digest_index(
        rows.filter("historical"), new_scratch_path(spark), None
    )
    index = _write_digest_index(
        rows.filter("NOT historical"), new_scratch_path(spark), history
    )
    return _build_dedup_results(
        docs, index.look_up(rows), is_true(is_history), check_texts
    )


def drop_exact_copies(
    docs: DataFrame, history: DigestIndex | None = None, check_texts: bool = True
) -> DataFrame:
    """Drop exact duplicates, returning the retained row for each text with its original columns."""
    return select_representatives(
        docs, deduplicate(docs, history, check_texts), group="text_sha256"
    )


def write_history_index(
    docs: DataFrame, path: str, history: DigestIndex | None = None
) -> DigestIndex:
    """Write an index of all texts in `history` and `docs` to a new directory."""
    return _write_digest_index(_compute_digests(docs), path, history)


def _write_digest_index(
    rows: DataFrame, path: str, history: DigestIndex | None
) -> DigestIndex:
    entries = _aggregate_by_digest(rows, history)
    if history:
        entries = materialize(entries)
        entries = entries.unionByName(
            history.entries().join(entries, "digest", "left_anti")
        )
    return DigestIndex.write(entries, path)


def _build_dedup_results(
    docs: DataFrame, matches: DataFrame, is_history: Column, check_texts: bool
) -> DataFrame:
    matches = matches.select("doc_id", "digest", "text_hash", "keep_id", "group_size")
    if check_texts:
        texts = docs.select(
            document_id(), "text", text_hash(), is_history.alias("historical")
        )
        matches = _resolve_hash_collisions(materialize(matches), texts)
    return matches.select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def _resolve_hash_collisions(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Regroup rows by lowercased text wherever different texts share a digest.

    Texts are deduplicated map-side, so a heavily duplicated text does not become a hot key.
    """
    duplicate_hashes = matches.filter(col("group_size") > 1).select("text_hash")
    candidates = bloom_prefilter(texts, duplicate_hashes, "text_hash").withColumn(
        "text", _lowercase_text()
    )
    digest = _digest(col("text"))
    text_counts = candidates.select("text").distinct().groupBy(digest).count()
    collisions, n_collisions = materialize_with_count(
        text_counts.filter(col("count") > 1).select("digest")
    )
    if not n_collisions:
        return matches
    colliding_rows = sized_lookup_join(
        candidates.select("*", digest), collisions, n_collisions, ["digest"], "semi"
    )
    keep_id = F.max(struct("historical", "doc_id")).doc_id
    groups = colliding_rows.groupBy("text").agg(
        keep_id.alias("keep_id"), count("*").alias("group_size")
    )
    regrouped = lookup_join(colliding_rows, groups, ["text"]).select(matches.columns)
    return sized_lookup_join(
        matches, collisions, n_collisions, ["digest"], "anti"
    ).unionByName(regrouped)


def _lowercase_text() -> Column:
    text = coalesce("text", lit(""))
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(folded: Column) -> Column:
    return unhex(sha2(folded, 256)).alias("digest")


def _compute_digests(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Materialize each document's id and hashes. The `serial` column makes every row unique."""
    digest = _digest(_lowercase_text())
    row_id = monotonically_increasing_id().alias("serial")
    return materialize(
        docs.select(document_id(), digest, text_hash(), row_id, *extra_cols)
    )


def _aggregate_by_digest(rows: DataFrame, history: DigestIndex | None) -> DataFrame:
    """Return one entry per distinct digest. Counts are partially aggregated before the shuffle."""
    groups = rows.groupBy("digest").agg(
        F.max("doc_id").alias("winner"), count("*").alias("copies")
    )
    if history is None:
        return groups
    in_history = col("group_size").isNotNull()
    return history.look_up(materialize(groups)).select(
        "digest",
        when(in_history, col("keep_id")).otherwise(col("winner")).alias("winner"),
        (col("copies") + coalesce("group_size", lit(0))).alias("copies"),
    )


def _with_shard(rows: DataFrame, n_shards: int) -> DataFrame:
    return rows.withColumn("shard", pmod(xxhash64("digest"), lit(n_shards)))


def _digest_words(digests: pa.ChunkedArray) -> np.ndarray:
    """Convert binary digests to rows of four 64-bit words."""
    return (
        flatten_bytes(digests.combine_chunks())[0]
        .view("<u8")
        .reshape(-1, DIGEST_BYTES // 8)
    )


def _build_shard(entries: pa.Table) -> pa.Table:
    digests = _digest_words(entries["digest"])
    perfect_hash = PerfectHash.build(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    keep_ids, group_sizes = (
        pa.ListArray.from_arrays(
            [0, len(slot_order)], entries[name].combine_chunks().take(slot_order)
        )
        for name in ("winner", "copies")
    )
    shard = {
        "shard": entries["shard"][:1],
        "hash_words": [perfect_hash.words.tobytes()],
        "level_words": [perfect_hash.level_words],
        "digests": [digests[slot_order].tobytes()],
        "winners": keep_ids,
        "copies": group_sizes,
    }
    return pa.table(shard)


def _probe_shard(rows: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up each digest's slot, accepting it only if all 32 bytes of the stored digest match."""
    keep_ids = group_sizes = pa.nulls(len(rows), pa.int64())
    if len(rows) and len(shard):
        words = np.frombuffer(shard["hash_words"][0].as_py(), "<u8")
        digests = _digest_words(rows["digest"])
        slots = PerfectHash(words, shard["level_words"][0].as_py()).slots(digests)
        is_match = (_digest_words(shard["digests"])[slots] == digests).all(axis=1)
        verified_slots = pa.array(slots, mask=(slots == NO_SLOT) | ~is_match)
        keep_ids, group_sizes = (
            shard[name][0].values.take(verified_slots) for name in ("winners", "copies")
        )
    input_rows = rows.drop_columns(["shard", "lane"])
    return input_rows.append_column("keep_id", keep_ids).append_column(
        "group_size", group_sizes
    )


def _unpack_shard_entries(shards: pa.RecordBatch) -> pa.RecordBatch:
    data, _ = flatten_bytes(shards["digests"])
    digests = to_binary_array(data, np.arange(0, len(data) + 1, DIGEST_BYTES)).cast(
        pa.binary()
    )
    columns = [digests, shards["winners"].flatten(), shards["copies"].flatten()]
    return pa.record_batch(columns, ["digest", "winner", "copies"])
