"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If two fingerprints within Hamming distance d are split into d + 2 blocks, at least two blocks match
exactly. Joining on every pair of blocks therefore finds all pairs within that distance (Manku et
al., "Detecting near-duplicates for web crawling", 2007). Oversized buckets are not joined directly:
their remaining bits are split into blocks recursively until every bucket is small enough.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    from_json,
    get,
    inline,
    lit,
    lower,
    lpad,
)
from xxhash import xxh64_intdigest

from searoom.llm.columns import document_id, text_bytes
from searoom.llm.selection import select_representatives, text_hash
from searoom.primitives.components import connected_components
from searoom.primitives.joins import lookup_join, sized_lookup_join
from searoom.sources.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
MAX_BUCKET = 256
PASSAGE_BYTES = 1 << 20


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Returns `doc_id`, `fingerprint` (hex), `component_id`, `component` and `text_hash` for each row.
    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the smallest doc id in the component. `component` is one of its fingerprints, which
    identifies it even when ids are duplicated. Fingerprints are deduplicated before any join.

    Texts are never truncated. Null and empty texts have fingerprint zero, which is matched like any
    other. Duplicate rows are preserved, a component with only null ids has a null id, other columns
    are ignored, and empty input gives empty output.
    """
    fingerprint_col = fingerprint_column(shingle_words).alias("value")
    rows = materialize(docs.select(document_id(), fingerprint_col, text_hash()))
    fingerprints = materialize(
        rows.groupBy("value").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    edges = find_close_pairs(fingerprints.select("value"), max_distance, max_bucket)
    components = connected_components(edges).withColumnRenamed("node", "value")
    duplicates = materialize(
        fingerprints.join(components, "value", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select("value", "first_id", coalesce("component", "value").alias("component"))
    )
    component_ids = duplicates.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = lookup_join(duplicates, component_ids, ["component"]).drop(
        "first_id"
    )
    return lookup_join(rows, component_lookup, ["value"], "left").select(
        "doc_id",
        lower(lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("component", "value").alias("component"),
        "text_hash",
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest doc id in each component, with its columns unchanged."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return select_representatives(
        docs, groups.withColumn("kept", is_representative), group="component"
    )


def fingerprint_column(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint of the `text` column as a signed 64-bit integer."""

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(text_bytes())


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the text's XXH64 shingle hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield all word shingles in batches, each covering about 1 MiB of text.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with single spaces. A text
    with at least one but fewer than `size` words forms a single shingle.
    """
    words, start, n_words = [], 0, 0
    while start < len(text):
        stop = text.find(b" ", start + PASSAGE_BYTES) + 1 or len(text)
        new_words = text[start:stop].lower().split()
        words = words[max(len(words) - size + 1, 0) :] + new_words
        yield map(b" ".join, zip(*(words[shift:] for shift in range(size))))
        start, n_words = stop, n_words + len(new_words)
    if 0 < n_words < size:
        yield iter([b" ".join(words)])


@dataclass(frozen=True)
class _Pattern:
    """Bitmasks selecting pairs that match on all `equal` bits and differ in each `unequal` block."""

    equal: int = 0
    unequal: tuple[int, ...] = ()

    def refinements(self, max_distance: int) -> list[_Pattern]:
        """Partition the close pairs by their first two matching blocks of free bits."""
        free_bits = [1 << bit for bit in range(64) if not self.equal >> bit & 1]
        blocks = [
            sum(free_bits[start :: max_distance + 2])
            for start in range(max_distance + 2)
        ]
        return [
            _Pattern(
                self.equal | blocks[first] | blocks[second],
                (*self.unequal, *blocks[:first], *blocks[first + 1 : second]),
            )
            for first, second in combinations(range(len(blocks)), 2)
        ]


def find_close_pairs(
    values: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return each (`source`, `target`) pair of distinct values within `max_distance` exactly once.

    Buckets with more than `max_bucket` values are split before joining. The limit affects only the
    query plan, not the result.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must be between 0 and 31, not {max_distance}")
    # Only buckets above this size are guaranteed to have a free bit for each block.
    max_bucket = max(max_bucket, 2 << max_distance)
    pair_dfs, bucket_cols = [], ["pattern", "key"]
    rows = values.withColumn("parent", lit(0))
    parents = {0: _Pattern()}
    while parents:
        bucketed, patterns = _assign_buckets(rows, parents, max_distance)
        sizes = bucketed.groupBy(*bucket_cols).count()
        oversized, n_oversized, ids_to_refine = materialize_with_count(
            sizes.filter(col("count") > max_bucket).select(*bucket_cols),
            collect_set("pattern"),
        )
        parents = {
            pattern_id: patterns[pattern_id] for pattern_id in sorted(ids_to_refine)
        }
        if parents:
            rows_to_split = sized_lookup_join(
                bucketed, oversized, n_oversized, bucket_cols, "left_semi"
            )
            rows = materialize(
                rows_to_split.select("value", col("pattern").alias("parent"))
            )
            bucketed = sized_lookup_join(
                bucketed, oversized, n_oversized, bucket_cols, "left_anti"
            )
        pair_dfs.append(_verified_pairs(bucketed, patterns, max_distance))
    return reduce(DataFrame.union, pair_dfs)


def _assign_buckets(
    rows: DataFrame, parents: Mapping[int, _Pattern], max_distance: int
) -> tuple[DataFrame, list[_Pattern]]:
    """Explode each `value` into one row per refinement of its `parent` pattern.

    Returns the rows with their `pattern` id and bucket `key`, and the patterns indexed by id.
    """
    refinements = {
        parent_id: parent.refinements(max_distance)
        for parent_id, parent in parents.items()
    }
    patterns, children = [], {}
    for parent_id, child_patterns in refinements.items():
        numbered = enumerate(child_patterns, start=len(patterns))
        children[parent_id] = [
            {"pattern": n, "equal": _to_signed_int64(child.equal)}
            for n, child in numbered
        ]
        patterns += child_patterns
    by_parent = _nested_literal(
        children, "map<string, array<struct<pattern: int, equal: long>>>"
    )
    exploded = rows.select("value", inline(by_parent[col("parent").cast("string")]))
    return exploded.withColumn("key", expr("value & equal")).drop("equal"), patterns


def _verified_pairs(
    bucketed: DataFrame, patterns: Sequence[_Pattern], max_distance: int
) -> DataFrame:
    """Self-join each bucket and keep the pairs within `max_distance` that match its pattern."""
    left, right = (
        bucketed.withColumnRenamed("value", name) for name in ("source", "target")
    )
    diff_bits = col("source").bitwiseXOR(col("target"))
    conditions = [col("source") < col("target"), bit_count(diff_bits) <= max_distance]
    blocks = [[*map(_to_signed_int64, pattern.unequal)] for pattern in patterns]
    unequal_masks = _nested_literal(blocks, "array<array<long>>")[col("pattern")]
    for index in range(max(map(len, blocks))):
        conditions.append(
            ~diff_bits.bitwiseAND(get(unequal_masks, index)).eqNullSafe(0)
        )
    candidates = left.join(right.hint("merge"), ["pattern", "key"])
    return candidates.filter(reduce(and_, conditions)).select("source", "target")


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def _nested_literal(value: dict | list, kind: str) -> Column:
    """Build a nested literal of DDL type `kind`, passed to Spark as a single JSON string."""
    return from_json(lit(json.dumps(value)), kind)
