"""Approximate cosine nearest neighbour search using a k-means tree with calibrated recall.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Each query probes
its most promising leaves, which are searched exhaustively. The number of probes is calibrated by
computing brute-force ground truth for a sample of queries and adding probes until the target recall
is reached. Clustered vectors need few leaves; unstructured vectors need most of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from searoom.llm.arrays import bounded_slices
from searoom.llm.cosine import MATCH_SCHEMA, Vectors, merge_top_k, nearest_in_block
from searoom.llm.kmeans_tree import KMeansTree
from searoom.llm.selection import hash_sample
from searoom.primitives.copies import spread
from searoom.primitives.joins import broadcast_if_small, sized_lookup_join
from searoom.primitives.ranks import top_k_rows
from searoom.session import get_shuffle_partitions
from searoom.sources.scratch import materialize, materialize_with_count
from searoom.sources.tables import create_local_relation

MIN_SAMPLE_PER_LEAF = 8
MAX_BLOCK_VALUES = 1 << 21
MIN_BLOCK_ROWS = 2048
QUERIES_PER_BATCH = 2048
_ROUTE_TYPE = pa.list_(
    pa.struct({"bundle": pa.int32(), "leaves": pa.list_(pa.int32())})
)
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class TreeSettings:
    """Index construction and search settings.

    The tree is fitted on at most `sample_values` values (rows times dimensions) and targets
    `leaf_rows` vectors per leaf, as far as the sample size allows. At most `calibration_queries`
    queries are run by brute force. Regardless of leaf skew, a task holds at most about `block_rows`
    queries and as many vectors at once, and fewer for high-dimensional vectors.
    """

    branching: int = 32
    leaf_rows: int = 256
    sample_values: int = 1 << 22
    target_recall: float = 0.97
    calibration_queries: int = 256
    block_rows: int = 32_768
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, all valid vectors with their assigned `leaf`, and per-leaf vector counts."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: dict[int, int]
    settings: TreeSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> VectorIndex:
        """Index stored `vec_id`, `embedding` rows; see `filter_valid_vectors` for invalid rows."""
        vectors = filter_valid_vectors(vectors)
        n_rows, max_dimensions = vectors.agg(
            count("*"), F.max(size("embedding"))
        ).first()
        dimensions = max_dimensions or 1
        max_sample_rows = max(1, settings.sample_values // dimensions)
        sample_df = hash_sample(
            vectors, "vec_id", n_rows, max_sample_rows, settings.seed
        )
        sample = Vectors.of(sample_df.toArrow(), dimensions)
        leaf_size = max(
            MIN_SAMPLE_PER_LEAF, settings.leaf_rows * len(sample.ids) / max(n_rows, 1)
        )
        tree = KMeansTree.fit(
            sample.units, leaf_size, settings.branching, settings.seed
        )

        def assign_leaves(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = tree.leaves_of(Vectors.of(batch, dimensions).units)
                yield batch.append_column("leaf", pa.array(leaves))

        rows = materialize(
            vectors.mapInArrow(assign_leaves, f"{vectors.schema.toDDL()}, leaf int")
        )
        return cls(tree, rows, dict(rows.groupBy("leaf").count().collect()), settings)

    @property
    def dimensions(self) -> int:
        """The maximum dimensionality of the indexed vectors."""
        return self.tree.centres.shape[1]

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours, or all other rows if fewer exist.

        The result has `query_id`, a 1-based `rank`, `vec_id`, the exact cosine `score` and the
        calibrated `leaf_visits`. A query never matches its own id, and ties go to the smaller id.
        Queries must not have more dimensions than the index. The result is empty if there are no
        queries or no indexed rows.
        """
        queries = materialize(
            filter_valid_vectors(queries if self.leaf_sizes else queries.limit(0))
        )
        # Among identical vectors, only the k + 1 with the smallest ids can be in any query's top k.
        index = replace(
            self, rows=_limit_per_group(self.rows, k + 1, per="embedding", by="vec_id")
        )
        n_probes = index.calibrate(queries, k)
        probes = index._probes(queries, n_probes, k)
        return _top_k_matches(index._scan_leaves(probes, k), k).withColumn(
            "leaf_visits", lit(n_probes)
        )

    def brute_force(self, queries: Vectors, k: int) -> DataFrame:
        """Find the exact neighbours of a small query set in one blockwise scan of all rows."""
        dimensions = self.dimensions

        def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from nearest_in_block(
                    queries, Vectors.of(batch, dimensions), k
                ).to_batches()

        return _top_k_matches(self.rows.mapInArrow(scan_batches, _MATCH_SCHEMA), k)

    def calibrate(self, queries: DataFrame, k: int) -> int:
        """Return the fewest leaf probes that reach the target recall on a sample of valid queries.

        Leaves are searched exhaustively, so a true neighbour is found whenever its leaf is probed.
        """
        max_queries = self.settings.calibration_queries
        seed = self.settings.seed + 1
        sample_df = hash_sample(queries, "vec_id", queries.count(), max_queries, seed)
        sample = Vectors.of(sample_df.toArrow(), self.dimensions)
        ground_truth = broadcast_if_small(self.brute_force(sample, k), max_queries * k)
        leaves_df = (
            self.rows.join(ground_truth, "vec_id")
            .groupBy("query_id")
            .agg(collect_list("leaf"))
        )
        neighbour_leaves = dict(leaves_df.collect())
        leaf_iters = {
            i: _iter_nonempty_leaves(self.tree, self.leaf_sizes, u)
            for i, u in zip(sample.ids, sample.units)
        }
        n_probes = 0
        hits_needed = self.settings.target_recall * sum(
            map(len, neighbour_leaves.values())
        )
        while hits_needed > 0 and n_probes < len(self.leaf_sizes):
            hits_needed -= sum(
                leaves.count(next(leaf_iters[query_id]))
                for query_id, leaves in neighbour_leaves.items()
            )
            n_probes += 1
        return n_probes

    @cached_property
    def _block_rows(self) -> int:
        """Rows per block. Larger blocks reduce replication but cost task memory and parallelism."""
        balanced_rows = sum(self.leaf_sizes.values()) // (
            2 * get_shuffle_partitions(self.rows.sparkSession)
        )
        max_rows_in_memory = max(1, MAX_BLOCK_VALUES // self.dimensions)
        return min(
            self.settings.block_rows,
            max_rows_in_memory,
            max(balanced_rows, MIN_BLOCK_ROWS),
        )

    @cached_property
    def _bundle_of(self) -> dict[int, int]:
        """Map adjacent leaves to block-sized bundles, so a query is shuffled once per bundle."""
        leaves = sorted(self.leaf_sizes)
        sizes = np.array([self.leaf_sizes[leaf] for leaf in leaves], np.int64)
        bundle_slices = enumerate(bounded_slices(sizes, self._block_rows))
        return {
            leaf: bundle
            for bundle, leaf_slice in bundle_slices
            for leaf in leaves[leaf_slice]
        }

    def _probes(self, queries: DataFrame, n_probes: int, k: int) -> DataFrame:
        """Return one row per query and `bundle`, with the `leaves` to probe in that bundle.

        Each query probes its first `n_probes` leaves, and more if those contain too few rows.
        """
        tree = self.tree
        leaf_sizes = self.leaf_sizes
        leaf_to_bundle = self._bundle_of
        dimensions = self.dimensions

        def select_leaves(query: np.ndarray) -> list[int]:
            leaves, n_candidates = [], 0
            for leaf in _iter_nonempty_leaves(tree, leaf_sizes, query):
                leaves.append(leaf)
                n_candidates += leaf_sizes[leaf]
                if len(leaves) >= n_probes and n_candidates > k:
                    break
            return leaves

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                routes = [
                    [
                        (bundle, [*bundle_leaves])
                        for bundle, bundle_leaves in groupby(
                            sorted(select_leaves(query)), leaf_to_bundle.get
                        )
                    ]
                    for query in Vectors.of(batch, dimensions).units
                ]
                yield batch.append_column("route", pa.array(routes, _ROUTE_TYPE))

        schema = f"{queries.schema.toDDL()}, route array<struct<bundle: int, leaves: array<int>>>"
        routed = materialize(
            spread(queries, "vec_id").mapInArrow(route_queries, schema)
        )
        return routed.select("vec_id", "embedding", inline("route"))

    def _scan_leaves(self, probes: DataFrame, k: int) -> DataFrame:
        """Return each query's top matches in each block of the bundles it probes.

        A bundle's vectors and queries are both hash-partitioned into blocks, and every pair of
        query block and vector block is processed as a separate cogroup.
        """
        dimensions = self.dimensions
        leaf_bundles = list(self._bundle_of.items())
        bundle_lookup = create_local_relation(
            probes.sparkSession, leaf_bundles, "leaf int, bundle int"
        )
        rows = sized_lookup_join(self.rows, bundle_lookup, len(leaf_bundles), ["leaf"])
        n_blocks = ceil(count("*") / self._block_rows)
        block_counts = probes.groupBy("bundle").agg(n_blocks.alias("query_block"))
        block_counts = materialize(
            block_counts.join(
                rows.groupBy("bundle").agg(n_blocks.alias("row_block")), "bundle"
            )
        )

        def group_by_block(
            df: DataFrame, split_col: str, replica_col: str
        ) -> GroupedData:
            block_id = pmod(xxhash64("vec_id"), col(split_col))
            replica_ids = explode(sequence(lit(0), col(replica_col) - 1))
            with_counts = sized_lookup_join(
                df, block_counts, len(leaf_bundles), ["bundle"]
            )
            return (
                with_counts.withColumn(split_col, block_id)
                .withColumn(replica_col, replica_ids)
                .groupBy(*block_counts.columns)
            )

        def scan_block(queries: pa.Table, block: pa.Table) -> pa.Table:
            vectors = Vectors.of(block, dimensions)
            leaves = block["leaf"].to_numpy()
            query_batches = queries.combine_chunks().to_batches(QUERIES_PER_BATCH)
            matches = (
                _search_leaves(batch, vectors, leaves, k) for batch in query_batches
            )
            return pa.concat_tables([MATCH_SCHEMA.empty_table(), *matches])

        query_groups = group_by_block(probes, "query_block", "row_block")
        return query_groups.cogroup(
            group_by_block(rows, "row_block", "query_block")
        ).applyInArrow(scan_block, _MATCH_SCHEMA)


def _search_leaves(
    queries: pa.RecordBatch, block: Vectors, vector_leaves: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top matches among the block's vectors in the leaves it probes."""
    query_vectors = Vectors.of(queries, block.values.shape[1])
    leaves = queries["leaves"]
    query_indices = np.repeat(np.arange(len(leaves)), leaves.value_lengths())
    probed_leaves = leaves.flatten().to_numpy()
    leaf_matches = (
        nearest_in_block(
            query_vectors[query_indices[probed_leaves == leaf]],
            block[vector_leaves == leaf],
            k,
        )
        for leaf in np.unique(probed_leaves)
    )
    return merge_top_k(leaf_matches, k)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the `vec_id` and `embedding` of rows with a finite, nonzero vector.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or that contain a
    null or non-finite component. For duplicate ids, the lexicographically smallest vector is kept.

    Single precision is preserved for storage and shuffles; tasks upcast it before computing.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")

    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    is_valid = forall(embedding, is_finite) & exists(
        embedding, lambda value: value != 0
    )
    valid_rows = vectors.filter(col("vec_id").isNotNull() & is_valid)
    typed_rows = valid_rows.select(
        col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding")
    )
    return _limit_per_group(typed_rows, 1, per="vec_id", by="embedding")


def _limit_per_group(rows: DataFrame, max_rows: int, per: str, by: str) -> DataFrame:
    """Keep the first `max_rows` rows for each `per` value. Only oversized groups are shuffled."""
    hashed = rows.withColumn("hash", xxhash64(per))
    group_sizes = hashed.groupBy("hash").count()
    oversized_keys, n_oversized = materialize_with_count(
        group_sizes.filter(col("count") > max_rows).select("hash")
    )
    if not n_oversized:
        return rows
    within_limit, over_limit = (
        sized_lookup_join(hashed, oversized_keys, n_oversized, ["hash"], how)
        for how in ("anti", "semi")
    )
    top_rows = materialize(top_k_rows(over_limit, [by], max_rows, per=[per]))
    return within_limit.select(rows.columns).union(top_rows.select(rows.columns))


def _iter_nonempty_leaves(
    tree: KMeansTree, leaf_sizes: dict[int, int], query: np.ndarray
) -> Iterator[int]:
    return (leaf for leaf in tree.best_bins(query) if leaf in leaf_sizes)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_k_rows(matches, [desc("score"), "vec_id"], k, per=["query_id"])
    return ranked.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")
