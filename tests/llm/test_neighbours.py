"""Tests for nearest-neighbour search against a full cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from searoom.llm import neighbours, queries
from searoom.llm.kmeans_tree import KMeansTree
from searoom.llm.neighbours import TreeSettings, VectorIndex
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import read_sample_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def validate_and_compute_recall(result_df, vectors: np.ndarray, every: int) -> float:
    """Validate scores, ranks and neighbour counts, and return the mean recall@5."""
    similarities = l2_normalise(vectors) @ l2_normalise(vectors).T
    rows = collect_sorted_rows(result_df)
    recalls = []
    np.fill_diagonal(similarities, -np.inf)
    for query_id in range(0, len(vectors), every):
        _, ranks, neighbour_ids, scores, _ = zip(
            *(row for row in rows if row[0] == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        np.testing.assert_allclose(
            scores, similarities[query_id, neighbour_ids], atol=1e-14
        )
        recalls.append(
            len(set(neighbour_ids) & set(np.argsort(-similarities[query_id])[:5])) / 5
        )
    return float(np.mean(recalls))


def search(spark, vectors, every, **settings):
    vectors_df = make_df(spark, list(enumerate(vectors)), VECTORS_SCHEMA).withColumn(
        "leaf", lit("own")
    )
    index = VectorIndex.build(vectors_df, TreeSettings(**settings))
    return index, index.search(vectors_df.filter(col("vec_id") % every == 0), 5)


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    unit_vectors = l2_normalise(np.random.default_rng(0).normal(size=(600, 6)))
    tree = KMeansTree.fit(unit_vectors, leaf_size=10, branching=4, seed=0)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert len(leaves) >= 60
    for vector, assigned_leaf in zip(unit_vectors[:20], tree.leaves_of(unit_vectors)):
        visit_order = list(tree.best_bins(vector))
        assert visit_order[0] == assigned_leaf and sorted(visit_order) == leaves


def test_recall_on_sample(spark, large_sample_dir):
    rows = sorted(
        read_sample_rows(large_sample_dir, "embeddings", "vec_id", "embedding")
    )
    vectors = np.array([vector for _, vector in rows])
    assert (
        validate_and_compute_recall(
            queries.nearest_neighbours(spark, large_sample_dir), vectors, 50
        )
        >= 0.9
    )


@pytest.mark.parametrize(("spread", "visited"), [(0.1, (0, 0.1)), (100, (0.2, 1))])
def test_leaf_visit_count_adapts_to_cluster_spread(spark, spread, visited):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 24))[rng.integers(0, 60, 4000)]
    vectors += spread * rng.normal(size=vectors.shape)
    settings = {
        "leaf_rows": 64,
        "branching": 8,
        "sample_values": 24_000,
        "block_rows": 30,
    }
    index, result_df = search(
        spark, vectors.tolist(), 10, calibration_queries=100, **settings
    )
    assert sum(index.leaf_sizes.values()) == 4000
    assert validate_and_compute_recall(result_df, vectors, 10) >= 0.9
    assert (
        visited[0] < result_df.first().leaf_visits / len(index.leaf_sizes) < visited[1]
    )


def test_float32_embeddings_are_stored_as_float32_and_scored_as_float64(spark):
    n_rows = neighbours.QUERIES_PER_BATCH + 50
    vectors = (
        np.random.default_rng(3)
        .normal(size=(n_rows, 8))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = make_df(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )
    index = VectorIndex.build(vectors_df)
    assert dict(index.rows.dtypes)["embedding"] == "array<float>"
    assert validate_and_compute_recall(index.search(vectors_df, 5), vectors, 1) >= 0.9


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=37).tolist()] * 700 + rng.normal(size=(300, 37)).tolist()
    _, result_df = search(spark, vectors, 333, block_rows=100)
    actual = collect_sorted_rows(
        result_df.filter("query_id < 700"), "query_id", "rank", "vec_id"
    )
    assert [row[2] for row in actual] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4, 0, 1, 2, 3, 4]


def test_zero_and_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1e300, 0.0]),
        (1, [3e-200, 4e-200]),
        (2, [-1.0]),
        (2, [-1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = make_df(
        spark, rows + list(enumerate(invalid_vectors, 3)), VECTORS_SCHEMA
    )
    actual = collect_sorted_rows(
        VectorIndex.build(vectors_df).search(vectors_df, 5),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    assert [row[0::2] for row in actual] == [
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 2),
        (2, 1),
        (2, 0),
    ]
    assert [row[3] for row in actual] == pytest.approx([0.6, -1, 0.6, -0.6, -0.6, -1])


def test_empty_index_or_queries_return_empty_result(spark):
    single_row_df = make_df(spark, [(0, [1.0, 2.0])], VECTORS_SCHEMA)
    index = VectorIndex.build(single_row_df)
    assert (
        index.search(single_row_df, 5).isEmpty()
        and index.search(single_row_df.limit(0), 5).isEmpty()
    )
    assert VectorIndex.build(single_row_df.limit(0)).search(single_row_df, 5).isEmpty()
