"""Tests that the external Fisher-Yates shuffle is complete, balanced, reproducible and uniform."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from searoom.llm import queries, sharding
from searoom.llm.sharding import (
    fisher_yates_position,
    assign_buckets,
    shuffle_into_shards,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    read_sample_rows,
)


def assert_shards_balanced_and_contiguous(sharded_df, n_shards):
    slots = collect_sorted_rows(sharded_df, "shard", "slot")
    counts = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    assert np.ptp([counts[shard] for shard in range(n_shards)]) <= 1


def run_shuffles(spark, size, n_keys):
    """Return each item's final position and each step's swap index, for every key."""
    key = floor(col("id") / size)
    index = col("id") % size
    position = fisher_yates_position(index, lit(size), key)
    df = spark.range(size * n_keys).select(
        position, pmod(xxhash64(key, index), index + 1)
    )
    return np.array(df.collect()).reshape(n_keys, size, 2)


def test_positions_match_in_place_fisher_yates(spark):
    for result in run_shuffles(spark, size=40, n_keys=20):
        items = list(range(40))
        for step, swap_index in enumerate(result[:, 1]):
            items[step], items[swap_index] = items[swap_index], items[step]
        assert [items.index(item) for item in range(40)] == result[:, 0].tolist()


def test_permutations_are_approximately_uniform(spark):
    counts = Counter(map(tuple, run_shuffles(spark, size=4, n_keys=12_000)[:, :, 0]))
    assert len(counts) == 24 and all(420 < count < 580 for count in counts.values())


def test_order_is_shuffled_and_deterministic_per_seed(spark, tmp_path):
    docs_df = spark.range(5000).select(
        col("id").alias("doc_id"), lit("same").alias("text")
    )
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            shuffle_into_shards(df, f"{tmp_path}/{run}", 7, seed),
            "shard",
            "slot",
            "doc_id",
        )
        for run, (df, seed) in enumerate(
            [(docs_df, 1), (docs_df.repartition(3), 1), (docs_df, 2)]
        )
    )
    assert baseline == repartitioned != reseeded
    order = np.array([doc_id for _, _, doc_id in baseline])
    assert abs(np.corrcoef(order, np.arange(5000))[0, 1]) < 0.05
    assert 0.47 < (np.diff(order) > 0).mean() < 0.53
    for path in tmp_path.glob("0/shard=*/*.parquet"):
        assert set(np.diff(pq.ParquetFile(path).read()["slot"])) <= {1}


@pytest.mark.parametrize("n_shards", [1, 16, 5000])
def test_preserves_all_rows_with_edge_cases_and_skewed_key(
    spark, tmp_path, monkeypatch, n_shards
):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 10_000)
    skewed_rows = [(99, "again")] * (1200 if n_shards < 100 else 3)
    docs_df = make_documents_df(spark, make_edge_case_documents() + skewed_rows)
    sharded_df = shuffle_into_shards(docs_df, str(tmp_path / "out"), n_shards)
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df.drop("shard", "slot")
    )
    assert_shards_balanced_and_contiguous(sharded_df, n_shards)


def test_null_ids_and_duplicates_are_bucketed_evenly_and_deterministically(spark):
    docs_df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS doc_id",
        "if(id % 3 = 1, 'again', string(id)) AS text",
        "map('a', 1) AS crowd",
    )
    baseline, repartitioned = (
        collect_sorted_rows(
            assign_buckets(df, 30, 0, ["doc_id"]).select("bucket", "record.text")
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    assert baseline == repartitioned and len(baseline) == 9000
    assert max(Counter(bucket for bucket, _ in baseline).values()) < 380


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert shuffle_into_shards(
        make_documents_df(spark, []), str(tmp_path / "out"), 16
    ).isEmpty()


def test_shuffled_shards_lists_all_sample_documents(spark, sample_dir):
    manifest_df = queries.shuffled_shards(spark, sample_dir)
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    assert collect_sorted_rows(manifest_df, "doc_id", "size") == [
        (doc_id, len(text.encode()) + 1) for doc_id, text in rows
    ]
    assert_shards_balanced_and_contiguous(manifest_df, 16)
