"""Tests for exact and near-duplicate deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import duckdb
import pytest
import xxhash
from pyspark.sql.functions import asc, col, desc, length, lit, xxhash64

from searoom.llm import exact_dedup, queries, selection, simhash
from searoom.llm.exact_dedup import (
    DigestIndex,
    deduplicate,
    drop_exact_copies,
    write_history_index,
)
from searoom.primitives import joins
from searoom.sources.scratch import materialize
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
    generate_text,
    read_sample_rows,
)

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(rows) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    labels = [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in components
    ]
    return sort_rows(
        [
            (row[0], f"{value:016x}", label)
            for row, value, label in zip(rows, fingerprints, labels)
        ]
    )


def test_exact_duplicates_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


def test_exact_dedup_handles_edge_cases_and_skew(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_GROUP", 7)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    rows = [*make_edge_case_documents(), (None, "one"), (20, "École straße")]
    rows += [(doc_id, "FLOOD") for doc_id in range(100, 300)]
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            doc_id
        )
    expected = []
    for digest, doc_ids in ids_by_digest.items():
        keep_id = max(set(doc_ids) - {None}, default=None)
        expected += [
            (doc_id, keep_id, len(doc_ids), doc_id == keep_id, digest)
            for doc_id in doc_ids
        ]
    assert collect_sorted_rows(
        deduplicate(make_documents_df(spark, rows)),
        *DEDUP_RESULT_COLUMNS,
        "text_sha256",
    ) == sort_rows(expected)


def test_deduplicates_against_history_and_within_batch(spark, tmp_path):
    write_history_index(
        make_documents_df(spark, [(1, "a"), (2, "A"), (3, "b")]), f"{tmp_path}/first"
    )
    history = DigestIndex.open(spark, f"{tmp_path}/first")
    batch_df = make_documents_df(spark, [(10, "a"), (11, "c"), (12, "C"), (13, "d")])
    assert collect_sorted_rows(
        deduplicate(batch_df, history), *DEDUP_RESULT_COLUMNS
    ) == [
        (10, 2, 3, False),
        (11, 12, 2, False),
        (12, 12, 2, True),
        (13, 13, 1, True),
    ]
    assert collect_sorted_rows(drop_exact_copies(batch_df, history), "doc_id") == [
        (12,),
        (13,),
    ]
    updated_index = write_history_index(batch_df, f"{tmp_path}/second", history)
    assert collect_sorted_rows(updated_index.entries(), "winner", "copies") == [
        (2, 3),
        (3, 1),
        (12, 2),
        (13, 1),
    ]


def test_incremental_dedup_reads_history_from_same_table(spark):
    docs_df = make_documents_df(
        spark, [(1, "a"), (2, "b"), (10, "A"), (11, "c"), (12, "C"), (None, "b")]
    )
    assert collect_sorted_rows(
        exact_dedup.deduplicate_incremental(docs_df, col("doc_id") < 10),
        *DEDUP_RESULT_COLUMNS,
    ) == [
        (None, 2, 2, False),
        (1, 1, 2, True),
        (2, 2, 2, True),
        (10, 1, 2, False),
        (11, 12, 2, False),
        (12, 12, 2, True),
    ]
    assert exact_dedup.deduplicate_incremental(
        docs_df.limit(0), lit(None) > 0
    ).isEmpty()


def test_index_lookup_compares_full_digest(spark, tmp_path):
    digests = [bytes(31) + bytes([last_byte]) for last_byte in range(200)]
    entries = [(digest, doc_id, 1) for doc_id, digest in enumerate(digests[:100])]
    index = DigestIndex.write(
        make_df(spark, entries, "digest binary, winner long, copies long"),
        str(tmp_path / "index"),
    )
    result_df = index.look_up(
        make_df(spark, [(digest,) for digest in digests], "digest binary")
    )
    assert [row[1] for row in collect_sorted_rows(result_df)] == [
        *range(100),
        *[None] * 100,
    ]


def test_hash_collisions_are_resolved_by_comparing_text(spark, monkeypatch):
    rows = [
        (1, "ab"),
        (2, "AB"),
        (3, "cd"),
        (4, "ef"),
        (None, "ef"),
        (5, "xyz"),
        (6, "XYZ"),
    ]
    docs_df = make_documents_df(spark, [*rows, (7, None), (8, "")])
    expected = collect_sorted_rows(deduplicate(docs_df), *DEDUP_RESULT_COLUMNS)
    original_digest = exact_dedup._digest
    # Hash only the text length to force collisions.
    monkeypatch.setattr(
        exact_dedup,
        "_digest",
        lambda text: original_digest(length(text).cast("string")),
    )
    assert (
        collect_sorted_rows(
            deduplicate(docs_df, check_texts=False), *DEDUP_RESULT_COLUMNS
        )
        != expected
    )
    assert collect_sorted_rows(deduplicate(docs_df), *DEDUP_RESULT_COLUMNS) == expected
    incremental_df = exact_dedup.deduplicate_incremental(docs_df, col("doc_id") == 1)
    assert collect_sorted_rows(incremental_df.filter("kept"), "doc_id") == [
        (1,),
        (3,),
        (4,),
        (6,),
        (8,),
    ]


@pytest.mark.parametrize(("words", "most"), [(1 << 21, 1100), (4, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(selection, "MAX_FILTER_WORDS", words)
    input_df, keys_df = (
        spark.range(n).withColumn("key", xxhash64("id")) for n in (10_000, 1000)
    )
    candidates = collect_sorted_rows(
        selection.bloom_prefilter(input_df, keys_df, "key"), "id"
    )
    assert (
        candidates[:1000] == collect_sorted_rows(keys_df, "id")
        and len(candidates) <= most
    )


def test_near_duplicates_match_brute_force_on_sample(spark, sample_dir):
    expected = reference_connected_components(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_dir)) == expected


def test_near_dedup_handles_edge_cases_and_incremental_edits(spark, small_batches):
    base_text = generate_text(1, 400)
    rows = make_edge_case_documents(5000) + [
        (100 + i, f"{base_text} {generate_text(2, i)}") for i in range(60)
    ]
    groups_df = simhash.near_duplicate_groups(
        make_documents_df(spark, rows), max_bucket=4
    )
    expected = reference_connected_components(rows)
    _, fingerprints, component_ids = zip(
        *(row for row in expected if (row[0] or 0) >= 100)
    )
    assert (
        len(set(component_ids)) < len(set(fingerprints)) / 2
    ), "different fingerprints must link"
    assert (
        collect_sorted_rows(groups_df, "doc_id", "fingerprint", "component_id")
        == expected
    )


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprint_is_independent_of_text_chunking(monkeypatch, size):
    monkeypatch.setattr(simhash, "PASSAGE_BYTES", 3)
    for text in ("a b", "a         b", "a b c d e", generate_text(1, 200)):
        assert simhash.fingerprint(text.encode(), size) % 2**64 == reference_simhash(
            text, size
        )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(2, 1000), (2, 16), (3, 64), (1, 1), (0, 4)]
)
def test_finds_each_close_pair_once_despite_bucket_skew(spark, distance, max_bucket):
    rng = random.Random(distance)
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(300)
    )
    unsigned = {*range(128), *(0xF0F0F0F0F0F0F0F0 ^ mask for mask in noise_masks)}
    signed = sorted(value - (value >> 63 << 64) for value in unsigned)
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = make_df(spark, [(value,) for value in signed], "value long")
    assert (
        collect_sorted_rows(
            simhash.find_close_pairs(fingerprints_df, distance, max_bucket)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("drop", "gone"),
    [(drop_exact_copies, [1, 4, 12]), (simhash.drop_near_copies, [2, 3, 5, 12])],
)
def test_keeps_one_row_per_group_with_all_columns(spark, drop, gone):
    rows = make_edge_case_documents(100)
    docs_df = materialize(make_documents_df(spark, rows))
    for doc_id in gone:
        rows.remove(next(row for row in rows if row[0] == doc_id))
    deduplicated_df = drop(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        make_documents_df(spark, rows)
    )
    assert drop(docs_df.limit(0)).isEmpty()


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(1, "same", "a"), (1, "same", "b"), (1, "SAME", "c"), (1, "other", "d")]
    docs_df = make_df(spark, rows, "doc_id long, text string, source string")
    results = [
        collect_sorted_rows(drop_exact_copies(docs_df.orderBy(sort_order("source"))))
        for sort_order in (asc, desc)
    ]
    assert results[0] == results[1]
    assert sorted(text.lower() for _, text, _ in results[0]) == ["other", "same"]


def test_close_pairs_use_single_equi_join_on_blocking_keys(spark, capsys):
    simhash.find_close_pairs(spark.range(50).toDF("value"), 2).explain()
    plan = capsys.readouterr().out
    assert re.search(r"SortMergeJoin \[pattern#\w+, key#\w+\]", plan)
    assert len(re.findall("Join|Cartesian", plan)) == 1
