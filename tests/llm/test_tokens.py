"""Tests for token stores and sequence packing against per-document `tokenizers` output."""

from __future__ import annotations

import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from searoom.llm import queries
from searoom.llm.packing import decompose_lengths, pack_by_powers_of_two
from searoom.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER, tokenizer_file
from searoom.llm.token_store import pack_planes, unpack_planes, write_token_store
from searoom.llm.tokenizing import ID_TYPE, CachedWordEncoder
from searoom.session import temporary_options
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
    read_sample_rows,
)

FRAGMENTS = [*"ab Z\n\t\r.,'!<|1é×Σ́  \x85\x1c\x00北", "'s", "'ll", "<|endoftext|>"]
FRAGMENTS += [*"，。、はカ한नि€７゙ᆨ　   ﻿"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text()


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def crowded_encoder(name: str) -> CachedWordEncoder:
    """Return an encoder with a cache small enough to force frequent evictions."""
    return CachedWordEncoder(library(name), cache_bits=5)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(buffer: bytes) -> list[int]:
    return np.frombuffer(buffer, ID_TYPE).tolist()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(texts=st.lists(TEXTS, max_size=4))
def test_splitting_and_caching_preserve_token_ids(name, texts):
    encoder = crowded_encoder(name)
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(name, text) for text in texts]
    assert encoder.cuts_texts
    assert (ids.tolist(), counts.tolist()) == (sum(expected, []), [*map(len, expected)])


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
@pytest.mark.parametrize(
    "phrase", ["北京大学，", "これはペン。", "안녕하세요 ", "नमस्ते ", "aGVsbG8x"]
)
def test_long_non_latin_and_base64_texts_are_tokenized_in_small_chunks(
    monkeypatch, name, phrase
):
    encoder = crowded_encoder(name)
    text = phrase * 2000
    calls = []
    tokenize = encoder._ask_library
    monkeypatch.setattr(
        encoder, "_ask_library", lambda words: calls.append(words) or tokenize(words)
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
        name, text
    )
    assert sum(len(word.as_py()) for words in calls for word in words) < 100


def test_special_tokens_are_not_split():
    tokenizer = Tokenizer.from_file(tokenizer_file(STORE_TOKENIZER))
    tokenizer.add_special_tokens(["[unused7]"])
    ids, _ = CachedWordEncoder(tokenizer, cache_bits=5).encode(
        pa.array(["a [unused7] b"])
    )
    assert ids.tolist() == tokenizer.encode("a [unused7] b").ids


def test_encodes_whole_text_when_splitting_would_change_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file(STORE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = CachedWordEncoder(tokenizer).encode(pa.array(["one, two.\nthree"]))
    assert ids.tolist() == tokenizer.encode("one, two.\nthree").ids


@pytest.mark.parametrize(
    ("largest", "n_planes"), [(0, 1), (255, 1), (256, 2), (2**32 - 1, 4)]
)
def test_byte_planes_round_trip_and_omit_unused_planes(largest, n_planes):
    ids = np.array([largest, 0, largest // 3], ID_TYPE)
    assert len(pack_planes(ids)) == n_planes
    assert unpack_planes(pack_planes(ids)).tolist() == ids.tolist()


def test_token_store_reads_edge_cases_by_document_and_range(
    spark, tmp_path, small_batches
):
    rows = sort_rows(
        [(doc_id, text or "") for doc_id, text in make_edge_case_documents(3000)]
    )
    ids_per_doc = [[*reference_token_ids(STORE_TOKENIZER, text), 0] for _, text in rows]
    starts = list(accumulate(map(len, ids_per_doc), initial=0))
    flat_ids = sum(ids_per_doc, [])
    expected = [
        (start, row[0], len(ids)) for start, row, ids in zip(starts, rows, ids_per_doc)
    ]

    docs_df = make_documents_df(spark, make_edge_case_documents(3000))
    tokenizer_path = tokenizer_file(STORE_TOKENIZER)
    store = write_token_store(
        docs_df, tokenizer_path, str(tmp_path / "store"), end_id=0, chunk_ids=100
    )
    actual = collect_sorted_rows(
        store.read_documents(), "start", "doc_id", "n_tokens", "ids"
    )
    assert [row[:3] for row in actual] == expected
    assert [unpack_token_ids(row[3]) for row in actual] == ids_per_doc
    assert (
        collect_sorted_rows(store.document_index(), "start", "doc_id", "n_tokens")
        == expected
    )
    assert store.read_range(95, 420).tolist() == flat_ids[95:420]

    chunks = collect_sorted_rows(store.chunk_index(), "start", "n_ids", "segment")
    assert [start for start, _, _ in chunks] == [
        0,
        *accumulate(n for _, n, _ in chunks),
    ][:-1]
    assert all(
        chunk[1] == 100
        for chunk, next_chunk in zip(chunks, chunks[1:])
        if chunk[2] == next_chunk[2]
    )


def test_stored_token_ids_match_reference_on_sample(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = [*reference_token_ids(STORE_TOKENIZER, text), 0]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.stored_token_ids(spark, sample_dir)) == expected


def test_lengths_decompose_into_powers_of_two_up_to_max_length():
    doc_indices, lengths = decompose_lengths(np.array([1, 8, 29]), 8)
    assert doc_indices.tolist() == [0, 1, 2, 2, 2, 2, 2]
    assert lengths.tolist() == [1, 8, 8, 8, 8, 4, 1]


def test_edge_cases_are_packed_and_partitioned_by_length(
    spark, tmp_path, small_batches
):
    expected = []
    for doc_id, text in make_edge_case_documents():
        ids = [*reference_token_ids(PACKING_TOKENIZER, text), 2]
        start = 0
        while start < len(ids):
            length = min(64, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (doc_id, start, length, len(ids), ids[start : start + length])
            )
            start += length

    docs_df = make_documents_df(spark, make_edge_case_documents())
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    actual = pack_by_powers_of_two(
        docs_df, tokenizer_path, f"{tmp_path}/out", 2, max_length=64
    ).collect()
    assert sort_rows(
        [(*row[:4], unpack_token_ids(row.ids)) for row in actual]
    ) == sort_rows(expected)
    assert len({row.sequence_id for row in actual}) == len(actual)
    assert len(list(tmp_path.glob("out/length=*"))) == 7


def test_packed_sample_contains_each_token_once_without_padding(spark, sample_dir):
    sequences_by_doc = defaultdict(list)
    for row in queries.packed_sequences(spark, sample_dir).orderBy("start").collect():
        sequences_by_doc[row.doc_id].append(row)
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = [*reference_token_ids(PACKING_TOKENIZER, text), 2]
        start = 0
        for sequence in sequences_by_doc[doc_id]:
            assert sequence.length.bit_count() == 1 and sequence.length <= 4096
            assert (sequence.start, sequence.offset, sequence.doc_tokens) == (
                start,
                0,
                len(ids),
            )
            assert sequence.ids_crc32 == checksum(ids[start : start + sequence.length])
            start += sequence.length
        assert start == len(ids)


def test_empty_input_produces_empty_store_and_no_sequences(spark, tmp_path):
    docs_df = make_documents_df(spark, [])
    tokenizer_path = tokenizer_file(STORE_TOKENIZER)
    store = write_token_store(docs_df, tokenizer_path, f"{tmp_path}/store", end_id=0)
    assert store.read_documents().isEmpty() and not store.read_range(0, 9).size
    assert pack_by_powers_of_two(
        docs_df, tokenizer_path, f"{tmp_path}/packed", end_id=2
    ).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_by_powers_of_two(
            docs_df, tokenizer_path, f"{tmp_path}/other", end_id=2, max_length=100
        )


def test_skewed_doc_id_is_split_across_segments_preserving_order(
    spark, tmp_path, monkeypatch
):
    docs_df = make_documents_df(
        spark, [(7, "again")] * 300 + [(7, "a tie"), (1, "first"), (9, "the last")]
    )
    tokenizer_path = tokenizer_file(STORE_TOKENIZER)
    baseline_store = write_token_store(
        docs_df, tokenizer_path, f"{tmp_path}/together", 0
    )
    monkeypatch.setattr("searoom.llm.token_store.ROWS_KEPT_TOGETHER", 10)
    with temporary_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        split_store = write_token_store(docs_df, tokenizer_path, f"{tmp_path}/apart", 0)
    assert collect_sorted_rows(split_store.read_documents()) == collect_sorted_rows(
        baseline_store.read_documents()
    )
    chunk_sizes = [
        n_ids for (n_ids,) in collect_sorted_rows(split_store.chunk_index(), "n_ids")
    ]
    assert max(chunk_sizes) < sum(chunk_sizes) / 4
