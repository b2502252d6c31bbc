"""Tests for the executor-side array and hashing utilities, checked against plain Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searoom.llm import text_blocks
from searoom.llm.arrays import (
    IntHashTable,
    bounded_slices,
    to_binary_array,
    flatten_bytes,
)
from searoom.llm.perfect_hash import NO_SLOT, PerfectHash

KEYS = st.integers(1, 2**63 - 1) | st.integers(1, 50)
quick_settings = settings(deadline=None, database=None, derandomize=True)


@quick_settings
@given(st.dictionaries(KEYS, st.integers(0, 99)), st.lists(KEYS))
def test_hash_table_lookup_matches_dict(entries, extra_keys):
    keys, values = (
        np.array(list(items), np.int64) for items in (entries, entries.values())
    )
    lookup_keys = [*entries, *extra_keys]
    actual = IntHashTable(keys, values, missing=-1)[np.array(lookup_keys, np.int64)]
    assert actual.tolist() == [entries.get(key, -1) for key in lookup_keys]


@quick_settings
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_input_and_exceed_limit_only_for_single_items(sizes):
    chunks = [
        sizes[chunk_slice] for chunk_slice in bounded_slices(np.array(sizes, int), 20)
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(sum(chunk) <= 20 or len(chunk) == 1 for chunk in chunks)


@quick_settings
@given(st.lists(st.binary(max_size=5)), st.integers(0, 3))
def test_flatten_bytes_round_trips_sliced_array(values, offset):
    sliced = pa.array(values, pa.binary())[offset:]
    assert to_binary_array(*flatten_bytes(sliced)).to_pylist() == values[offset:]


def test_word_hashes_are_independent_of_block_boundaries(monkeypatch):
    monkeypatch.setattr(text_blocks, "BLOCK_CHARS", 7)
    texts = ["ab ba ab\nlongerthanablock é", "", "é ab"]
    hashes = []
    for block in text_blocks.text_blocks(texts):
        hashes += block.hashes(*text_blocks.runs(block.points > ord(" "))).tolist()
    words = " ".join(texts).split()
    assert [hashes.index(value) for value in hashes] == [
        words.index(word) for word in words
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    digests = np.random.default_rng(count).integers(
        0, 2**64, (count + 500, 4), np.uint64
    )
    perfect_hash = PerfectHash.build(digests[:count])
    assert sorted(perfect_hash.slots(digests[:count])) == list(range(count))
    assert set(perfect_hash.slots(digests[count:])) <= {NO_SLOT, *range(count)}
    assert 64 * len(perfect_hash.words) <= 4 * count + 256


def test_perfect_hash_distinguishes_one_bit_difference_and_rejects_duplicates():
    digests = np.zeros((3, 4), np.uint64)
    digests[1, 3] = 1
    assert sorted(PerfectHash.build(digests[:2]).slots(digests[:2])) == [0, 1]
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(digests)
