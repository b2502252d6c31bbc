"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(keys: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, so that every bit depends on all the others."""
    keys = (keys ^ (keys >> 30)) * MIX_MULTIPLIERS[0]
    keys = (keys ^ (keys >> 27)) * MIX_MULTIPLIERS[1]
    return keys ^ (keys >> 31)


def hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Spread 64-bit keys over `2 ** bits` slots."""
    return ((keys.view(np.uint64) * GOLDEN_RATIO_64) >> (64 - bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive items of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to `limit` at most. A larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and the offsets of the values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of an array between offsets, as binary values that share its memory."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class IntHashTable:
    """A fixed map from distinct non-zero 64-bit keys to integers, read a whole array at a time.

    It probes linearly and is kept nearly empty, so that almost every key takes a single probe.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int) -> None:
        self._bits = (4 * len(keys) + 1).bit_length()
        self._keys = np.zeros(1 << self._bits, keys.dtype)
        self._values = np.full(1 << self._bits, missing, values.dtype)
        slots = hash_to_slots(keys, self._bits)
        while len(keys):
            free = self._keys[slots] == 0
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys = keys[~placed]
            values = values[~placed]
            slots = self._after(slots[~placed])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = hash_to_slots(keys, self._bits)
        pending = np.flatnonzero(self._taken_by_other(slots, keys))
        while len(pending):
            slots[pending] = self._after(slots[pending])
            pending = pending[self._taken_by_other(slots[pending], keys[pending])]
        return self._values[slots]

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def _taken_by_other(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        found = self._keys[slots]
        return (found != keys) & (found != 0)
