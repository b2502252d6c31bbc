"""Batch texts into blocks of code points for vectorised word splitting and hashing."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from searoom.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets

BLOCK_CHARS = 1 << 17
_WORD_BOUNDARY = re.compile(r"[ \n]")
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


@dataclass(frozen=True)
class TextBlock:
    """Concatenated passages, each padded with a space on both sides.

    `owners` holds the index of each passage's source text.
    """

    points: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, passages: list[str], text_indices: list[int]) -> TextBlock:
        """Build a block from passages and the indices of their source texts."""
        points = code_points(f" {'  '.join(passages)} ")
        return cls(
            points,
            lengths_to_offsets([len(passage) + 2 for passage in passages]),
            np.array(text_indices),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each span using prefix sums."""
        size = len(self.points)
        prefix_sums = np.cumsum(
            self.points * np.cumprod(np.full(size, GOLDEN_RATIO_64))
        )
        inverse_powers = np.cumprod(np.full(size, _GOLDEN_RATIO_64_INVERSE))
        return mix64(
            (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers[starts]
        )


def code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of True. `mask` must be False at both ends."""
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return edges[::2], edges[1::2]


def text_blocks(texts: Iterable[str]) -> Iterator[TextBlock]:
    """Yield all texts in order, batched into blocks sized to fit the CPU cache."""
    passages, text_indices, size = [], [], 0
    for text_index, text in enumerate(texts):
        for passage in _split_passages(text):
            passages.append(passage)
            text_indices.append(text_index)
            size += len(passage) + 2
            if size >= BLOCK_CHARS:
                yield TextBlock.of(passages, text_indices)
                passages, text_indices, size = [], [], 0
    if passages:
        yield TextBlock.of(passages, text_indices)


def _split_passages(text: str) -> Iterator[str]:
    """Split a text at word boundaries into passages of about `BLOCK_CHARS` characters."""
    start = 0
    while boundary := _WORD_BOUNDARY.search(text, start + BLOCK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.end()
    yield text[start:]
