"""A minimal perfect hash function over 256-bit digests.

The construction follows Limasset et al., "Fast and scalable minimal perfect hashing for massive
key sets" (2017). Keys are hashed into a bit array. Collision-free keys set their bit, and colliding
keys are rehashed into a smaller array at the next level. A key's slot is its rank (the number of
set bits before its own), so n keys map to slots 0 to n - 1 using about three bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from searoom.llm.arrays import mix64, lengths_to_offsets

BITS_PER_KEY = 2
NO_SLOT = -1


@dataclass(frozen=True)
class PerfectHash:
    """The bit arrays of all levels, concatenated as 64-bit words, and the word count per level."""

    words: np.ndarray
    level_words: list[int]

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        """Build the hash function from distinct digests, given as rows of four 64-bit words."""
        levels = []
        while len(digests):
            n_bits = -(-BITS_PER_KEY * len(digests) // 64) * 64
            positions = _hash_to_positions(digests, len(levels), n_bits)
            is_singleton = np.bincount(positions, minlength=n_bits) == 1
            if not is_singleton.any() and len(np.unique(digests, axis=0)) < len(
                digests
            ):
                raise ValueError("the digests are not distinct")
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            digests = digests[~is_singleton[positions]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]),
            [len(level) for level in levels],
        )

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot for each digest.

        An unknown digest maps to `NO_SLOT` or another key's slot, so callers must verify the match.
        """
        word_ranks = lengths_to_offsets(np.bitwise_count(self.words))
        slots = np.full(len(digests), NO_SLOT)
        pending = np.arange(len(digests))
        for level, (offset, n_words) in enumerate(
            zip(lengths_to_offsets(self.level_words), self.level_words)
        ):
            positions = _hash_to_positions(digests[pending], level, 64 * n_words)
            word_idx = offset + positions // 64
            bit_mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            is_set = (self.words[word_idx] & bit_mask) != 0
            ranks = word_ranks[word_idx] + np.bitwise_count(
                self.words[word_idx] & (bit_mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots


def _hash_to_positions(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    """Hash all 256 bits with a per-level seed, so distinct digests eventually stop colliding."""
    hashes = np.full(len(digests), level + 1, np.uint64)
    for word in digests.T:
        hashes = mix64(mix64(hashes) ^ word)
    return (hashes % n_bits).astype(np.int64)
