"""The SentencePiece BPE merge loop, with deterministic dropout based on a keyed hash.

SentencePiece's built-in sampling uses a random number generator, so a retried task would produce
different ids. Here, dropping a merge depends only on the text's key, the position and the piece.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from searoom.llm.arrays import (
    IntHashTable,
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from searoom.llm.text_blocks import code_points

SPACE_MARK = "▁"
# A candidate merge is packed into one integer: rank, position in the word, then merged piece id.
# The minimum is therefore the best-scoring merge, with ties going to the leftmost.
PIECE_BITS, PLACE_BITS = 18, 26
PIECE_MASK = (1 << PIECE_BITS) - 1
PLACE_MASK = (1 << PLACE_BITS) - 1
RANK_SHIFT = PIECE_BITS + PLACE_BITS
NO_MERGE = 1 << 62
# Sentinels for an out-of-vocabulary character and a symbol merged into its left neighbour.
UNKNOWN, ABSORBED = PIECE_MASK, -1
# Words up to these lengths are merged in vectorized batches; longer words one at a time.
WORD_WIDTHS = (4, 8, 12, 20, 64)
WORDS_PER_BATCH = 1 << 16
_VALIDATION_TEXT = "  Two  spaces,\ta ﬁne Café: 1234 北京 \U0001f9ff\nunbelievably "


def _pack_pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return (left + 1) << PIECE_BITS | right


def _table(entries: dict[int, int], default: int) -> IntHashTable:
    return IntHashTable(
        np.array([*entries], np.int64), np.array([*entries.values()]), default
    )


class PieceModel:
    """Lookup tables for a BPE model with byte fallback and no input normalisation."""

    def __init__(self, model_file: str) -> None:
        processor = SentencePieceProcessor(model_file=model_file)
        vocab = [processor.id_to_piece(i) for i in range(len(processor))]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = {
            piece.replace(SPACE_MARK, " "): i
            for i, piece in enumerate(vocab)
            if not any(check(i) for check in special_checks)
        }
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if len(set(self.byte_ids)) < 256 or len(vocab) >= UNKNOWN:
            raise ValueError(
                f"{model_file} needs byte fallback and fewer than {UNKNOWN} pieces"
            )
        self.prefix = " " * processor.encode("a", out_type=str)[0].startswith(
            SPACE_MARK
        )

        surfaces = {i: piece.encode() for piece, i in piece_ids.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        self.surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(vocab))], pa.large_binary()
        )

        costs = [-processor.get_score(i) for i in range(len(vocab))]
        _, ranks = np.unique(costs, return_inverse=True)
        self.char_ids = np.full(sys.maxunicode + 1, UNKNOWN, np.int32)
        self.merge_of, adjacent = {}, {}
        for piece, i in piece_ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
            for split in range(1, len(piece)):
                if piece[:split] in piece_ids and piece[split:] in piece_ids:
                    pair_key = _pack_pair_key(
                        piece_ids[piece[:split]], piece_ids[piece[split:]]
                    )
                    self.merge_of[pair_key] = int(ranks[i]) << RANK_SHIFT | i
                if piece[split - 1] in piece_ids and piece[split] in piece_ids:
                    adjacent[
                        _pack_pair_key(
                            piece_ids[piece[split - 1]], piece_ids[piece[split]]
                        )
                    ] = True
        self.merges = _table(self.merge_of, NO_MERGE)
        self.adjacent = _table(adjacent, False)

        if self.encode([_VALIDATION_TEXT], np.zeros(1, np.int64), 0)[
            0
        ].tolist() != processor.encode(_VALIDATION_TEXT):
            raise ValueError(
                f"{model_file} is not a BPE model that leaves its input as it is"
            )

    def encode(
        self, texts: Sequence[str], keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, returning the concatenated token ids and the offsets of each text.

        Out-of-vocabulary characters use byte fallback. So does a literal U+2581, which
        SentencePiece would treat as a space and could not round-trip.
        """
        texts = [text and self.prefix + text for text in texts]
        char_codes = code_points("".join(texts))
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        symbols = self.char_ids[char_codes].astype(np.int64)

        # Split words between characters that are never adjacent in a piece: no merge can span them.
        is_boundary = np.ones(len(char_codes) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent[_pack_pair_key(symbols[:-1], symbols[1:])]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        n_words = np.diff(np.searchsorted(word_offsets, text_offsets))
        word_keys = np.repeat(keys - (text_offsets[:-1] << PIECE_BITS), n_words) + (
            starts << PIECE_BITS
        )

        for prev_width, width in zip((1, *WORD_WIDTHS), WORD_WIDTHS):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            for batch_start in range(0, len(bucket), WORDS_PER_BATCH):
                batch = bucket[batch_start : batch_start + WORDS_PER_BATCH]
                self._merge_words(
                    symbols, starts[batch], lengths[batch], word_keys[batch], dropout
                )
        for word_idx in np.flatnonzero(lengths > WORD_WIDTHS[-1]):
            self._merge_long_word(
                symbols[word_offsets[word_idx] : word_offsets[word_idx + 1]],
                word_keys[word_idx],
                dropout,
            )

        positions = np.flatnonzero(symbols != ABSORBED)
        return self._spell_unknown(
            symbols[positions],
            char_codes,
            positions,
            np.searchsorted(positions, text_offsets),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids to texts. Control ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        data, byte_offsets = flatten_bytes(self.surfaces.take(ids))
        texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return [
            text.decode(errors="replace").removeprefix(self.prefix) for text in texts
        ]

    def _merge_words(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        """Apply merges to a batch of words in place, one candidate per word per iteration.

        The arrays have one column per word and one row per position, and use flat indices. A final
        row of `UNKNOWN` symbols is a sentinel both after every word and, at index -1, before it.
        """
        n_words = len(starts)
        positions = np.arange(lengths.max() + 1)[:, None]
        in_word = positions < lengths
        source_indices = positions + starts
        padded = np.where(
            in_word, symbols.take(source_indices, mode="clip"), UNKNOWN
        ).ravel()
        next_idx, prev_idx = (
            np.arange(len(padded)) + shift for shift in (n_words, -n_words)
        )
        position_bits = np.repeat(positions << PIECE_BITS, n_words)
        candidates = np.full(len(padded), NO_MERGE)
        candidates[:-n_words] = (
            self.merges[_pack_pair_key(padded[:-n_words], padded[n_words:])]
            | position_bits[:-n_words]
        )

        while True:
            best = candidates.reshape(-1, n_words).min(axis=0)
            active_words = np.flatnonzero(best < NO_MERGE)
            if not len(active_words):
                break
            best = best[active_words]
            left = (best >> PIECE_BITS & PLACE_MASK) * n_words + active_words
            candidates[left] = NO_MERGE
            accepted = np.flatnonzero(~_is_dropped(best, keys[active_words], dropout))
            left = left[accepted]
            merged = best[accepted] & PIECE_MASK

            right, before = next_idx[left], prev_idx[left]
            after = next_idx[right]
            padded[left], padded[right], candidates[right] = merged, ABSORBED, NO_MERGE
            next_idx[left], prev_idx[after] = after, left
            candidates[before] = (
                self.merges[_pack_pair_key(padded[before], merged)]
                | position_bits[before]
            )
            candidates[left] = (
                self.merges[_pack_pair_key(merged, padded[after])] | position_bits[left]
            )
        symbols[source_indices[in_word]] = padded[in_word.ravel()]

    def _merge_long_word(
        self, symbols: np.ndarray, key: np.int64, dropout: float
    ) -> None:
        """Apply merges to one word in place using a heap, in O(n log n) rather than O(n^2) time.

        The word may be an entire document, so the initial candidates (one per character) are kept
        in a sorted array, and only candidates created by merges are pushed onto the heap.
        """
        padded = np.append(symbols, UNKNOWN)
        merges = self.merges[_pack_pair_key(padded[:-1], padded[1:])]
        sorted_positions = np.argsort(merges >> RANK_SHIFT, kind="stable")[
            : (merges < NO_MERGE).sum()
        ]
        # Same bit layout as short-word candidates, but with the position field sized to the word.
        rank_shift = PIECE_BITS + len(padded).bit_length()
        word, next_idx, prev_idx, initial_merges = map(
            memoryview,
            (padded, np.arange(len(padded)) + 1, np.arange(len(padded)) - 1, merges),
        )
        heap: list[int] = []

        def pack_candidate(merge: int, position: int) -> int:
            return (
                merge >> RANK_SHIFT << rank_shift
                | position << PIECE_BITS
                | merge & PIECE_MASK
            )

        def get_merge(position: int) -> int:
            return self.merge_of.get(
                _pack_pair_key(word[position], word[next_idx[position]]), NO_MERGE
            )

        def iter_candidates() -> Iterator[int]:
            for position in memoryview(sorted_positions):
                initial_candidate = pack_candidate(initial_merges[position], position)
                while heap and heap[0] < initial_candidate:
                    yield heapq.heappop(heap)
                yield initial_candidate
            while heap:
                yield heapq.heappop(heap)

        for best in iter_candidates():
            position_and_piece = best % (1 << rank_shift)
            position, merged = divmod(position_and_piece, 1 << PIECE_BITS)
            is_stale = pack_candidate(get_merge(position), position) != best
            if is_stale or _is_dropped(position_and_piece, key, dropout):
                continue
            right = next_idx[position]
            word[position], word[right] = merged, ABSORBED
            next_idx[position], prev_idx[next_idx[right]] = next_idx[right], position
            for pair_start in (prev_idx[position], position):
                if pair_start >= 0 and (merge := get_merge(pair_start)) < NO_MERGE:
                    heapq.heappush(heap, pack_candidate(merge, pair_start))
        symbols[:] = padded[:-1]

    def _spell_unknown(
        self,
        ids: np.ndarray,
        char_codes: np.ndarray,
        positions: np.ndarray,
        offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback, replacing each unknown character with the ids of its UTF-8 bytes."""
        unknown_indices = np.flatnonzero(ids == UNKNOWN)
        unknown_codes = char_codes[positions[unknown_indices]]
        utf8_bytes = np.frombuffer(
            unknown_codes.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        token_counts = np.ones(len(ids), np.int64)
        token_counts[unknown_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_codes, "right"
        )
        ids = np.repeat(ids.astype(np.int32), token_counts)
        expanded_offsets = lengths_to_offsets(token_counts)
        ids[
            concat_ranges(
                expanded_offsets[unknown_indices], token_counts[unknown_indices]
            )
        ] = self.byte_ids[utf8_bytes]
        return ids, expanded_offsets[offsets]


def _is_dropped(
    candidates: np.ndarray | int, keys: np.ndarray, dropout: float
) -> np.ndarray:
    """Return whether each hash of word key, position and piece is below the dropout threshold."""
    with np.errstate(over="ignore"):
        hashes = mix64((keys + (candidates & ((1 << RANK_SHIFT) - 1))).view(np.uint64))
    return hashes < int(dropout * 2**64)
