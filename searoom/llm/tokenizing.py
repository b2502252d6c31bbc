"""Tokenize whole documents using a tokenizer file from the `tokenizers` library.

The library takes microseconds per word, and most words in a corpus are repeats. Texts are
therefore split at boundaries the tokenizer would also use, and only words that miss a fixed-size
cache are passed to it. The resulting ids are identical to those of the unsplit text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from searoom.llm.arrays import (
    bounded_slices,
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_to_slots,
)

# Token ids are passed to Spark as binary values of this dtype, which NumPy reads without copying.
ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 1 << 21
# Session config that caps Arrow batches at the encoder's batch size.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
LIBRARY_BYTES = 1 << 13
CACHE_BITS = 21
CACHED_BYTES = 23
CACHED_IDS = 11
# Word splitting is enabled only if this text encodes to the same ids with and without it.
_VALIDATION_TEXT = (
    "It's 12,5  km.\n\nWe'll go... (a,b)! \t x \nΟΔΟΣ Café, é.  北京 \r\nend,\n"
    "mp3 sha256 你好，世界。はい、そう。 안녕 하세요. नमस्ते जी\n"
)
# Code point ranges for CJK letters (hiragana, katakana, common Han characters, Hangul syllables),
# CJK commas and the full stop, and blocks of three-byte characters that contain whitespace.
_CJK_LETTER_RANGES = (
    (0x3041, 0x3096),
    (0x30A1, 0x30FA),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
_CJK_PUNCTUATION_RANGES = ((0x3001, 0x3002), (0xFF0C, 0xFF0C))
_UNICODE_SPACE_RANGES = (
    (0x1680, 0x1680),
    (0x180E, 0x180E),
    (0x2000, 0x205F),
    (0x3000, 0x3000),
)

Encoded = tuple[np.ndarray, np.ndarray]


class DocumentEncoder:
    """A tokenizer broadcast to Spark executors. The tokenizer file is read on the driver."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int) -> None:
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._end_id = end_id

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield doc ids, token ids and token counts for size-bounded slices of (`doc_id`, `text`).

        The end id is appended to each document. No other special tokens are added.
        """
        # Python workers reuse broadcast values across tasks, which keeps the cache warm.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachedWordEncoder(
                Tokenizer.from_str(worker_state["definition"])
            )
        for batch in batches:
            for part in bounded_slices(
                np.diff(flatten_bytes(batch["text"])[1]), BATCH_BYTES
            ):
                ids, counts = worker_state["encoder"].encode(batch["text"][part])
                ids_with_eos = np.insert(
                    ids.astype(ID_TYPE), np.cumsum(counts), self._end_id
                )
                yield batch["doc_id"][part], ids_with_eos, counts + 1


class CachedWordEncoder:
    """A tokenizer with a direct-mapped cache. Each slot holds a word's bytes and token ids."""

    def __init__(self, tokenizer: Tokenizer, cache_bits: int = CACHE_BITS) -> None:
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._bits = cache_bits
        self._id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._words = np.zeros((1 << cache_bits, (CACHED_BYTES + 1) // 8), np.uint64)
        self._ids = np.zeros((1 << cache_bits, CACHED_IDS), self._id_type)
        self._counts = np.zeros(1 << cache_bits, np.uint8)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        validation_text = " ".join([_VALIDATION_TEXT, *added_tokens])
        expected_ids = tokenizer.encode(validation_text, add_special_tokens=False).ids
        self.cuts_texts = (
            self._encode_cut(pa.array([validation_text]))[0].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids and per-text token counts. Texts must be non-null."""
        return self._encode_cut(texts) if self.cuts_texts else self._ask_library(texts)

    def _encode_cut(self, texts: pa.Array) -> Encoded:
        data, offsets = flatten_bytes(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        id_buffer, starts, counts = self._encode_distinct(words.dictionary)
        word_indices = words.indices.to_numpy().astype(np.intp)
        counts = counts[word_indices]
        tokens_per_text = np.diff(
            lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        )
        return id_buffer[concat_ranges(starts[word_indices], counts)], tokens_per_text

    def _encode_distinct(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a buffer of token ids, with each word's start offset and token count."""
        keys, fits_key = _cache_keys(words)
        slots = hash_to_slots(
            mix64(mix64(keys[:, 0]) ^ keys[:, 1]) ^ keys[:, 2], self._bits
        )
        cached_ids = self._ids.take(slots, axis=0).ravel()
        starts = np.arange(len(words)) * CACHED_IDS
        counts = self._counts[slots].astype(np.int64)

        misses = np.flatnonzero((self._words.take(slots, axis=0) != keys).any(axis=1))
        new_ids, counts[misses] = self._ask_library(words.take(misses))
        starts[misses] = len(cached_ids) + lengths_to_offsets(counts[misses])[:-1]
        id_buffer = np.concatenate(
            [cached_ids, new_ids, np.zeros(CACHED_IDS, self._id_type)]
        )

        misses = misses[fits_key[misses] & (counts[misses] <= CACHED_IDS)]
        write_slots, first_indices = np.unique(slots[misses], return_index=True)
        misses = misses[first_indices]
        self._words[write_slots], self._counts[write_slots] = (
            keys[misses],
            counts[misses],
        )
        self._ids[write_slots] = sliding_window_view(id_buffer, CACHED_IDS)[
            starts[misses]
        ]
        return id_buffer, starts, counts

    def _ask_library(self, texts: pa.Array) -> Encoded:
        """Encode each text independently, batching the calls to the tokenizer."""
        ids = [np.empty(0, self._id_type)]
        counts = np.zeros(len(texts), np.int64)
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        for part in bounded_slices(np.diff(flatten_bytes(texts)[1]), LIBRARY_BYTES):
            batch = strings[part]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self._id_type))
            counts[part] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        return np.concatenate(ids), counts


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in a UTF-8 buffer at which a word ends.

    A boundary falls before a space or line feed that follows a visible character, and before a
    comma, full stop or digit that follows a letter. Characters that cannot be classified cheaply
    from their bytes produce no boundary. The library uses about 200 bytes of memory per byte of
    unsplit input, so scripts without spaces and encoded blobs must be split too.
    """
    is_visible = _in_ranges(data, [(ord("!"), ord("~"))])
    # These lead bytes cover U+00C0 to U+07FF, which contains no whitespace.
    is_visible[1:] |= _in_ranges(data[:-1], [(0xC3, 0xDF)])
    is_letter = _in_ranges(data | 0x20, [(ord("a"), ord("z"))])
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_delimiter = (
        (data == ord(","))
        | (data == ord("."))
        | _in_ranges(data, [(ord("0"), ord("9"))])
    )

    lead_offsets = np.flatnonzero(_in_ranges(data, [(0xE0, 0xEF)]))
    first, second, third = (data[lead_offsets + i].astype(np.int32) for i in range(3))
    code_points = (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    is_visible[lead_offsets + 2] = ~_in_ranges(code_points, _UNICODE_SPACE_RANGES)
    is_letter[lead_offsets + 2] = _in_ranges(code_points, _CJK_LETTER_RANGES)
    is_delimiter[lead_offsets] = _in_ranges(code_points, _CJK_PUNCTUATION_RANGES)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_delimiter[1:]
    )
    return is_boundary


def _in_ranges(values: np.ndarray, ranges: Iterable[tuple[int, int]]) -> np.ndarray:
    """Return a mask of the values that fall in any of the inclusive ranges."""
    return reduce(or_, ((values >= low) & (values <= high) for low, high in ranges))


def _cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's bytes and length into three uint64s, and flag the words that fit in full."""
    data, offsets = flatten_bytes(words)
    width = CACHED_BYTES + 1
    lengths = np.minimum(np.diff(offsets), width)
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    keys = sliding_window_view(padded, width)[offsets[:-1]]
    keys *= np.tri(width + 1, width, -1, np.uint8).take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < width
