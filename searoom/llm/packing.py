"""Build training sequences that need no padding and never cross document boundaries.

A document of n tokens is split according to the binary decomposition of n. Sequences are bucketed
by length, so each batch has a uniform shape (Pouransari et al., "Dataset decomposition", 2024).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from searoom.llm.arrays import to_binary_array, lengths_to_offsets
from searoom.llm.columns import document_id, sanitize_text
from searoom.llm.tokenizing import SMALL_BATCH_CONF, DocumentEncoder
from searoom.session import temporary_options

MAX_LENGTH = 4096
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_by_powers_of_two(
    docs: DataFrame,
    tokenizer_file: str,
    path: str,
    end_id: int,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Write token sequences to a new directory, partitioned by length, and return them.

    Each sequence is one chunk of a document: `doc_id`, `start` (token offset in the document),
    `length`, `doc_tokens`, `ids` (little-endian unsigned 32-bit integers) and `sequence_id`.
    Sequence ids are unique and stable once written, but not consecutive, to avoid shuffling tokens.

    Each input row is one document of any length, terminated with `end_id`. Null or empty text
    produces one sequence containing only that id. Null and duplicate doc ids are passed through,
    other columns are ignored, and empty input produces no sequences.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_file, end_id)

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, token_counts in encoder.encode(batches):
            doc_indices, lengths = decompose_lengths(token_counts, max_length)
            offsets = lengths_to_offsets(lengths)
            columns = {
                "doc_id": doc_ids.take(doc_indices),
                "start": offsets[:-1] - lengths_to_offsets(token_counts)[doc_indices],
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": to_binary_array(token_ids, offsets).cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    chunks = docs.select(document_id(), sanitize_text()).mapInArrow(
        split_documents, _PIECE_SCHEMA
    )
    sequences = chunks.withColumn("sequence_id", monotonically_increasing_id())
    with temporary_options(docs.sparkSession, SMALL_BATCH_CONF):
        writer = sequences.write.option("parquet.enable.dictionary", False)
        writer.partitionBy("length").parquet(path)
    return (
        docs.sparkSession.read.schema(sequences.schema)
        .parquet(path)
        .select(sequences.columns)
    )


def decompose_lengths(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length, longest first within each document."""
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    chunk_counts = token_counts[:, None] // bucket_lengths
    chunk_counts[:, 1:] %= 2
    doc_indices, buckets = np.divmod(
        np.repeat(np.arange(chunk_counts.size), chunk_counts.ravel()),
        len(bucket_lengths),
    )
    return doc_indices, bucket_lengths[buckets]
