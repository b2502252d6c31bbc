"""SentencePiece encoding and decoding, with seeded BPE dropout.

Dropping merges (Provilkov et al., "BPE-dropout", 2020) exposes a model to many segmentations of the
same word. Every segmentation represents the same characters, so decoding is lossless.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from searoom.llm.arrays import bounded_slices, flatten_bytes, lengths_to_offsets
from searoom.llm.columns import document_id, sanitize_text
from searoom.llm.piece_model import PieceModel

DROPOUT = 0.1
BATCH_BYTES = 1 << 19


def encode_documents(
    docs: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `ids`, `n_tokens` and `lossless` per row.

    `lossless` indicates whether the ids decode back to the text.

    Each candidate merge is skipped with probability `dropout`, based on a hash of the seed, doc id,
    text position and piece. The ids are therefore independent of partitioning and task retries; use
    a new seed for each epoch. With no dropout, the ids match the model's standard encoding.

    Texts are encoded without truncation, and null or empty text produces no ids. Duplicate rows get
    identical ids, a null doc id is a valid key, and other columns are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout must be between 0 and 1, not {dropout}")
    model = PieceModel(model_file)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                np.diff(flatten_bytes(batch["text"])[1]), BATCH_BYTES
            ):
                doc_ids, texts, keys = batch[row_slice].columns
                texts = texts.to_pylist()
                ids, offsets = model.encode(texts, keys.to_numpy(), dropout)
                encoded = {
                    "doc_id": doc_ids,
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                    "n_tokens": np.diff(offsets),
                    "lossless": [
                        decoded == text
                        for decoded, text in zip(model.decode(ids, offsets), texts)
                    ],
                }
                yield pa.record_batch(encoded)

    keyed_docs = docs.select(
        document_id(), sanitize_text(), xxhash64(lit(seed), document_id())
    )
    return keyed_docs.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, n_tokens long, lossless boolean"
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode `ids`, returning `doc_id` and `text`. Null lists and invalid ids yield empty text."""
    model = PieceModel(model_file)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            model.decode(id_lists.flatten().to_numpy(), offsets), pa.string()
        )

    valid_ids = F.filter(
        "ids", lambda piece_id: piece_id.between(0, len(model.surfaces) - 1)
    )
    return encoded.select(document_id(), decode(valid_ids).alias("text"))
