"""What the text classifiers share: the held-out fold, a bounded training sample and scoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    crc32,
    octet_length,
)

from searoom.llm.arrays import bounded_slices, flatten_bytes
from searoom.llm.columns import document_id, sanitize_text
from searoom.llm.selection import hash_sample
from searoom.sources.scratch import materialize_with_count
from searoom.sources.tables import create_local_relation

FOLDS = 5
SCORING_BYTES = 1 << 22


@dataclass(frozen=True)
class SampleBounds:
    """The most documents in a training sample, the most bytes of text, and the most in one text.

    Longer texts would slow down every step that they take part in. They are scored all the same.
    """

    rows: int
    total_bytes: int
    text_bytes: int = 256 << 10


@dataclass(frozen=True)
class Sample:
    """Whole texts with their ids and their labels, 0 or 1."""

    doc_ids: list[int]
    texts: list[str]
    labels: np.ndarray


def is_held_out() -> Column:
    """Whether a document is in the fifth that is kept for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def clean_labels(labels: DataFrame) -> DataFrame:
    """One `label` per `doc_id`. Nulls and values other than 0 and 1 say nothing; 1 beats 0."""
    known = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return known.groupBy(document_id()).agg(
        F.max(col("label").cast("int")).alias("label")
    )


def draw_balanced_sample(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> Sample:
    """Fetch as many labelled documents as the bounds allow.

    The classes take turns, so a rare one is not crowded out, and within a class a hash of the id
    decides. The choice is made on sizes alone; only the chosen texts are moved. Of rows that share
    an id, the greatest text is taken.
    """
    texts = docs.select(document_id(), sanitize_text())
    sizes = texts.groupBy("doc_id").agg(F.max(octet_length("text")).alias("size"))
    in_class = [col("label") == label for label in (0, 1)]
    labelled, _, *counts = materialize_with_count(
        sizes.join(clean_labels(labels), "doc_id"), *map(count_if, in_class)
    )
    classes = [
        hash_sample(labelled.filter(own), "doc_id", count, bounds.rows).collect()
        for own, count in zip(in_class, counts)
    ]

    chosen, room = {}, bounds.total_bytes
    for row in filter(None, chain.from_iterable(zip_longest(*classes))):
        if row.size <= min(room, bounds.text_bytes) and len(chosen) < bounds.rows:
            chosen[row.doc_id] = row.label
            room -= row.size

    wanted = broadcast(create_id_df(docs, list(chosen)))
    found = (
        texts.join(wanted, "doc_id").groupBy("doc_id").agg(F.max("text").alias("text"))
    )
    rows = sorted(found.collect())
    doc_ids = [row.doc_id for row in rows]
    return Sample(
        doc_ids, [row.text for row in rows], np.array([chosen[i] for i in doc_ids], int)
    )


def create_id_df(like: DataFrame, doc_ids: Sequence[int]) -> DataFrame:
    """Some ids as a table in the session of `like`."""
    return create_local_relation(
        like.sparkSession, [(doc_id,) for doc_id in doc_ids], "doc_id long"
    )


def score_column(score_texts: Callable[[list[str]], np.ndarray]) -> Column:
    """A model's score of `text`, computed a few megabytes of texts at a time."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for part in bounded_slices(np.diff(flatten_bytes(texts)[1]), SCORING_BYTES):
            scores[part] = score_texts(texts[part].to_pylist())
        return pa.array(scores)

    return score(sanitize_text())


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
