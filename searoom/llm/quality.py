"""Quality scoring with supervised subword embeddings.

Implements the model from Joulin et al., "Bag of tricks for efficient text classification" (2016):
the embeddings of a text's hashed words and character n-grams are averaged and fed to a softmax.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from searoom.llm.arrays import MIX_MULTIPLIERS, concat_ranges, hash_to_slots
from searoom.llm.text_blocks import TextBlock, runs, text_blocks
from searoom.llm.training import (
    Sample,
    SampleBounds,
    draw_balanced_sample,
    score_column,
    sigmoid,
)

DEFAULT_THRESHOLD = 0.3
DITTO = 1


@dataclass(frozen=True)
class SubwordSettings:
    """Model architecture and training hyperparameters."""

    gram_sizes: tuple[int, ...] = (2, 3, 4)
    bucket_bits: int = 19
    dimensions: int = 8
    max_epochs: int = 30
    max_updates: int = 30_000
    learning_rate: float = 0.02
    embedding_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class QualityFilter:
    """A trained quality classifier, collapsed to a linear model for inference.

    Averaging and the output layer are both linear, and a two-class softmax depends only on the
    difference of the logits. Executors therefore need just one weight per hash bucket, which is
    stored in `margins`.

    The score depends only on the full text. Null and empty texts are scored by the bias alone.
    Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    """

    margins: np.ndarray
    bias: float
    settings: SubwordSettings

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score` column with the probability of good quality."""
        return docs.withColumn("score", score_column(self.score))

    def keep_good(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least `threshold`, with their columns unchanged."""
        return docs.filter(score_column(self.score) >= threshold)

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for block in text_blocks(texts):
            for positions, buckets in _extract_features(block, self.settings):
                offsets = np.searchsorted(positions, block.offsets)
                nonempty = np.flatnonzero(np.diff(offsets))
                totals = np.add.reduceat(
                    self.margins[buckets], offsets[nonempty], dtype=np.float64
                )
                np.add.at(sums, block.owners[nonempty], totals)
                np.add.at(counts, block.owners, np.diff(offsets))
        return sigmoid(sums / np.maximum(counts, 1) + self.bias)


def fit_quality_filter(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(rows=6_000, total_bytes=12 << 20),
    settings: SubwordSettings = SubwordSettings(),
) -> QualityFilter:
    """Fit a filter on documents (`doc_id`, `text`) and labels (`doc_id`, `label`: 1 if good).

    Training uses a sample limited by `bounds`. If there are no labelled documents, every score
    is 0.5.
    """
    return train(draw_balanced_sample(docs, labels, bounds), settings)


def train(sample: Sample, settings: SubwordSettings) -> QualityFilter:
    """Minimise the log loss by stochastic gradient descent, one document at a time.

    An unscaled update barely changes an average over thousands of features, so the embedding
    update is divided by the squared L2 norm of the document's relative feature frequencies.
    """
    rng = np.random.default_rng(settings.seed)
    bags = [_bag_of_features(text, settings) for text in sample.texts]
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    weights = rng.normal(0, (2 * settings.dimensions) ** -0.5, (2, settings.dimensions))
    bias = np.zeros(2)

    epochs = [rng.permutation(len(bags)) for _ in range(settings.max_epochs)]
    order = np.concatenate(epochs)[: settings.max_updates]
    for doc_index, decay in zip(order, np.linspace(1, 0, len(order), endpoint=False)):
        buckets, freqs = bags[doc_index]
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        errors = _softmax(weights @ mean + bias)
        errors[sample.labels[doc_index]] -= 1
        step = (
            decay
            * settings.embedding_rate
            / max(freqs @ freqs, 1e-9)
            * (errors @ weights)
        )
        embeddings[buckets] = vectors - np.outer(freqs, step.astype(np.float32))
        weights -= decay * settings.learning_rate * np.outer(errors, mean)
        bias -= decay * settings.learning_rate * errors
    margins = embeddings @ (weights[1] - weights[0]).astype(np.float32)
    return QualityFilter(margins, float(bias[1] - bias[0]), settings)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _bag_of_features(
    text: str, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    chunks = [
        buckets
        for block in text_blocks([text])
        for _, buckets in _extract_features(block, settings)
    ]
    buckets, counts = np.unique(
        np.concatenate(chunks).astype(np.int32), return_counts=True
    )
    return buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _extract_features(
    block: TextBlock, settings: SubwordSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature start positions and hash buckets, first for words, then per n-gram size.

    Words are split on whitespace and keep their case and punctuation, which are strong quality
    signals. A word's n-grams include a space at either end and never extend into the next word.
    A word that repeats the previous one is replaced by the `DITTO` marker, since averaging cannot
    capture repetition.
    """
    is_word_char = ~np.strings.isspace(block.points.view("U1"))
    starts, ends = runs(is_word_char)
    words = block.hashes(starts, ends)
    passage_ids = np.searchsorted(block.offsets, starts)
    repeats = 1 + np.flatnonzero(
        (words[1:] == words[:-1]) & (passage_ids[1:] == passage_ids[:-1])
    )
    words[repeats] = DITTO
    is_word_char[concat_ranges(starts[repeats], (ends - starts)[repeats])] = False
    yield starts, hash_to_slots(words, settings.bucket_bits)

    points = np.where(is_word_char, block.points, ord(" ")).astype(np.uint64)
    hashes, in_word = points, is_word_char
    for size in range(1, max(settings.gram_sizes) + 1):
        if size in settings.gram_sizes:
            positions = np.flatnonzero(in_word)
            yield positions, hash_to_slots(hashes[positions], settings.bucket_bits)
        hashes = hashes[:-1] * MIX_MULTIPLIERS[0] + points[size:]
        in_word = (
            is_word_char[:-1] | is_word_char[1:]
            if size == 1
            else in_word[:-1] & is_word_char[size - 1 : -1]
        )
