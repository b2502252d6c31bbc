"""A convolutional text classifier (Kim, "Convolutional neural networks for sentence
classification", 2014) over hashed word embeddings, with its training loop.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from searoom.llm.arrays import (
    IntHashTable,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_to_slots,
)
from searoom.llm.text_blocks import runs, text_blocks
from searoom.llm.training import sigmoid

STEM_CHARS = (4, 6)
SHARED_BITS = 14
PADDING_INDEX = 1 << SHARED_BITS
WINDOWS_PER_STEP = 1 << 14
# Additive smoothing for the log-likelihood ratios: treat each word as also appearing in this many
# documents of the minority class, and at the same rate in the majority class.
PRIOR_DOCUMENTS = 1.5


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    dimensions: int = 8
    own_rows: int = 200_000
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    seed: int = 0


def word_hashes(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block, yield every word's text index and a column of its word and stem hashes.

    Words are lowercased alphanumeric runs. Stems are short word prefixes that let inflected forms
    share embeddings.
    """
    for block in text_blocks(text.lower() for text in texts):
        starts, ends = runs(np.strings.isalnum(block.points.view("U1")))
        stem_ends = (np.minimum(ends, starts + length) for length in STEM_CHARS)
        hashes = block.hashes(starts, np.stack([ends, *stem_ends]))
        hashes ^= mix64(np.arange(len(hashes), dtype=np.uint64))[:, None]
        yield np.repeat(
            block.owners, np.diff(np.searchsorted(starts, block.offsets))
        ), hashes


def _document_frequencies(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes in `texts` and their document frequencies."""
    chunks = [np.empty(0, np.uint64)]
    for text_indices, hashes in word_hashes(texts):
        _, first_indices = np.unique(
            hashes + text_indices.astype(np.uint64), return_index=True
        )
        chunks.append(hashes.ravel()[first_indices])
    return np.unique(np.concatenate(chunks), return_counts=True)


def _most_frequent_hashes(
    texts: Sequence[str], labels: np.ndarray, max_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent hashes and their document frequencies, with one row per label."""
    class_stats = [
        _document_frequencies([texts[i] for i in np.flatnonzero(labels == c)])
        for c in (0, 1)
    ]
    hashes = np.union1d(*(class_hashes for class_hashes, _ in class_stats))
    counts = np.zeros((2, len(hashes)), np.int32)
    for label, (class_hashes, doc_freqs) in enumerate(class_stats):
        counts[label, np.searchsorted(hashes, class_hashes)] = doc_freqs
    top_indices = np.argsort(-counts.sum(axis=0), kind="stable")[:max_hashes]
    return hashes[top_indices], counts[:, top_indices]


def _log_likelihood_ratios(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each hash's smoothed log-likelihood ratio of label 1 to label 0."""
    class_priors = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
    rates = (
        np.maximum(counts, 0) / class_priors[:, None]
        + PRIOR_DOCUMENTS / class_priors.min()
    )
    return np.log(rates[1] / rates[0])


class TextCnn:
    """A CNN with embeddings, filters of several widths, global max pooling and a logistic output.

    Embeddings are looked up by hash. With max pooling, a single collision with an offensive word
    would flag the whole document, so the most frequent training hashes get dedicated rows and only
    the rest share rows. One dimension is initialised to the word's naive Bayes log-likelihood
    ratio; with random initialisation, max pooling would rarely select the few informative words.
    """

    def __init__(
        self, texts: Sequence[str], labels: np.ndarray, settings: CnnSettings
    ) -> None:
        """Train on untruncated texts. With no training data, every score is just below 0.5."""
        rng = np.random.default_rng(settings.seed)
        hashes, counts = _most_frequent_hashes(texts, labels, settings.own_rows)
        vocab_ids = PADDING_INDEX + 1 + np.arange(len(hashes), dtype=np.int32)
        self.rows = IntHashTable(hashes, vocab_ids, missing=-1)
        shape = (PADDING_INDEX + 1 + len(vocab_ids), settings.dimensions)
        self.embeddings = rng.normal(0, 0.01, shape).astype(np.float32)
        self.embeddings[vocab_ids, 0] = _log_likelihood_ratios(counts, labels)
        self.embeddings[PADDING_INDEX] = 0

        # Filters are padded to the maximum width; the mask keeps the extra taps at zero.
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.span = int(widths.max())
        self.mask = (np.arange(self.span) < widths[:, None])[:, :, None]
        filters = rng.normal(0, 0.1, (len(widths), self.span, settings.dimensions))
        filters[:, :, 0] += 1 / widths[:, None]
        self.filters = (filters * self.mask).astype(np.float32)
        self.filter_bias = np.zeros(len(widths))
        self.weights = np.zeros(len(widths))
        self.bias = np.array([-0.1])

        # Leave-one-out correction: remove each training text's own contribution to the
        # log-likelihood ratios so that it is scored like an unseen text.
        corrections = np.zeros((2, len(self.embeddings)), np.float32)
        for label, one_hot in enumerate(np.eye(2)[:, :, None]):
            corrections[label, vocab_ids] = self.embeddings[
                vocab_ids, 0
            ] - _log_likelihood_ratios(counts - one_hot, labels)
        if len(texts):
            self._train(texts, labels, corrections, settings)

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        word_ids, offsets = self._lay_out(*self._words(texts))
        pooled = np.full((len(self.filters), len(texts)), -np.inf)
        for start in range(0, offsets[-1], WINDOWS_PER_STEP):
            end = min(start + WINDOWS_PER_STEP, offsets[-1])
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            responses = self._convolve(
                self._embed(word_ids[:, start : end + self.span - 1])
            )
            maxima = np.maximum.reduceat(
                responses, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], maxima)
        hidden = np.maximum(pooled + self.filter_bias[:, None], 0)
        # Sum filter by filter: matrix product rounding depends on a text's position in the batch.
        return sigmoid(sum(hidden * self.weights[:, None]) + self.bias)

    def _words(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices of every word and the word count of each text."""
        chunks, counts = [], np.zeros(len(texts), int)
        for text_indices, hashes in word_hashes(texts):
            vocab_ids = self.rows[hashes.ravel()].reshape(hashes.shape)
            chunks.append(
                np.where(
                    vocab_ids < 0, hash_to_slots(hashes, SHARED_BITS), vocab_ids
                ).astype(np.int32)
            )
            counts += np.bincount(text_indices, minlength=len(texts))
        return np.concatenate(chunks, axis=1), counts

    def _lay_out(
        self, word_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad so that no window spans two texts; return the ids and each text's window offset."""
        pad_width = max(self.span - 1, 1)
        offsets = lengths_to_offsets(counts + pad_width)
        padded = np.full(
            (len(word_ids), offsets[-1] + pad_width), PADDING_INDEX, np.int32
        )
        padded[:, concat_ranges(offsets[:-1] + pad_width, counts)] = word_ids
        return padded, offsets

    def _embed(self, word_ids: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(ids, axis=0) for ids in word_ids)

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Return the filter responses, with one row per filter and one column per window."""
        n_windows = len(vectors) - self.span + 1
        return sum(
            self.filters[:, tap] @ vectors[tap:][:n_windows].T
            for tap in range(self.span)
        )

    def _train(
        self,
        texts: Sequence[str],
        labels: np.ndarray,
        corrections: np.ndarray,
        settings: CnnSettings,
    ) -> None:
        """Minimise the log loss, using Adam for the dense layers and SGD for the embeddings."""
        rng = np.random.default_rng(settings.seed)
        word_ids, counts = self._words(texts)
        starts = lengths_to_offsets(counts)
        dense_params = (self.filters, self.filter_bias, self.weights, self.bias)
        first_moments, second_moments = (
            [np.zeros(param.shape) for param in dense_params] for _ in range(2)
        )
        for step in range(1, settings.steps + 1):
            batch = rng.choice(
                len(texts), min(settings.batch_size, len(texts)), replace=False
            )
            lengths = counts[batch]
            padded_ids, offsets = self._lay_out(
                word_ids[:, concat_ranges(starts[batch], lengths)], lengths
            )
            vectors = self._embed(padded_ids)
            word_labels = np.repeat(labels[batch], np.diff(offsets))
            vectors[: offsets[-1], 0] -= corrections[
                word_labels, padded_ids[:, : offsets[-1]]
            ].sum(axis=0)
            grads, positions, vector_grads = self._gradients(
                vectors, offsets, labels[batch]
            )
            for param, grad, m, v in zip(
                dense_params, grads, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                denom = np.sqrt(v / (1 - 0.99**step)) + 1e-8
                param -= settings.learning_rate * m / (1 - 0.9**step) / denom
            for ids in padded_ids[:, positions]:
                np.subtract.at(
                    self.embeddings, ids, settings.embedding_rate * vector_grads
                )
            self.embeddings[PADDING_INDEX] = 0

    def _gradients(
        self, vectors: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
        """Return the dense layer gradients and the positions and gradients of the active vectors.

        With max pooling, only each filter's highest-scoring window in a text affects the loss.
        """
        responses = self._convolve(vectors)
        max_positions = [
            start + responses[:, start:end].argmax(axis=1)
            for start, end in pairwise(offsets)
        ]
        windows = np.array(max_positions)[:, :, None] + np.arange(self.span)
        inputs = vectors[windows]
        hidden = np.maximum(
            np.einsum("bftd,ftd->bf", inputs, self.filters) + self.filter_bias, 0
        )
        errors = (sigmoid(hidden @ self.weights + self.bias) - labels) / len(labels)
        hidden_grads = np.outer(errors, self.weights) * (hidden > 0)
        filter_grads = np.einsum("bf,bftd->ftd", hidden_grads, inputs) * self.mask
        grads = (
            filter_grads,
            hidden_grads.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        )
        return (
            grads,
            windows,
            hidden_grads[:, :, None, None].astype(np.float32) * self.filters,
        )
