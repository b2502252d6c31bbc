"""Exact cosine similarity search for one block of queries against one block of vectors."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SCORES_PER_BATCH = 1 << 20
PAIRS_PER_BATCH = 1 << 13
# Well above the floating-point error of a matrix product, regardless of summation order.
ROUNDING_TOLERANCE = 1e-12
MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Vectors:
    """A block of double-precision vectors and their ids."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, dimensions: int) -> Vectors:
        """Build from the `vec_id` and `embedding` columns, zero-padding shorter vectors.

        Each is scaled by a power of two, which preserves cosines and keeps its squares in range.
        """
        lists = pa.table(batch)["embedding"].combine_chunks()
        values = np.zeros((len(lists), dimensions))
        values[np.arange(dimensions) < lists.value_lengths().to_numpy()[:, None]] = (
            lists.flatten()
        )
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        return cls(batch["vec_id"].to_numpy(), np.ldexp(values, -exponents))

    def __getitem__(self, index: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[index], self.values[index])

    @property
    def lengths(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return np.sqrt((self.values**2).sum(axis=1))

    @property
    def units(self) -> np.ndarray:
        """The vectors normalised to unit length."""
        return self.values / self.lengths[:, None]


def nearest_in_block(queries: Vectors, block: Vectors, k: int) -> pa.Table:
    """Return each query's top `k` matches, excluding itself and breaking ties by smallest id.

    A matrix product selects the candidates. Its rounding depends on a vector's position in the
    block, so candidates are rescored pairwise to give identical vectors identical scores.
    """
    results = [MATCH_SCHEMA.empty_table()]
    unit_vectors = block.units.T
    batch_size = max(1, SCORES_PER_BATCH // max(len(block.ids), 1))
    for start in range(0, len(queries.ids) if len(block.ids) else 0, batch_size):
        batch = queries[start : start + batch_size]
        approx = np.where(
            batch.ids[:, None] == block.ids, -np.inf, batch.units @ unit_vectors
        )
        kth = np.partition(approx, -min(k, len(block.ids)), axis=1)[
            :, -min(k, len(block.ids)), None
        ]
        query_idx, vec_idx = np.nonzero(
            (approx >= kth - ROUNDING_TOLERANCE) & (approx > -np.inf)
        )
        scores = _cosine_similarities(batch, query_idx, block, vec_idx)
        matches = pa.table(
            [batch.ids[query_idx], block.ids[vec_idx], scores], schema=MATCH_SCHEMA
        )
        results.append(merge_top_k([matches], k))
    return pa.concat_tables(results)


def merge_top_k(tables: Iterable[pa.Table], k: int) -> pa.Table:
    """Merge tables of matches, keeping the top `k` for each query."""
    matches = pa.concat_tables([MATCH_SCHEMA.empty_table(), *tables])
    query_ids, vec_ids, scores = (column.to_numpy() for column in matches.columns)
    order = np.lexsort((vec_ids, -scores, query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return matches.take(order[ranks < k])


def _cosine_similarities(
    left: Vectors, left_idx: np.ndarray, right: Vectors, right_idx: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_idx))
    for start in range(0, len(left_idx), PAIRS_PER_BATCH):
        batch = slice(start, start + PAIRS_PER_BATCH)
        products[batch] = (
            left.values[left_idx[batch]] * right.values[right_idx[batch]]
        ).sum(axis=1)
    return products / (left.lengths[left_idx] * right.lengths[right_idx])
