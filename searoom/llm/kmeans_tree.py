"""A hierarchical k-means tree over unit vectors, with best-bin-first search.

See Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data" (2014).
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. A node's children have consecutive ids; leaves have none."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, leaf_size: float, branching: int, seed: int
    ) -> KMeansTree:
        """Split a sample until each leaf has at most `leaf_size` vectors or only identical ones."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(unit_vectors.shape[1])]
        children = []
        queue = deque([np.arange(len(unit_vectors))])
        while queue:
            members, first_child = queue.popleft(), len(centres)
            n_clusters = min(branching, int(np.ceil(len(members) / leaf_size)))
            if n_clusters > 1:
                child_centres, labels = _k_means(unit_vectors[members], n_clusters, rng)
                if len(child_centres) > 1:
                    centres.extend(child_centres)
                    queue.extend(
                        members[labels == child] for child in range(len(child_centres))
                    )
            children.append(range(first_child, len(centres)))
        return cls(np.array(centres), children)

    def leaves_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(unit_vectors), np.int32)
        stack = [(0, np.arange(len(unit_vectors)))]
        while stack:
            node, members = stack.pop()
            leaves[members] = node
            if children := self.children[node]:
                labels = (
                    unit_vectors[members]
                    @ self.centres[children.start : children.stop].T
                ).argmax(axis=1)
                stack += [
                    (children[i], members[labels == i]) for i in np.unique(labels)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order for a unit query vector.

        The search descends to a leaf, pushing unexplored branches onto a priority queue. It then
        resumes from the queued branch with the nearest centre.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                distances = -(self.centres[children.start : children.stop] @ query)
                (_, node), *unexplored = sorted(zip(distances.tolist(), children))
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node


def _k_means(
    unit_vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit centres of up to `k` non-empty clusters and each vector's cluster label."""
    initial_centres = []
    min_distances = np.full(len(unit_vectors), 2.0)
    while len(initial_centres) < k and min_distances.max() > 1e-12:
        initial_centres.append(
            unit_vectors[
                rng.choice(len(unit_vectors), p=min_distances / min_distances.sum())
            ]
        )
        min_distances = np.clip(
            1 - unit_vectors @ initial_centres[-1], 0, min_distances
        )
    centres = np.array(initial_centres)
    for _ in range(LLOYD_STEPS):
        membership = (unit_vectors @ centres.T).argmax(axis=1) == np.arange(
            len(centres)
        )[:, None]
        sums = membership @ unit_vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centres, where=norms > 0)
    nonempty_clusters, labels = np.unique(
        (unit_vectors @ centres.T).argmax(axis=1), return_inverse=True
    )
    return centres[nonempty_clusters], labels
