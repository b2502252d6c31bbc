"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from searoom.primitives.joins import broadcast_if_small
from searoom.sources.scratch import materialize_with_count, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`source`, `target`) with its `component` ID, a member node.

    Nodes may be of any orderable type; an isolated node can be given as a self-loop.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). In each pass every node merges into a nearby node with a lower random rank,
    which shrinks the graph by a constant factor regardless of topology. Long chains thus take a
    logarithmic number of passes, and a hub's neighbours are aggregated before the shuffle.
    """
    mappings: list[DataFrame] = []
    edges, n_edges = materialize_with_count(edges.select("source", "target"))
    while n_edges or not mappings:
        representatives, n_nodes = materialize_with_count(
            _find_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        prev_edges = edges
        edges, n_edges = materialize_with_count(
            _contract_edges(prev_edges, broadcast_if_small(representatives, n_nodes))
        )
        release(prev_edges)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        later_labels = labels.toDF("leader", "later_leader")
        labels = mapping.join(later_labels, "leader", "left").select(
            "node", coalesce("later_leader", "leader").alias("leader")
        )
    return labels.withColumnRenamed("leader", "component")


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node connected to it within any one batch of edges.

    This covers at least its direct neighbours. Following edges transitively within each Arrow
    batch needs no shuffle and reduces the number of passes.
    """

    def random_rank(node_col: str) -> Column:
        # Include the node as a tie-breaker so that ranks are unique.
        return to_json(
            struct(xxhash64(node_col, lit(seed)), col(node_col).alias("node"))
        )

    def find_local_representatives(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pa.concat_arrays(batch.columns[:2])
            ranks = pa.concat_arrays(batch.columns[2:])
            _, first_idx, node_ids = np.unique(
                ranks.tolist(), return_index=True, return_inverse=True
            )
            root_idx = first_idx[_min_connected_nodes(node_ids.reshape(2, -1))]
            columns = {
                "node": nodes.take(first_idx),
                "leader": nodes.take(root_idx),
                "lot": ranks.take(root_idx),
            }
            yield pa.record_batch(columns)

    ranked_edges = edges.select(
        "source", "target", random_rank("source"), random_rank("target")
    )
    schema = ranked_edges.toDF("node", "leader", "lot", "unused").schema[:3]
    candidates = ranked_edges.mapInArrow(find_local_representatives, schema)
    return candidates.groupBy("node").agg(min_by("leader", "lot").alias("leader"))


def _min_connected_nodes(edges: np.ndarray) -> np.ndarray:
    """Return the minimum ID in each node's component, for a 2 x N edge array of zero-based IDs."""
    roots = np.arange(edges.max() + 1)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    endpoint_cols = ("source_leader", "target_leader")
    return (
        edges.join(representatives.toDF("source", endpoint_cols[0]), "source")
        .join(representatives.toDF("target", endpoint_cols[1]), "target")
        .select(
            least(*endpoint_cols).alias("source"),
            greatest(*endpoint_cols).alias("target"),
        )
        .filter(col("source") != col("target"))
        .distinct()
    )
