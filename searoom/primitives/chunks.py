"""Run sequential track algorithms in parallel over chunks of bounded size.

Some algorithms depend on their own earlier results, which window functions cannot express. They run
in pandas, on *points*: at most one row per `mmsi` and `second`, with `latitude` and `longitude`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, floor, lit

from searoom.functions.times import epoch_seconds
from searoom.primitives.copies import spread
from searoom.primitives.joins import lookup_join, sized_lookup_join
from searoom.sources.scratch import materialize, materialize_with_count
from searoom.sources.tables import to_ddl
from searoom.units import HOUR_S

CHUNK_POINTS = 50_000
CHUNK_KEY = ["mmsi", "chunk"]
BATCH_POINTS = 200_000

Kernel = Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]


def assign_chunks(
    points: DataFrame, chunk_points: int = CHUNK_POINTS
) -> tuple[DataFrame, DataFrame]:
    """Assign a zero-based `chunk` per vessel, of whole hours and about `chunk_points` points.

    Returns the materialized points, with `second` in place of `ts`, and the keys of all chunks
    after each vessel's first. Most vessels fit into one chunk.
    """
    materialized = materialize(
        points.withColumn("second", epoch_seconds("ts")).drop("ts")
    )
    with_hour = materialized.withColumn("hour", floor(col("second") / HOUR_S))
    vessel_window = Window.partitionBy("mmsi")
    n_preceding = F.sum("count").over(vessel_window.orderBy("hour")) - col("count")
    later_hours, n_later_hours = materialize_with_count(
        with_hour.groupBy("mmsi", "hour")
        .count()
        .withColumn("filled", floor(n_preceding / chunk_points))
        .select(
            "mmsi",
            "hour",
            (dense_rank().over(vessel_window.orderBy("filled")) - 1).alias("chunk"),
        )
        .where(col("chunk") > 0)
    )
    chunked = sized_lookup_join(
        with_hour, later_hours, n_later_hours, ["mmsi", "hour"], "left"
    )
    return (
        chunked.fillna(0, ["chunk"]).drop("hour"),
        later_hours.select(*CHUNK_KEY).distinct(),
    )


def apply_to_chunks(chunked: DataFrame, kernel: Kernel, **added: str) -> DataFrame:
    """Apply `kernel` to batches of whole chunks; `added` maps its new columns to their types.

    The kernel receives concatenated chunks, each sorted by time, and a mask of their first rows.
    Batching chunks amortizes the fixed overhead of NumPy calls over many short tracks.
    """

    def process_partition(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _batch_whole_chunks(frames):
            key_changed = np.diff(batch[CHUNK_KEY].to_numpy(), axis=0).any(axis=1)
            yield kernel(batch, np.append(True, key_changed))

    sorted_points = spread(chunked, *CHUNK_KEY).sortWithinPartitions(
        *CHUNK_KEY, "second"
    )
    return sorted_points.mapInPandas(
        process_partition, to_ddl(dict(chunked.dtypes) | added)
    )


def _batch_whole_chunks(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Buffer sorted rows until `BATCH_POINTS` is reached, then yield at the next chunk boundary."""
    pending: list[pd.DataFrame] = []
    for frame in frames:
        if sum(map(len, pending)) >= BATCH_POINTS:
            is_same_chunk = (frame[CHUNK_KEY] == pending[-1][CHUNK_KEY].iloc[-1]).all(
                axis=1
            )
            if not is_same_chunk.all():
                yield pd.concat([*pending, frame[is_same_chunk]], ignore_index=True)
                pending = [frame[~is_same_chunk]]
                continue
        pending.append(frame)
    if pending:
        yield pd.concat(pending, ignore_index=True)


def scan_tracks(
    points: DataFrame, kernel: Kernel, chunk_points: int = CHUNK_POINTS, **added: str
) -> DataFrame:
    """Run an exact stateful scan over whole tracks, where the state is a few earlier points.

    `kernel` receives each chunk's points preceded by the previous chunk's state rows, flagged as
    `carried`. It returns all these rows with the `added` columns, and with `handed_on` true for
    those that make up the state at the end of the chunk.

    All chunks first run in parallel with empty state. Each later pass recomputes only the chunks
    whose input state has changed. The effect of the initial state fades quickly, so two passes
    usually suffice; in the worst case one more chunk per vessel converges with each pass.
    """
    chunked, later_chunks = assign_chunks(points, chunk_points)
    base_points = chunked.withColumn("carried", lit(False))

    def run_pass(chunks: DataFrame) -> DataFrame:
        return materialize(
            apply_to_chunks(chunks, kernel, handed_on="boolean", **added)
        )

    results = [run_pass(base_points)]
    state = base_points.limit(0)
    while not later_chunks.isEmpty():
        next_state = materialize(
            reduce(DataFrame.unionByName, results)
            .where("handed_on")
            .withColumns({"chunk": col("chunk") + 1, "carried": lit(True)})
            .join(later_chunks, CHUNK_KEY, "left_semi")
            .select(*base_points.columns)
        )
        state_counts = (
            next_state.unionByName(state).groupBy(*CHUNK_KEY, "second").count()
        )
        stale_chunks = materialize(
            state_counts.where(col("count") == 1).select(*CHUNK_KEY).distinct()
        )
        if stale_chunks.isEmpty():
            break
        state = next_state
        rerun_points = lookup_join(
            base_points.unionByName(state), stale_chunks, CHUNK_KEY, "left_semi"
        )
        results = [
            lookup_join(
                reduce(DataFrame.unionByName, results),
                stale_chunks,
                CHUNK_KEY,
                "left_anti",
            ),
            run_pass(rerun_points),
        ]
    scanned = reduce(DataFrame.unionByName, results)
    return scanned.where(~col("carried")).drop("carried", "handed_on")
