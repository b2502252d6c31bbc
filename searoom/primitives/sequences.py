"""Skew-resistant window operations that avoid sending all rows of a key to one task.

A window partitioned only by vessel would sort the busiest vessel's whole month in a single task.
These functions partition by key and time slice instead, and handle slice boundaries in a step that
processes only one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from searoom.functions.times import epoch_seconds, interval_seconds, time_bucket
from searoom.sources.scratch import materialize
from searoom.units import DAY_S, HOUR_S

Merge = Callable[[str], Column]


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    following: bool = False,
    slice_s: int = HOUR_S,
) -> DataFrame:
    """Add a `previous` struct, and optionally `following`, with the adjacent row's `columns`.

    `order_by` must start with a timestamp and have no ties within a key. There is no limit on the
    time gap; a neighbour is null only for a key's first or last row.

    Each slice is padded with the last row of the key's previous slice and the first row of its
    next, so a single window over the rows is enough. The input is scanned twice; if it comes from a
    shuffle, Spark reuses that shuffle.
    """
    directions = {"previous": (1, F.max)} | (
        {"following": (-1, F.min)} if following else {}
    )
    sliced = df.withColumn("_slice", time_bucket(order_by[0], slice_s))
    row_struct = struct(*dict.fromkeys([*order_by, *df.columns]))
    boundary_rows = sliced.groupBy(*keys, "_slice").agg(
        *(
            agg_func(row_struct).alias(name)
            for name, (_, agg_func) in directions.items()
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    adjacent_rows = array(
        *(
            lag(name, offset).over(key_window)
            for name, (offset, _) in directions.items()
        )
    )
    padding_rows = boundary_rows.select("_slice", adjacent_rows.alias("_lent")).select(
        "_slice", inline(array_compact("_lent")), lit(False).alias("_at_home")
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    neighbours = {
        name: adjacent(order_by[0], columns, offset, slice_window)
        for name, (offset, _) in directions.items()
    }
    return (
        sliced.withColumn("_at_home", lit(True))
        .unionByName(padding_rows)
        .withColumns(neighbours)
        .filter("_at_home")
        .drop("_slice", "_at_home")
    )


def adjacent(
    ts_col: str, columns: Sequence[str], offset: int, window: WindowSpec
) -> Column:
    """Return `lag_struct`, or null if no row exists at `offset` (the lagged `ts_col` is null)."""
    return when(
        lag(ts_col, offset).over(window).isNotNull(),
        lag_struct(columns, offset, window),
    )


def lag_struct(columns: Sequence[str], offset: int, window: WindowSpec) -> Column:
    """Return a struct of `columns` lagged by `offset` rows.

    Columns are lagged individually because lagging a struct would shuffle them twice.
    """
    return struct(*(lag(name, offset).over(window).alias(name) for name in columns))


def with_near_neighbours(
    points: DataFrame, columns: Sequence[str], max_gap_s: int, following: bool = False
) -> DataFrame:
    """Add neighbours like `with_neighbours`, but null if they are more than `max_gap_s` away.

    Expects one row per `mmsi` and `ts`. The gap limit allows a single pass with overlapping slices.
    """
    slice_window = Window.partitionBy("mmsi", "slice").orderBy("ts")

    def get_neighbour(offset: int) -> Column:
        within_gap = F.abs(
            col("ts") - lag("ts", offset).over(slice_window)
        ) <= interval_seconds(max_gap_s)
        return when(within_gap, lag_struct(["ts", *columns], offset, slice_window))

    neighbours = {"previous": get_neighbour(1)} | (
        {"following": get_neighbour(-1)} if following else {}
    )
    sliced = assign_overlapping_slices(
        points, DAY_S, max_gap_s, max_gap_s if following else 0
    )
    return sliced.withColumns(neighbours).filter("at_home").drop("slice", "at_home")


def assign_overlapping_slices(
    df: DataFrame, slice_s: int, lookback_s: int, lookahead_s: int = 0
) -> DataFrame:
    """Assign rows to a time `slice`, padded with copies of the rows just before and after it.

    `at_home` is false for the copies, which only provide context and should be dropped afterwards.
    """
    epoch_s = col("_second")
    slices = sequence(
        floor((epoch_s - lookahead_s) / slice_s),
        floor((epoch_s + lookback_s) / slice_s),
    )
    return (
        df.withColumn("_second", epoch_seconds("ts"))
        .withColumn("slice", explode(slices))
        .withColumn("at_home", col("slice") == floor(epoch_s / slice_s))
        .drop("_second")
    )


def with_running_count(
    df: DataFrame, keys: Sequence[str], ts_col: str, condition: Column, name: str
) -> DataFrame:
    """Add a running count per key of rows matching `condition`, including the current row.

    `ts_col` must be unique within a key.
    """
    slice_keys = [*keys, "_slice"]
    sliced = materialize(
        df.withColumns(
            {"_slice": time_bucket(ts_col, DAY_S), "_one": condition.cast("bigint")}
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum("_one").alias("_n"))
        .select(
            *slice_keys, (F.sum("_n").over(key_window) - col("_n")).alias("_before")
        )
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(ts_col)
    return (
        sliced.join(offsets, slice_keys)
        .withColumn(
            name, (col("_before") + F.sum("_one").over(slice_window)).cast("int")
        )
        .drop("_slice", "_one", "_before")
    )


def build_session_blocks(
    spans: DataFrame,
    keys: Sequence[str],
    gap_s: int,
    measures: Mapping[str, Merge] | None = None,
) -> DataFrame:
    """Aggregate spans (`start_ts`, `end_ts`) per time `block` and assign each block a `session_no`.

    A new session begins when a span starts more than `gap_s` after all earlier ones have ended.
    Blocks are `gap_s` long, so spans that start in the same block share a session and can be
    aggregated before the shuffle. The window processes at most one row per key and block,
    regardless of the number of spans.
    """
    key_window = Window.partitionBy(*keys).orderBy("block")
    prev_max_end = F.max("end_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("start_ts") > prev_max_end + interval_seconds(gap_s), lit(True)
    )
    return (
        spans.groupBy(*keys, time_bucket("start_ts", gap_s).alias("block"))
        .agg(*_build_merge_exprs(measures))
        .withColumn("session_no", count_if(is_new_session).over(key_window).cast("int"))
    )


def sessionize(
    spans: DataFrame,
    keys: Sequence[str],
    gap_s: int,
    measures: Mapping[str, Merge] | None = None,
) -> DataFrame:
    """Return one row per session: keys, 1-based `session_no`, `start_ts`, `end_ts` and measures.

    `measures` maps columns to functions that support re-aggregation, such as `min`, `max` or `sum`.
    """
    blocks = build_session_blocks(spans, keys, gap_s, measures)
    return blocks.groupBy(*keys, "session_no").agg(*_build_merge_exprs(measures))


def as_span(ts_col: str) -> tuple[Column, Column]:
    """Convert a timestamp to the `start_ts` and `end_ts` of a zero-length span."""
    return col(ts_col).alias("start_ts"), col(ts_col).alias("end_ts")


def _build_merge_exprs(measures: Mapping[str, Merge] | None) -> list[Column]:
    agg_funcs = {"start_ts": F.min, "end_ts": F.max, **(measures or {})}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
