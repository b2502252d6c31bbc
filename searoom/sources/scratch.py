"""Scratch storage in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from searoom.sources.files import Files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Up to this size, aggregating in a single task is faster than shuffling.
ONE_TASK_BYTES = 8 << 20
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPED_SCRATCH_DIR: ContextVar[str | None] = ContextVar(
    "short_lived_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors share and which survives executor loss.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="searoom-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique default output path for a job. It is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data that is deleted when the application ends."""
    parent = _SCOPED_SCRATCH_DIR.get() or _application_folder(
        spark, get_shared_folder(spark)
    )
    return f"{parent}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running jobs don't accumulate it."""
    folder = new_scratch_path(spark)
    token = _SCOPED_SCRATCH_DIR.set(folder)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_DIR.reset(token)
        Files(spark).remove(folder)


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    return Files(spark).make_temporary_folder(parent, "searoom-scratch")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back.

    Use this for results that are read several times or built in a loop. The files survive executor
    loss, later reads can prune columns, and the optimiser gets accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    # Timestamps and coordinates have high cardinality; attempting dictionary encoding on them
    # takes a third of the write time.
    high_cardinality_cols = [
        name for name, dtype in df.dtypes if dtype in ("double", "timestamp_ntz")
    ]
    options = {
        f"parquet.enable.dictionary#{name}": False for name in high_cardinality_cols
    }
    df.write.options(**options).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def materialize_with_count(
    df: DataFrame, *agg_exprs: Column
) -> tuple[DataFrame, int, *tuple[Any, ...]]:
    """Materialize a DataFrame and return it with its row count and any extra aggregates.

    The aggregates are computed from the written files. An `Observation` would avoid that scan, but
    in Spark 4.1 it makes the session unserialisable, which breaks scoring with newly trained MLlib
    classifiers.
    """
    materialized_df = materialize(df)
    is_small = (
        Files(df.sparkSession).size(_MATERIALIZED_PATHS[materialized_df])
        <= ONE_TASK_BYTES
    )
    agg_input_df = materialized_df.coalesce(1) if is_small else materialized_df
    return materialized_df, *agg_input_df.agg(count("*"), *agg_exprs).first()


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a `materialize` result. It must not be read afterwards."""
    Files(materialized_df.sparkSession).remove(_MATERIALIZED_PATHS.pop(materialized_df))
