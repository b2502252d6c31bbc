"""SparkSession configuration tuned for these jobs. The library also works with any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
OPTIONS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every expression doubles the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Job steps share more generated code than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Splitting join partitions skewed by a busy vessel is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_OPTIONS_LOCK = RLock()


def session_builder() -> SparkSession.Builder:
    """Return a builder with `OPTIONS`. The deployment sets master, memory and shuffle partitions."""
    return SparkSession.builder.appName("searoom").config(map=OPTIONS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, or the number of cores if it is unset in local mode."""
    sc = spark.sparkContext
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None and sc.master.startswith(
        "local"
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def temporary_options(
    spark: SparkSession, options: Mapping[str, int | str]
) -> Iterator[None]:
    """Override session options within a `with` block and restore them on exit."""
    with _OPTIONS_LOCK:
        original_options = {name: spark.conf.get(name, None) for name in options}
        try:
            for name, value in options.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_options.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
