"""Shared fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from searoom.session import session_builder, temporary_options
from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")

# Tests run many short jobs, so the optimising JIT compiler and the safer default process launch
# mechanism aren't worth their overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local SparkSession in an unusual time zone to expose time zone dependencies."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.sql.leafNodeDefaultParallelism", "2")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .getOrCreate()
    )
    yield session
    session.stop()


def get_sample_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under `TEST_DATA_DIR`."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of a small dataset covering one month of traffic."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path of a month of data with enough vessels and incidents to evaluate models."""
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path of a small dataset with nulls, duplicates, corrupt fields and edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that small inputs span multiple batches."""
    with temporary_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        yield
