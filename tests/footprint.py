"""Measure the intermediate results written to the shared scratch directory."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from searoom.sources.scratch import new_scratch_path


@contextmanager
def stored_rows(spark: SparkSession) -> Iterator[Counter[Path]]:
    """Yield row counts per intermediate result written inside the block, populated on exit."""
    scratch_dir = Path(new_scratch_path(spark)).parent
    row_counts = Counter()
    existing_files = set(scratch_dir.glob("*/*.parquet"))
    yield row_counts
    for path in set(scratch_dir.glob("*/*.parquet")) - existing_files:
        row_counts[path.parent] += pq.read_metadata(path).num_rows
