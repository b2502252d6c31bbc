"""Persisted table of clean positions that lets searches skip the cleaning step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from searoom.operators.cleaning import REPORT_COLUMNS, with_buckets
from searoom.primitives.copies import count_copies_within_batches, expand_copies
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.sources.stored_table import StoredTable


class CleanStore:
    """One row per clean report, with its grid cell and minute, partitioned by report date."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._table = StoredTable(spark, table_dir, partition_by="report_date")

    @property
    def exists(self) -> bool:
        """Whether the table exists in storage."""
        return self._table.exists

    def replace(self, clean: DataFrame, settings: Settings = DEFAULTS) -> None:
        """Overwrite the table with `clean`, expanding duplicate counts into individual rows."""
        bucketed = expand_copies(with_buckets(clean, settings))
        self._table.replace(bucketed.withColumn("report_date", to_date("ts")))

    def rows(self) -> DataFrame:
        """Return the stored rows without the partition column."""
        return self._table.read().drop("report_date")

    def counted(self) -> DataFrame:
        """Return the stored rows with duplicate counts, in the `clean_positions` output schema.

        Duplicates are stored contiguously, so they can be recounted without a shuffle.
        """
        return materialize(
            count_copies_within_batches(self.rows().select(*REPORT_COLUMNS))
        )
