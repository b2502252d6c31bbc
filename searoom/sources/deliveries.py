"""Helpers for daily file feeds and for replaying an archived table as a feed.

Replay leaves rows unchanged. It is used to backfill incremental and streaming jobs from an archive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from searoom.primitives.copies import spread
from searoom.sources.position_csv import HEADER

LINES_PER_PART = 1_000_000


def list_file_dates(reports: DataFrame) -> list[date]:
    """Return the distinct file dates, oldest first."""
    return sorted(
        row.file_date for row in reports.select("file_date").distinct().collect()
    )


def filter_by_file_dates(reports: DataFrame, file_dates: Sequence[date]) -> DataFrame:
    """Return the reports delivered on the given dates."""
    return reports.filter(col("file_date").isin(list(file_dates)))


def split_by_file_date(
    reports: DataFrame, n_batches: int, max_rows: float = math.inf
) -> list[DataFrame]:
    """Split reports into batches of consecutive file dates, oldest first.

    Dates are divided among `n_batches` batches, or more if a multi-day batch would exceed
    `max_rows`. A single date is never split.
    """
    row_counts = dict(reports.groupBy("file_date").count().collect())
    max_days = math.ceil(len(row_counts) / n_batches)
    batches = []
    for day in sorted(row_counts):
        if (
            batches
            and len(batches[-1]) < max_days
            and sum(map(row_counts.get, [*batches[-1], day])) <= max_rows
        ):
            batches[-1].append(day)
        else:
            batches.append([day])
    return [
        reports.filter(col("file_date").between(batch[0], batch[-1]))
        for batch in batches
    ] or [reports]


def split_by_file(lines: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split numbered lines into `n_batches` unordered batches of whole files, by file name hash."""
    batch_id = pmod(xxhash64("file_name"), lit(n_batches))
    return [lines.filter(batch_id == index) for index in range(n_batches)]


def deliver_reports(reports: DataFrame, feed_dir: str) -> None:
    """Append reports to a feed directory as Parquet files."""
    reports.write.mode("append").parquet(feed_dir)


def deliver_csv_files(
    lines: DataFrame, feed_dir: str, lines_per_piece: int = LINES_PER_PART
) -> None:
    """Rebuild CSV files from archived, numbered lines and append them to a feed directory.

    Each file is written as part files under `file_name=<name>`, so large files are written in
    parallel. The first part starts with the file's original first line, the others with `HEADER`.
    """
    partition_cols = ["piece", "file_name"]
    parts = lines.withColumn("piece", floor(col("line_no") / lines_per_piece))
    original_header = F.max(when(col("line_no") == 1, col("line_text")))
    headers = parts.groupBy(*partition_cols).agg(
        coalesce(original_header, lit(HEADER)).alias("line_text")
    )
    output_lines = parts.filter(col("line_no") != 1).unionByName(
        headers, allowMissingColumns=True
    )
    (
        spread(output_lines, *partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("line_no"))
        .select(*partition_cols, "line_text")
        .write.mode("append")
        .partitionBy(*partition_cols)
        .text(feed_dir)
    )
