"""Ingest and validate CSV files, routing every data line to the reports or quarantine table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when

from searoom.functions import rules
from searoom.functions.columns import first_failed_rule
from searoom.operators.cleaning import parse_reports
from searoom.primitives.joins import lookup_join
from searoom.settings import DEFAULTS, Settings
from searoom.sources.position_csv import parse_lines, read_numbered_lines
from searoom.sources.scratch import materialize
from searoom.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
# Maps each validity rule to the outcome recorded for lines that fail it.
REJECTION_REASONS = {
    "timestamp": "bad_timestamp",
    "required_fields": "missing_field",
    "month": "outside_month",
    "mmsi_format": "bad_mmsi",
    "mobile_class": "not_a_vessel",
}


def validate_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse the data lines into typed columns and add the validation `outcome`."""
    checks = {"short_line": ~col("is_short")}
    checks |= {
        REJECTION_REASONS[name]: rule
        for name, rule in rules.validity_rules(settings).items()
    }
    outcome = coalesce(first_failed_rule(checks), lit(ACCEPTED))
    parsed = parse_reports(parse_lines(lines.filter(col("line_no") != 1)))
    return parsed.withColumn("outcome", outcome).drop("is_short")


def count_lines(validated: DataFrame) -> DataFrame:
    """Return the line count and first line number for each file and outcome."""
    return validated.groupBy("file_name", "outcome").agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


class Ingest:
    """Idempotent loader for `reports` (partitioned by report date), `quarantine` and `ledger`.

    The tables share one folder. A load is committed once the ledger lists its files, which later
    loads skip. The next load overwrites any uncommitted writes, so retries create no duplicates.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.reports = StoredTable(
            spark, f"{folder}/reports", partition_by="report_date"
        )
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self.ledger = StoredTable(spark, f"{folder}/ledger")
        self._spark = spark
        self._settings = settings

    def load_files(self, pattern: str) -> None:
        """Load the CSV files that match a pattern."""
        self.load_lines(read_numbered_lines(self._spark, pattern))

    def load_lines(self, lines: DataFrame) -> None:
        """Load complete files from a DataFrame of numbered lines."""
        if self.ledger.exists:
            loaded_files = self.ledger.read().select("file_name").distinct()
            lines = lookup_join(lines, loaded_files, ["file_name"], "left_anti")
        is_accepted = col("outcome") == ACCEPTED
        validated = materialize(
            validate_lines(lines, self._settings)
            .withColumn("line_text", when(~is_accepted, col("line_text")))
            .withColumn("report_date", to_date("ts"))
        )
        outputs = {
            self.reports: validated.filter(is_accepted).drop(
                "line_text", "outcome", "ts_text"
            ),
            self.quarantine: validated.filter(~is_accepted).select(
                *lines.columns, "outcome"
            ),
            self.ledger: count_lines(validated),
        }
        load_no = self.ledger.progress.get("load_no", 0) + 1
        for table, df in outputs.items():
            if table.progress.get("load_no") == load_no:
                table.replace_last_write(df)
            else:
                table.append(df, load_no=load_no)
        log.info("load %d is complete", load_no)

    def account(self) -> DataFrame:
        """Return the ledger: line counts by outcome for every file loaded so far."""
        return self.ledger.read()
