"""Readers for daily position report CSVs. Fields are parsed by index; bad lines never fail a read."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring_index,
    trim,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from searoom.functions.columns import evaluate_once, parse_number
from searoom.primitives.joins import lookup_join
from searoom.sources.scratch import materialize
from searoom.sources.tables import REPORT_FIELDS

log = logging.getLogger(__name__)

# Header row of a daily file. Its columns map to `REPORT_FIELDS`, in order.
HEADER = (
    "# Timestamp,Type of mobile,MMSI,Latitude,Longitude,Navigational status,ROT,SOG,COG,Heading,"
    "IMO,Callsign,Name,Ship type"
)
MAX_NAMES_SHOWN = 5
_PARTITION_PREFIX = "file_name="
# Matches a comma and the field after it. An unclosed quote is treated as a literal character.
_FIELD_PATTERN = ',((?:[^,"]++|"[^"]*+"|")*+)'


class PositionFiles:
    """The input files matching a path or glob. Raises `FileNotFoundError` if there are none."""

    def __init__(self, spark: SparkSession, pattern: str) -> None:
        try:
            self.lines = spark.read.text(pattern, recursiveFileLookup=True)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise FileNotFoundError(f"no input file matches {pattern}") from error
        self.names = sorted(
            {_file_name_from_uri(uri) for uri in self.lines.inputFiles()}
        )
        if not self.names:
            raise FileNotFoundError(f"no input file matches {pattern}")
        log.info(
            "%d files matched, first %s",
            len(self.names),
            ", ".join(self.names[:MAX_NAMES_SHOWN]),
        )

    def reports(self, null_tokens: Sequence[str] = ()) -> DataFrame:
        """Return typed rows with their `file_name`, skipping blank lines and each file's first line.

        Fields that are missing, unparseable or in `null_tokens` become null, and extra fields are
        ignored.
        """
        return _parse_scanned_lines(self.lines, null_tokens)


def read_position_files(
    spark: SparkSession, pattern: str, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Read reports from a file, directory or glob pattern; see `PositionFiles`."""
    return PositionFiles(spark, pattern).reports(null_tokens)


def stream_position_files(reader: DataStreamReader, pattern: str) -> DataFrame:
    """Stream reports from files as they arrive, parsed as in `read_position_files`."""
    return _parse_scanned_lines(reader.text(pattern, recursiveFileLookup=True))


def read_numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read raw lines from the matching files as `file_name`, 1-based `line_no` and `line_text`.

    Large files are still read in parallel. Each task numbers its own block, and block offsets are
    then derived from the per-block line counts.
    """
    block_keys = ["path", "block_start"]
    lines = materialize(
        PositionFiles(spark, pattern).lines.select(
            _file_name(),
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    running_count = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("block_start")
    )
    offsets = (
        lines.groupBy(*block_keys)
        .agg(count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .select(*block_keys, (running_count - col("last_serial")).alias("offset"))
    )
    line_no = (col("serial") + col("offset")).alias("line_no")
    return lookup_join(lines, offsets, block_keys).select(
        "file_name", line_no, "line_text"
    )


def parse_lines(lines: DataFrame, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Parse each non-blank `line_text`, adding typed fields and `is_short` (too few fields).

    All readers in the library share this parser. Commas inside double quotes are not delimiters,
    and there is no limit on line length.
    """
    line = col("line_text")
    n_fields = len(REPORT_FIELDS)
    regex_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    fields = when(line.contains('"'), regex_fields).otherwise(
        split(line, ",", n_fields + 1)
    )
    tokenized = lines.filter(trim(line) != "").select(
        "*", evaluate_once(fields.alias("fields"))
    )
    raw_fields = tokenized.select(
        *lines.columns,
        (size("fields") < n_fields).alias("is_short"),
        *(_field_text(index).alias(name) for index, name in enumerate(REPORT_FIELDS)),
    )
    if null_tokens:
        raw_fields = raw_fields.replace(list(null_tokens), None, list(REPORT_FIELDS))
    return _cast_fields(raw_fields)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize column names from a CSV header: remove `# ` and replace spaces with underscores."""
    return df.toDF(*("_".join(name.replace("# ", "").split()) for name in df.columns))


def _parse_scanned_lines(
    raw_lines: DataFrame, null_tokens: Sequence[str] = ()
) -> DataFrame:
    lines = raw_lines.filter(~_is_first_line()).select(
        _file_name(), col("value").alias("line_text")
    )
    return parse_lines(lines, null_tokens).drop("line_text", "is_short")


def _is_first_line() -> Column:
    """Flag the first line of each file. Must be applied directly to a text scan.

    Spark's header option skips the first non-blank line, and the scan has no line numbers. However,
    a task reads lines in order, so the first line is the one that starts a file's first block. Only
    a block ID is sent to the Python UDF to detect this; the line text stays in the JVM.
    """

    @arrow_udf("boolean")
    def is_block_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = 0
        for batch in batches:
            block_ids = np.append(previous_id, batch.to_numpy())
            yield pa.array((block_ids[1:] != block_ids[:-1]) & (block_ids[1:] != 0))
            previous_id = block_ids[-1]

    path_hash = xxhash64("_metadata.file_path").bitwiseOR(1)
    block_id = when(col("_metadata.file_block_start") == 0, path_hash).otherwise(0)
    return is_block_start.asNondeterministic()(block_id)


def _field_text(index: int) -> Column:
    """Return `fields[index]` without its enclosing quotes, or null if it is missing or empty."""
    field = f"get(fields, {index})"
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(f"""nullif(if({field} like '"%"', {unquoted}, {field}), '')""")


def _cast_fields(df: DataFrame) -> DataFrame:
    """Cast numeric fields. Those checked by rules are parsed once, the others only when used."""
    validated_cols = ("latitude", "longitude", "sog", "cog")
    mmsi = col("mmsi").try_cast("bigint").alias("mmsi")
    parsed = evaluate_once(
        mmsi, *(parse_number(name).alias(name) for name in validated_cols)
    )
    return (
        df.select(*df.drop("mmsi", *validated_cols).columns, parsed)
        .withColumns({name: parse_number(name) for name in ("rot", "heading")})
        .select(*df.columns)
    )


def _file_name() -> Column:
    """Return the source file name, or the `file_name=<name>` partition value for part files."""
    path_suffix = substring_index("_metadata.file_path", "/", -2)
    encoded_name = substr(
        substring_index(path_suffix, "/", 1), lit(len(_PARTITION_PREFIX) + 1)
    )
    # Partition values are percent-encoded twice: once in the directory name and again in the URI.
    partition_value = when(
        path_suffix.startswith(_PARTITION_PREFIX), _percent_decode(encoded_name)
    )
    return _percent_decode(coalesce(partition_value, "_metadata.file_name")).alias(
        "file_name"
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _file_name_from_uri(uri: str) -> str:
    """Extract the source file name from a URI, using the same rules as `_file_name`."""
    parent_dir, name = map(unquote, uri.split("/")[-2:])
    is_part_file = parent_dir.startswith(_PARTITION_PREFIX)
    return unquote(parent_dir.removeprefix(_PARTITION_PREFIX)) if is_part_file else name
