"""Arithmetic on `timestamp_ntz` values that is independent of the session time zone.

Spark's `unix_timestamp`, `timestampdiff`, `date_trunc` and `date_format` first convert such values
to session-local timestamps, so results vary by time zone and around daylight-saving transitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, floor, lit, substring_index, when

from searoom.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)

# Regexes for the timestamp formats: dd/MM/yyyy HH:mm:ss in reports, yyyy-MM-dd HH:mm:ss in results.
_REPORT_TIME_PATTERN = r"\A\d\d/\d\d/\d{4} \d\d:\d\d:\d\d\z"
_RESULT_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def timestamp_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return expr(f"timestamp_ntz'{value.isoformat(sep=' ')}'")


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal to add to or subtract from a timestamp."""
    return expr(f"interval {int(seconds)} seconds")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since 1970-01-01 00:00:00."""
    return seconds_between(timestamp_literal(EPOCH), ts)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert whole seconds since 1970-01-01 00:00:00 to a timestamp."""
    return timestamp_literal(EPOCH) + as_column(seconds).cast("interval second")


def time_bucket(ts: ColumnOrName, bucket_size_s: int) -> Column:
    """Return the index of the time bucket containing a timestamp, counted from the epoch."""
    return floor(epoch_seconds(ts) / bucket_size_s)


def bucket_start(bucket: ColumnOrName, bucket_size_s: int) -> Column:
    """Return the start timestamp for a bucket index."""
    return from_epoch_seconds(as_column(bucket) * bucket_size_s)


def floor_time(ts: ColumnOrName, bucket_size_s: int) -> Column:
    """Round a timestamp down to the start of its bucket."""
    return bucket_start(time_bucket(ts, bucket_size_s), bucket_size_s)


def parse_report_time(text: ColumnOrName) -> Column:
    """Strictly parse dd/MM/yyyy HH:mm:ss, returning null for other formats or invalid dates."""
    text = as_column(text)
    # Slicing bytes is much faster than slicing characters, and equivalent for this ASCII format.
    text_bytes = text.cast("binary")
    dash = lit(b"-")
    day = text_bytes.substr(1, 2)
    month = text_bytes.substr(4, 2)
    year = text_bytes.substr(7, 4)
    iso = concat(year, dash, month, dash, day, text_bytes.substr(11, 9))
    return when(
        text.rlike(_REPORT_TIME_PATTERN), iso.cast("string").try_cast("timestamp_ntz")
    )


def parse_result_time(text: ColumnOrName) -> Column:
    """Strictly parse yyyy-MM-dd HH:mm:ss, returning null for other formats or invalid dates."""
    text = as_column(text)
    return when(text.rlike(_RESULT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_result_time(ts: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return substring_index(as_column(ts).cast("string"), ".", 1)
