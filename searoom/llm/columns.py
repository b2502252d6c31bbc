"""Column expressions shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8


def document_id() -> Column:
    """Return `doc_id` cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return `text` cast to binary, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(name), lit("")).alias(name)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name
