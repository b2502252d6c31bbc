"""Builders for small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from searoom.sources.tables import table_path
from tests.builders import make_df

Document = tuple[int | None, str | None]

SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "tö", "vé", "zu", "an", "el")
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score threshold language rejected label size count key row listed digest shard slot lane "
    "value task bucket record start length ids kept text_hash position component_id"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of one to four syllables, with some punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_documents(long_doc_words: int = 40_000) -> list[Document]:
    """Build documents with nulls, empty and very long texts, unusual characters and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (4, "One"),
        (5, "oNE"),
        (6, "two words"),
        (7, "ÉCOLE Straße İstanbul ΟΔΟΣ é. 北京　大学 \U0001f9ff  x\x00y\x1f z"),
        (8, "école straße"),
        (9, "It's  we'll   1234,5 <|endoftext|>, </s> ...\n\n  end.  "),
        (10, generate_text(10, long_doc_words)),
        (11, "a" * 3000),
        (12, generate_text(12, 50)),
        (12, generate_text(12, 50)),
        (13, generate_text(13, 50)),
        (13, generate_text(14, 50)),
        (None, generate_text(15, 50)),
        (None, generate_text(16, 50)),
        (-(2**62), generate_text(17, 50)),
    ]


def make_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Build a documents DataFrame with a null `lang` and extra columns to test name collisions."""
    extra_columns = {
        name: lit(f"own {name}") for name in (*CONFLICTING_COLUMN_NAMES, "a b")
    }
    df = make_df(spark, rows, "doc_id long, text string")
    return df.withColumns({"lang": lit(None).cast("string"), **extra_columns})


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table_name))
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort tuples in the same order as `collect_sorted_rows`, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
