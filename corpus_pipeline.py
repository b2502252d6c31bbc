"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Every stage takes a session, the previous stage's output and the data directory, which holds the
labelled documents used to train the two classifiers. All stages but the last return a subset of
their input rows with the same schema. Null text is treated as empty, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searoom.llm import queries
from searoom.llm.exact_dedup import drop_exact_copies
from searoom.llm.simhash import drop_near_copies
from searoom.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return queries.train_toxicity_filter(spark, sf_dir).keep_clean(docs)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below 0.3."""
    return queries.train_quality_filter(spark, sf_dir).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including identical rows, keeping the row with the largest doc id."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc id in each cluster of SimHash near-duplicates."""
    return drop_near_copies(docs, shingle_words=3, max_distance=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences whose lengths are powers of two."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each to shared Parquet storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
