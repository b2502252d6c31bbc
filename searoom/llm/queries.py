"""Queries that run each operator on the tables in a data directory, with production settings.

The directory contains `documents`, `labels`, `embeddings` and `conversations`, each stored as
`<name>.parquet`. Tokenizer files are read from `tokenizer_dir`, falling back to the `TOKENIZER_DIR`
environment variable. Output is written to `output_dir`, falling back to a scratch directory that
lasts for the lifetime of the application.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, percentile_approx

from searoom.llm import quality, toxicity
from searoom.llm.chat import format_conversations
from searoom.llm.columns import text_bytes
from searoom.llm.exact_dedup import deduplicate_incremental
from searoom.llm.merge_dropout import encode_documents
from searoom.llm.neighbours import VectorIndex
from searoom.llm.packing import pack_by_powers_of_two
from searoom.llm.sharding import record_size, shuffle_into_shards
from searoom.llm.simhash import near_duplicate_groups
from searoom.llm.token_store import write_token_store
from searoom.llm.training import is_held_out
from searoom.sources.scratch import new_scratch_path
from searoom.sources.tables import table_path

N_SHARDS = 16
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"
QUERY_EVERY, N_NEIGHBOURS = 50, 5

# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve the path of a tokenizer file."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def train_toxicity_filter(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityFilter:
    """Train a toxicity filter on the labelled documents, excluding the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.fit_toxicity_filter(
        docs, _read_training_labels(spark, data_dir, "toxic")
    )


def train_quality_filter(spark: SparkSession, data_dir: str) -> quality.QualityFilter:
    """Train a quality filter on the labelled documents, excluding the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.fit_quality_filter(
        docs, _read_training_labels(spark, data_dir, "quality")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its language's threshold rejects it."""
    scored = train_toxicity_filter(spark, data_dir).judge(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _select_predictions(
        scored, toxicity.DEFAULT_THRESHOLD, "threshold", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score."""
    scored = train_quality_filter(spark, data_dir).judge(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _select_predictions(scored, quality.DEFAULT_THRESHOLD)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained for its text: the duplicate with the largest id.

    Historical documents take precedence over new ones, so the upper half of the ids is treated as
    the history.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    (median_id,) = docs.agg(percentile_approx("doc_id", 0.5)).first()
    return deduplicate_incremental(docs, col("doc_id") >= lit(median_id)).drop(
        "text_hash"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards and return each document's shard and slot."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return shuffle_into_shards(
        docs, output_dir or new_scratch_path(spark), N_SHARDS
    ).select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to a token store, read them back and return a checksum per document."""
    store = write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file(STORE_TOKENIZER, tokenizer_dir),
        output_dir or new_scratch_path(spark),
        STORE_END_ID,
    )
    return store.read_documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text that parses back to its turns, with a loss mask."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def dropout_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode documents as SentencePiece ids with merge dropout and flag whether they round-trip."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(docs, tokenizer_file(PIECE_MODEL, tokenizer_dir))


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as sequences with power-of-two lengths and return their metadata."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, output_dir, tokenizer_dir).drop("ids")


def pack_documents(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` and return the chunks. Each chunk fills its sequence, so `offset` is always 0."""
    path = output_dir or new_scratch_path(docs.sparkSession)
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    return pack_by_powers_of_two(docs, tokenizer_path, path, PACKING_END_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "ids",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return VectorIndex.build(vectors).search(query_vectors, N_NEIGHBOURS)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
