"""End-to-end tests for the corpus pipeline stages."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from searoom.llm.queries import read_corpus_table
from searoom.sources.scratch import materialize
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    read_sample_rows,
)

TOXIC, JUNK, COPY, NEAR_COPY = range(-4, 0)


def get_doc_ids_by_stage(spark, docs_df, data_dir) -> dict[str, set]:
    """Run the stages in order and return each stage's output document IDs."""
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = {
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        }
    return ids_by_stage


def test_each_stage_removes_injected_case_and_keeps_clean_documents(
    spark, large_sample_dir
):
    texts = dict(read_sample_rows(large_sample_dir, "documents", "doc_id", "text"))
    labels = read_sample_rows(large_sample_dir, "labels", "doc_id", "quality", "toxic")
    clean_docs = {
        doc_id: texts[doc_id]
        for doc_id, quality, toxic in labels[:600]
        if quality and not toxic
    }
    base_text = max(clean_docs.values(), key=len)
    # The injected texts are synthetic; the first is deliberately toxic and the second low quality.
    injected_docs = {
        TOXIC: f"{base_text} you stupid worthless idiot",
        JUNK: " | ".join(base_text.split()),
        COPY: base_text[:1].swapcase() + base_text[1:],
        NEAR_COPY: base_text.replace("\n", " \n", 1),
    }
    ids_by_stage = get_doc_ids_by_stage(
        spark,
        make_documents_df(spark, list((clean_docs | injected_docs).items())),
        large_sample_dir,
    )
    remaining_ids = [
        sorted(doc_ids & set(injected_docs)) for doc_ids in ids_by_stage.values()
    ]
    assert remaining_ids == [
        [JUNK, COPY, NEAR_COPY],
        [COPY, NEAR_COPY],
        [NEAR_COPY],
        [NEAR_COPY],
        [NEAR_COPY],
    ]
    assert base_text not in {
        clean_docs.get(doc_id) for doc_id in ids_by_stage["simhash_dedup"]
    }
    assert len(ids_by_stage["quality"] & set(clean_docs)) >= 0.97 * len(clean_docs)
    assert ids_by_stage["packing"] == ids_by_stage["simhash_dedup"]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_unlabelled_corpus_is_only_deduplicated_and_packed(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    first_sequences_df = corpus_pipeline.run(spark, str(tmp_path)).filter(
        col("start") == 0
    )
    expected = collect_sorted_rows(
        read_corpus_table(spark, str(tmp_path), "documents"), "doc_id"
    )
    for doc_id in (1, 3, 4, 12) if rows else ():
        expected.remove((doc_id,))
    assert collect_sorted_rows(first_sequences_df, "doc_id") == expected
