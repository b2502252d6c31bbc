"""Tests for the toxicity and quality filters, evaluated on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from searoom.llm import quality, queries, text_blocks, text_cnn, toxicity
from searoom.llm.text_cnn import CnnSettings, TextCnn
from searoom.llm.toxicity import (
    ToxicityFilter,
    calibrate_thresholds,
    fit_toxicity_filter,
)
from searoom.llm.training import Sample, SampleBounds, draw_balanced_sample
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

# Made-up placeholder words for insults.
INSULTS = ("grobble", "snarfy", "blight")
LABELS_SCHEMA = "doc_id long, label int"


def make_text_with_phrase(seed: int, phrase: str) -> str:
    words = generate_text(seed, 60).split(" ")
    words.insert(random.Random(seed).randrange(len(words)), phrase)
    return " ".join(words)


def make_toxicity_dataset(seeds: range) -> tuple[list[str], np.ndarray]:
    texts = [
        make_text_with_phrase(seed, INSULTS[seed % 3] if seed % 4 == 0 else "")
        for seed in seeds
    ]
    return texts, (np.array(seeds) % 4 == 0).astype(int)


def make_quality_dataset(seeds: range) -> tuple[list[str], np.ndarray]:
    corruptions = {
        0: lambda text: text.upper().replace(" ", "!! "),
        1: lambda text: text.replace(" ", " | "),
        2: lambda text: " ".join([text.split()[0]] * 60),
    }
    texts = [corruptions.get(seed % 8, str)(generate_text(seed, 60)) for seed in seeds]
    return texts, (np.array(seeds) % 8 > 2).astype(int)


@pytest.fixture(scope="module")
def network():
    return TextCnn(*make_toxicity_dataset(range(400)), CnnSettings())


@pytest.fixture(scope="module")
def quality_filter():
    return quality.train(
        Sample([], *make_quality_dataset(range(300))), quality.SubwordSettings()
    )


def test_cnn_detects_single_insult_anywhere_in_long_text(network):
    texts, labels = make_toxicity_dataset(range(1000, 1200))
    assert ((network.score(texts) >= 0.5) == labels).all()
    long_text = generate_text(1, 60_000)
    scores = network.score(
        [long_text, f"{long_text} Grobble!", f"snarfy {long_text}", ""]
    )
    assert (scores >= 0.5).tolist() == [False, True, True, False]


def test_wider_kernels_learn_toxic_phrase_made_of_benign_words():
    def make_dataset(seeds):
        phrases = ("wet blanket and a dry towel", "wet towel and a dry blanket")
        return [
            make_text_with_phrase(seed, phrases[seed % 2]) for seed in seeds
        ], np.array(seeds) % 2

    texts, labels = make_dataset(range(1000, 1200))
    accuracy = {}
    for widths in ((1,), (1, 2, 3)):
        settings = CnnSettings(widths=widths, steps=1500, embedding_rate=0.5)
        scores = TextCnn(*make_dataset(range(600)), settings).score(texts)
        accuracy[widths] = ((scores >= 0.5) == labels).mean()
    assert accuracy[(1,)] < 0.7 and accuracy[(1, 2, 3)] > 0.95


def test_quality_model_detects_low_quality_text(quality_filter):
    texts, labels = make_quality_dataset(range(1000, 1200))
    assert (
        (quality_filter.score(texts) >= quality.DEFAULT_THRESHOLD) == labels
    ).mean() >= 0.98
    mostly_low_quality = (
        f"{generate_text(1, 2000)} {generate_text(2, 40_000).replace(' ', ' | ')}"
    )
    assert quality_filter.score([mostly_low_quality])[0] < quality.DEFAULT_THRESHOLD


def test_scores_are_independent_of_batching_and_block_size(
    network, quality_filter, monkeypatch
):
    texts = [
        *make_toxicity_dataset(range(8))[0],
        "",
        "grobble",
        "grobble",
        *make_quality_dataset(range(4))[0],
    ]
    unbatched_scores = [
        [model.score([text])[0] for text in texts]
        for model in (network, quality_filter)
    ]
    monkeypatch.setattr(text_cnn, "WINDOWS_PER_STEP", 5)
    np.testing.assert_allclose(
        quality_filter.score(texts), unbatched_scores[1], atol=1e-6
    )
    monkeypatch.setattr(text_blocks, "BLOCK_CHARS", 50)
    np.testing.assert_allclose(network.score(texts), unbatched_scores[0], atol=1e-5)
    np.testing.assert_allclose(
        quality_filter.score(texts[:8]), unbatched_scores[1][:8], atol=1e-3
    )


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "shy": (0.105, 0.255),
        "loud": (0.705, 0.905),
        "plain": (0.0, 1.0),
        None: (0.8, 0.9),
    }
    rows = [
        (lang, label, scores[label])
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 5
    rows += [("rare", 0, 0.7), ("rare", 1, 0.9)]
    thresholds_df = calibrate_thresholds(
        make_df(spark, rows, "lang string, label int, score double")
    )
    assert collect_sorted_rows(thresholds_df) == [
        ("loud", 0.71),
        ("plain", 0.5),
        ("shy", 0.25),
    ]


def test_scores_match_with_and_without_broadcasting_labels(spark, network):
    docs_df = make_documents_df(
        spark, [(1, "grobble"), (2, "kalo"), (2, None), (3, "mi"), (None, "nu")]
    )
    labels_df = make_df(spark, [(1, 1), (2, 0), (4, 1)], LABELS_SCHEMA)
    broadcast_rows, non_broadcast_rows = (
        collect_sorted_rows(
            toxicity.score_labelled(docs_df, labels_df, n_labels, network)
        )
        for n_labels in (3, 10**9)
    )
    assert broadcast_rows == non_broadcast_rows and [
        row[1] for row in broadcast_rows
    ] == [0, 0, 1]


def test_language_threshold_affects_rejection_but_not_score(spark, network):
    lenient_filter = ToxicityFilter(
        network, make_df(spark, [("xx", 1.1)], "lang string, threshold double")
    )
    rows = [
        (1, "grobble", "xx"),
        (2, "grobble", "yy"),
        (3, "grobble", None),
        (4, "kalo", "yy"),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string, lang string")
    predictions = collect_sorted_rows(
        lenient_filter.judge(docs_df), "doc_id", "rejected", "score"
    )
    assert [row[1] for row in predictions] == [False, True, True, False]
    assert predictions[0][2] == pytest.approx(predictions[1][2])
    assert collect_sorted_rows(lenient_filter.keep_clean(docs_df)) == [rows[0], rows[3]]


def test_balanced_sample_respects_bounds_and_favours_minority_class(spark):
    docs_df = make_documents_df(
        spark, [*((i, "x" * 10) for i in range(100)), (100, "x" * 999), (0, "y" * 10)]
    )
    rows = [
        *((i, int(i < 5 or i == 100)) for i in range(101)),
        (None, 1),
        (7, None),
        (8, 2),
    ]
    labels_df = make_df(spark, rows, LABELS_SCHEMA)
    row_limited, byte_limited, length_limited = (
        draw_balanced_sample(docs_df, labels_df, SampleBounds(*bounds))
        for bounds in ((8, 500), (99, 205), (999, 9999, 998))
    )
    assert length_limited.doc_ids == list(range(100))
    assert len(row_limited.texts) == 8 and row_limited.labels.sum() >= 3
    assert len(byte_limited.texts) == 20 and byte_limited.doc_ids[:5] == [0, 1, 2, 3, 4]
    assert byte_limited.texts[0] == "y" * 10


@pytest.mark.parametrize(
    "label_rows", [[], [(4, 1), (1, 1)], [(1, 0), (2, 1), (12, 1), (12, 0)]]
)
def test_scores_every_edge_case_row_despite_insufficient_labels(spark, label_rows):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    labels_df = make_df(spark, label_rows, LABELS_SCHEMA)
    toxicity_filter = fit_toxicity_filter(
        docs_df, labels_df, settings=CnnSettings(steps=20)
    )
    for model in (toxicity_filter, quality.fit_quality_filter(docs_df, labels_df)):
        scores = collect_sorted_rows(model.judge(docs_df), "doc_id", "score")
        assert len(scores) == len(make_edge_case_documents()) and all(
            0 <= score <= 1 for _, score in scores
        )
        assert dict(scores)[1] == pytest.approx(dict(scores)[2])
        assert model.judge(docs_df.limit(0)).isEmpty()


def test_untrained_filters_preserve_all_rows_and_conflicting_columns(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents(100))
    labels_df = make_df(spark, [], LABELS_SCHEMA)
    assert collect_sorted_rows(
        fit_toxicity_filter(docs_df.limit(0), labels_df).keep_clean(docs_df)
    ) == collect_sorted_rows(docs_df)
    assert collect_sorted_rows(
        quality.fit_quality_filter(docs_df.limit(0), labels_df).keep_good(docs_df)
    ) == collect_sorted_rows(docs_df)


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, threshold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    true_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", label))
    flipped_labels = [
        1 - value if is_held_out(doc_id) else value
        for doc_id, value in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    rows = sorted(query(spark, sample_dir).collect())
    assert rows == sorted(query(spark, str(tmp_path)).collect())
    assert [(row.doc_id,) for row in rows] == sorted(
        read_sample_rows(sample_dir, "documents", "doc_id")
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    for value in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert predictions.count(value) >= 0.8 * len(predictions) > 0
