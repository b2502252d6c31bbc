"""Tests for BPE dropout against SentencePiece and a naive reference implementation."""

from __future__ import annotations

from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from searoom.llm import queries
from searoom.llm.arrays import mix64
from searoom.llm.merge_dropout import decode_documents, encode_documents
from searoom.llm.piece_model import PIECE_BITS, SPACE_MARK, PieceModel
from searoom.llm.queries import PIECE_MODEL, tokenizer_file
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
    generate_text,
    read_sample_rows,
)

FRAGMENTS = [
    "the",
    "in",
    "er",
    "tion",
    " ",
    "    ",
    "\n",
    "=",
    "é",
    "北",
    "\U0001f9ff",
    "ab" * 40,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    st.characters(codec="utf-8", exclude_characters=SPACE_MARK)
)
quick_settings = settings(deadline=None, database=None, derandomize=True)


@cache
def models() -> tuple[PieceModel, SentencePieceProcessor]:
    path = tokenizer_file(PIECE_MODEL)
    return PieceModel(path), SentencePieceProcessor(model_file=path)


def reference_bpe_dropout(text: str, key: int, dropout: float) -> list[int]:
    """Encode text by repeatedly applying the top-scoring merge not skipped by hash-based dropout."""
    processor = models()[1]
    symbols = list(enumerate((text and f" {text}").replace(" ", SPACE_MARK)))
    while True:
        candidates = []
        for i, ((position, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece = processor.piece_to_id(left + right)
            if piece != processor.unk_id():
                merge_hash = mix64(
                    np.array(
                        [(key + (position << PIECE_BITS) + piece) % 2**64], np.uint64
                    )
                )[0]
                if merge_hash >= dropout * 2**64:
                    candidates.append(
                        (-processor.get_score(piece), i, position, left + right)
                    )
        if not candidates:
            break
        _, i, position, merged = min(candidates)
        symbols[i : i + 2] = [(position, merged)]
    pieces = []
    for _, symbol in symbols:
        in_vocab = processor.piece_to_id(symbol) != processor.unk_id()
        pieces += (
            [symbol] if in_vocab else [f"<0x{byte:02X}>" for byte in symbol.encode()]
        )
    return [processor.piece_to_id(piece) for piece in pieces]


def encode_texts(texts: list[str], keys: list[int], dropout: float) -> list[list[int]]:
    ids, offsets = models()[0].encode(texts, np.array(keys, np.int64), dropout)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@quick_settings
@given(st.lists(TEXTS, max_size=3))
def test_zero_dropout_matches_sentencepiece(texts):
    assert encode_texts(texts, [0] * len(texts), 0) == [
        models()[1].encode(text) for text in texts
    ]


@quick_settings
@given(TEXTS, st.integers(-(2**63), 2**63 - 1), st.sampled_from([0.1, 0.5, 1]))
def test_dropout_matches_reference_and_decodes_with_sentencepiece(text, key, dropout):
    _, ids = encode_texts(["another text", text], [0, key], dropout)
    assert ids == reference_bpe_dropout(text, key, dropout)
    assert (models()[1].decode(ids) or "") == text


def test_token_count_increases_with_dropout():
    token_counts = [
        len(encode_texts([generate_text(1, 2000)], [7], rate)[0])
        for rate in (0, 0.1, 0.5, 1)
    ]
    assert token_counts == sorted(set(token_counts))


def test_edge_cases_round_trip_and_ids_are_deterministic_per_seed(spark, small_batches):
    rows = [*make_edge_case_documents(), (20, f"a{SPACE_MARK}b")]
    model_path = tokenizer_file(PIECE_MODEL)
    docs_df = make_documents_df(spark, rows)
    encoded_df = encode_documents(docs_df, model_path)
    assert collect_sorted_rows(decode_documents(encoded_df, model_path)) == sort_rows(
        [(doc_id, text or "") for doc_id, text in rows]
    )
    assert collect_sorted_rows(
        encoded_df.filter("not lossless or n_tokens = 0"), "doc_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(encoded_df) == collect_sorted_rows(
        encode_documents(docs_df.repartition(5), model_path)
    )
    assert collect_sorted_rows(encoded_df) != collect_sorted_rows(
        encode_documents(docs_df, model_path, seed=1)
    )
    assert encode_documents(docs_df.limit(0), model_path).isEmpty()


def test_decode_skips_control_and_invalid_ids(spark):
    hello_ids = models()[1].encode("hello")
    rows = [(1, [1, *hello_ids, None, -1, 10**6, 2]), (2, None), (3, [])]
    encoded_df = make_df(spark, rows, "doc_id long, ids array<int>")
    decoded_df = decode_documents(encoded_df, tokenizer_file(PIECE_MODEL))
    assert collect_sorted_rows(decoded_df) == [(1, "hello"), (2, ""), (3, "")]


def test_sentencepiece_decodes_all_sample_documents(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    processor = models()[1]
    rows = queries.dropout_segmentations(spark, sample_dir).collect()
    assert {row.doc_id: processor.decode(row.ids) for row in rows} == texts
    assert sum(
        row.ids != processor.encode(texts[row.doc_id]) for row in rows
    ) > 0.9 * len(rows)
