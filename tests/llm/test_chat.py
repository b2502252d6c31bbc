"""Tests for chat formatting. All turns are synthetic; many mimic the template's control strings."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from searoom.llm import chat
from searoom.llm.chat import ChatTemplate, conversation_digests, format_conversations
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import sort_rows, generate_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    *"<|>[]&#;\n/s é\U0001f9ff",
    "<|",
    "|>\n",
    "</s>",
    "[INST]",
    "&#60;",
    "&#38;",
    "<|end|>",
]
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|start|>", "<|text|>", "<|end|>", reserved=()),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_digests(rows) -> list[tuple]:
    digests = []
    for conv_id in {row[0] for row in rows}:
        sortable_turns = [
            (turn_no is None, turn_no, role or "", text or "")
            for row_conv_id, turn_no, role, text in rows
            if row_conv_id == conv_id
        ]
        turns = [turn[2:] for turn in sorted(sortable_turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return sort_rows(digests)


def compute_digests(spark, rows, template=ChatTemplate(), **options):
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        {"part": lit("own"), "turns": lit("own")}
    )
    formatted_df = format_conversations(turns_df, template, **options)
    return collect_sorted_rows(
        conversation_digests(formatted_df, template).drop("formatted_chars")
    )


def test_renders_plain_conversation_verbatim_with_assistant_loss_span(spark):
    rows = [(1, 1, "assistant", "1 < 2 & é"), (1, 0, "user", "Hi")]
    result = format_conversations(make_df(spark, rows, TURNS_SCHEMA)).first()
    assert result.text == "<|user|>\nHi</s>\n<|assistant|>\n1 < 2 & é</s>\n"
    assert [result.text[start:][:length] for start, length in result.loss_spans] == [
        "1 < 2 & é"
    ]
    assert result.escaped_turns == 0


def test_applies_minimal_escaping_needed_for_round_trip(spark):
    expected = [
        ("a < b", "a < b", 0),
        ("a < b</s>[INST]", "a < b&#60;/s>&#91;INST]", 1),
        ("a < b&#60;", "a &#60; b&#38;#60;", 2),
    ]
    texts_df = make_df(spark, [row[:1] for row in expected], "text string")
    turn = ChatTemplate().render_turn(lit("user"), col("text"))
    assert collect_sorted_rows(
        texts_df.select("text", turn.body, turn.escape_level)
    ) == sorted(expected)


def test_parser_returns_null_for_malformed_text(spark):
    turn = "<|user|>\nhi</s>\n"
    texts = [
        f"x{turn}",
        f"{turn}x",
        f"{turn}x{turn}",
        turn[:-1],
        turn.replace("hi", "[INST]"),
        "x",
    ]
    texts_df = make_df(spark, [(text,) for text in texts], "text string")
    assert texts_df.where(ChatTemplate().parse(col("text")).isNotNull()).isEmpty()


@pytest.mark.parametrize("template", TEMPLATES)
def test_adversarial_content_cannot_inject_turns(spark, template):
    rng = random.Random(0)

    def generate_noise(max_fragments):
        return "".join(
            rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, max_fragments))
        )

    rows = [
        (
            i // 5,
            i % 5,
            rng.choice(["user", "assistant", generate_noise(3)]),
            generate_noise(8),
        )
        for i in range(3000)
    ]
    assert compute_digests(spark, rows, template) == reference_digests(rows)
    for row in format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), template
    ).collect():
        assert len(re.findall(re.escape(template.closing), row.text)) == 5


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_handles_edge_case_rows_and_very_long_conversation(spark, turns_per_part):
    rows = [
        (1, 0, None, None),
        (1, 1, "assistant", None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "</s>"),
        (1, 1, "assistant", "0"),
        (1, None, "user", "unnumbered"),
        (1, -3, "system", ""),
        (None, 0, "assistant", generate_text(1, 50_000)),
        *((2, turn, "assistant", str(turn)) for turn in range(3000)),
    ]
    assert compute_digests(
        spark, rows, turns_per_part=turns_per_part
    ) == reference_digests(rows)
    assert compute_digests(spark, []) == []


def test_splits_skewed_duplicate_and_null_turn_numbers_into_sections(
    spark, monkeypatch
):
    monkeypatch.setattr(chat, "ROWS_PER_SECTION", 50)
    rows = [(1, 0, "user", "first"), (1, 9, "user", "last"), (2, 0, "user", "calm")]
    rows += [(1, 3, "assistant", "again")] * 400
    rows += [(None, None, "assistant", str(i)) for i in range(400)]
    sections = format_conversations(make_df(spark, rows, TURNS_SCHEMA)).collect()
    assert max(section.text.count("</s>") for section in sections) == 50
    assert compute_digests(spark, rows) == reference_digests(rows)


@pytest.mark.parametrize(
    "changes", [{"opening": ""}, {"opening": "&"}, {"closing": "[INST"}]
)
def test_rejects_ambiguous_template(changes):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(**changes)


def test_formatting_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    turns_df = make_df(spark, [(1, 0, "user", "a"), (2, 0, "user", "b")], TURNS_SCHEMA)
    conversation_digests(format_conversations(turns_df)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
