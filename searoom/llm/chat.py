"""Rendering conversations for training, proven by parsing them back. Built-in functions only.

A text that quotes the template's markers could pass for a turn of its own, say an answer that the
user wrote. So each turn is rendered, reparsed and compared with its source, and its content is
escaped more and more thoroughly until the two are identical. Most turns need no escaping at all.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    isnull,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from searoom.llm.columns import sanitize_text
from searoom.llm.crowds import with_skew_salt
from searoom.primitives.joins import sized_lookup_join
from searoom.sources.scratch import materialize_with_count

ESCAPE = "&"
TURNS_PER_PART = 1024
ROWS_PER_SECTION = 2 * TURNS_PER_PART


def _escape_char(char: str) -> str:
    """How a character is written when it must not stand as it is."""
    return f"{ESCAPE}#{ord(char)};"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is referred to."""
    return transform(array(value), lambda bound: use(bound))[0]


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar `conversation = { opening, role, separator, text, closing }`.

    Roles and texts hold no control string: neither one of the three markers nor one of `reserved`,
    to which the model's tokenizer gives a meaning. `&#60;` and the like stand for characters.
    """

    opening: str = "<|"
    separator: str = "|>\n"
    closing: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(self._controls) or set(ESCAPE + "#;0123456789") & set(
            self._initials
        ):
            raise ValueError(
                "a control string must not be empty or begin like an escape sequence"
            )
        for marker in self._markers:
            if sum(control.startswith(marker) for control in self._controls) > 1:
                raise ValueError(
                    f"another control string begins with the marker {marker!r}"
                )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    @property
    def _controls(self) -> list[str]:
        return sorted((*self._markers, *self.reserved), key=len, reverse=True)

    @property
    def _initials(self) -> list[str]:
        return sorted({control[0] for control in self._controls})

    def parse(self, text: Column) -> Column:
        """The turns (`role`, `text`) of a rendered text, unescaped; null if it breaks the grammar.

        The text is cut at its control strings, longest match first. These must be the three markers
        over and over, with nothing between a closing and the next opening.
        """
        control = "|".join(map(re.escape, self._controls))

        def read(cut: Column) -> Column:
            fields = cut["fields"]
            n_turns = (size(cut["controls"]) / 3).cast("int")
            expected = array_repeat(lit(list(self._markers)), n_turns)
            stray = F.filter(
                fields, lambda field, place: (place % 3 == 0) & (field != "")
            )
            turns = transform(
                expected,
                lambda _, turn: struct(
                    self.unescape(fields[3 * turn + 1]).alias("role"),
                    self.unescape(fields[3 * turn + 2]).alias("text"),
                ),
            )
            return when(
                (cut["controls"] == flatten(expected)) & (size(stray) == 0), turns
            )

        controls = regexp_extract_all(text, lit(control), 0).alias("controls")
        return _let(struct(controls, split(text, control).alias("fields")), read)

    def unescape(self, content: Column) -> Column:
        """A role or text as it was before escaping."""
        for char in (*self._initials, ESCAPE):
            content = replace(content, lit(_escape_char(char)), lit(char))
        return content

    def render_turn(self, role: Column, text: Column) -> Column:
        """A turn as `head` and `body`, at the first `escape_level` at which it parses back.

        Level 0 leaves the content alone, level 1 breaks up its control strings, and level 2 escapes
        every character that could begin a control string or an escape sequence.
        """
        source = array(struct(role.alias("role"), text.alias("text")))
        breaking = {
            control: _escape_char(control[0]) + control[1:]
            for control in self._controls
        }
        thorough = {char: _escape_char(char) for char in (ESCAPE, *self._initials)}
        attempts = []
        for level, replacements in enumerate(({}, breaking, thorough)):
            name, body = role, text
            for old, new in replacements.items():
                name, body = (
                    replace(part, lit(old), lit(new)) for part in (name, body)
                )
            head = concat(lit(self.opening), name, lit(self.separator))
            turn = struct(
                head.alias("head"), body.alias("body"), lit(level).alias("escape_level")
            )
            recovered = self.parse(concat(head, body, lit(self.closing)))
            attempts.append(when(recovered == source, turn))
        return coalesce(
            *attempts, raise_error("a turn does not survive rendering and parsing")
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render turns (`conv_id`, `turn`, `role`, `text`) in the order of `turn`.

    The result has `conv_id`, `part`, `section`, `text`, `escaped_turns` and the loss mask
    `loss_spans`: the `start` and `length`, in code points, of each text of the trained role. A part
    covers `turns_per_part` turn numbers, and one that repeated or null numbers swell beyond
    `ROWS_PER_SECTION` is cut into sections. So an endless conversation is spread over many rows and
    tasks; ordered by part and section, they are the whole rendering.

    Null roles and texts are empty, and texts of any length are kept whole. Rows with the same turn
    number, copies too, follow each other by role and text; those without one form a last part
    with a null number. A null `conv_id` is a conversation like any other. Other columns are
    ignored, and an empty table gives an empty result.
    """
    entries = turns.select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        struct("turn", sanitize_text("role"), sanitize_text()).alias("entry"),
    )
    placed = with_skew_salt(entries, ["conv_id", "part"], ["entry"], ROWS_PER_SECTION)
    section = floor(col("crowd_place") / ROWS_PER_SECTION).alias("section")
    in_order = sort_array(collect_list("entry"))
    rendered = transform(
        in_order, lambda turn: template.render_turn(turn.role, turn.text)
    )
    parts = placed.groupBy("conv_id", "part", section).agg(rendered.alias("turns"))
    pieces = transform(
        "turns", lambda turn: concat(turn.head, turn.body, lit(template.closing))
    )
    return parts.select(
        "conv_id",
        "part",
        "section",
        array_join(pieces, "").alias("text"),
        size(F.filter("turns", lambda turn: turn.escape_level > 0)).alias(
            "escaped_turns"
        ),
        _compute_loss_spans(col("turns"), template).alias("loss_spans"),
    )


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    trained_head = template.opening + template.trained_role + template.separator

    def advance(done: Column, turn: Column) -> Column:
        start = done.chars + F.length(turn.head)
        length = F.length(turn.body)
        more = array_append(
            done.spans, struct(start.alias("start"), length.alias("length"))
        )
        spans = when(turn.head == trained_head, more).otherwise(done.spans)
        return struct(
            (start + length + len(template.closing)).alias("chars"),
            spans.alias("spans"),
        )

    no_spans = array().cast("array<struct<start:int,length:int>>")
    nothing = struct(lit(0).alias("chars"), no_spans.alias("spans"))
    return aggregate(turns, nothing, advance).spans


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """What a reader recovers from formatted conversations, in a form to check against the source.

    Per conversation: `n_turns`; `turns_sha256` over each role and text, both closed by a line feed;
    `loss_chars` and `loss_sha256` of the unescaped text under the mask; and `formatted_chars`.
    SHA-256 cannot be computed in parts, so the few conversations of several parts are gathered, and
    each of them must fit one task.
    """
    text = col("text")
    masked = transform(
        "loss_spans",
        lambda span: template.unescape(text.substr(span.start + 1, span.length)),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts = formatted.withColumn("turns", template.parse(text)).select(
        struct("conv_id").alias("key"),
        struct(isnull("part").alias("is_last"), "part", "section").alias("place"),
        size("turns").cast("long").alias("n_turns"),
        F.length(text).cast("long").alias("formatted_chars"),
        array_join(lines, "").alias("lines"),
        array_join(masked, "").alias("masked"),
    )
    return _concat_parts(parts).select(
        "key.conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _concat_parts(parts: DataFrame) -> DataFrame:
    """One row per conversation. Those of a single part are not shuffled again."""
    sizes = parts.groupBy("key").count()
    long, n_long = materialize_with_count(sizes.filter(col("count") > 1).select("key"))
    if not n_long:
        return parts

    def in_order(name: str) -> Column:
        pieces = sort_array(collect_list(struct("place", name)))
        return array_join(pieces[name], "").alias(name)

    single, several = (
        sized_lookup_join(parts, long, n_long, ["key"], how) for how in ("anti", "semi")
    )
    sums = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    joined = several.groupBy("key").agg(*sums, in_order("lines"), in_order("masked"))
    return single.drop("place").unionByName(joined)
