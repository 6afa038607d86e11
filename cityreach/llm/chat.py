"""Format conversations as training text with a loss mask, and parse them back, using only column expressions."""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from cityreach.llm.expressions import extract_span_texts, evaluate_once, null_to_empty
from cityreach.operators.ranking import compute_running_totals
from cityreach.operators.skew import broadcast_if_small
from cityreach.sources.scratch import materialize_with


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a block, rendered as ``opening``, role, ``body``, turn texts joined by ``separator``, ``closing``.

    A delimiter inside a role or text is escaped with a backslash after its first character. One that already has
    backslashes there gets another, which makes the escaping reversible. All other text is unchanged.
    """

    opening: str = "<turn>"
    body: str = "<text>"
    separator: str = "<more>"
    closing: str = "</turn>"

    def __post_init__(self):
        delimiters = astuple(self)
        reserved_chars = {"\\", *(delimiter[:1] for delimiter in delimiters)}
        for delimiter in delimiters:
            is_prefix_free = (
                sum(other.startswith(delimiter) for other in delimiters) == 1
            )
            if (
                len(delimiter) < 2
                or delimiter[0] == "\\"
                or reserved_chars & set(delimiter[1:])
                or not is_prefix_free
            ):
                raise ValueError(
                    f"the control string {delimiter!r} cannot be told from the others and from escapes"
                )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_heads(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._control_heads()})\\", "$1")

    def _control_heads(self) -> str:
        return "|".join(
            rf"{re.escape(delimiter[0])}(?=\\*{re.escape(delimiter[1:])})"
            for delimiter in astuple(self)
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 1000,
) -> DataFrame:
    """Return the ``formatted`` text, ``n_blocks`` and ``loss_spans`` for each ``conv_id`` and ``part``.

    Turns are sorted by ``turn`` (nulls last), ``role`` and ``text``. Consecutive turns with the same role share a
    block. Loss spans cover the escaped text of ``trained_roles`` and exclude delimiters. A null role or text is treated
    as empty, duplicate rows count as separate turns, and rows with a null ``conv_id`` form one conversation.

    At most ``max_turns`` turns are collected per group. Longer conversations are split into parts numbered from 0,
    each with ``is_whole`` set to false.
    """

    def render(df: DataFrame, part: Column, is_whole: bool) -> DataFrame:
        segments = flatten(
            transform(
                "blocks", lambda block: _render_block(block, template, trained_roles)
            )
        )
        return (
            df.groupBy("chat", part.cast("long").alias("part"))
            .agg(
                _merge_adjacent_turns(sort_array(collect_list("turn"))).alias("blocks")
            )
            .withColumn("pieces", segments)
            .select(
                "chat.conv_id",
                "part",
                lit(is_whole).alias("is_whole"),
                array_join("pieces.text", "").alias("formatted"),
                size("blocks").cast("long").alias("n_blocks"),
                _compute_loss_spans(col("pieces")).alias("loss_spans"),
            )
        )

    turn = struct(
        isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    # Wrap the id in a struct to get a null-safe join key.
    keyed_turns = turns.select(struct("conv_id").alias("chat"), turn.alias("turn"))
    long_chats, metrics = materialize_with(
        keyed_turns.groupBy("chat").count().filter(col("count") > max_turns),
        rows=count("*"),
    )
    unsplit_chats = render(
        keyed_turns.join(
            broadcast_if_small(long_chats, metrics["rows"]), "chat", "left_anti"
        ),
        lit(0),
        True,
    )
    if not metrics["rows"]:
        return unsplit_chats
    numbered_turns = _number_turns(
        keyed_turns.join(
            broadcast_if_small(long_chats, metrics["rows"]), "chat", "left_semi"
        )
    )
    return unsplit_chats.union(
        render(numbered_turns, floor(col("number") / max_turns), False)
    )


def parse_chat(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its original turns, as an array of (``role``, ``text``) structs."""

    def parse_block(header_and_body: Column) -> Column:
        role = template.unescape(
            substring_index(header_and_body[0], template.opening, -1)
        )
        texts = split(header_and_body[1], re.escape(template.separator))
        return transform(
            texts,
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    blocks = array_remove(split(formatted, re.escape(template.closing)), "")
    return flatten(
        transform(
            blocks,
            lambda block: evaluate_once(
                split(block, re.escape(template.body)), parse_block
            ),
        )
    )


def extract_trained_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without separators."""
    return array_join(
        transform(extract_span_texts(formatted, loss_spans), template.unescape), ""
    )


def _number_turns(turns: DataFrame) -> DataFrame:
    """Assign each turn a zero-based ``number`` without sorting its whole conversation in a single task."""
    running_totals = compute_running_totals(
        turns, "turn", {"copies": lit(1)}, {"chat": ["chat"]}
    )
    turn_numbers = sequence(
        "chat_copies_below", col("chat_copies_below") + col("copies") - 1
    )
    return running_totals.select("chat", "turn", explode(turn_numbers).alias("number"))


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (``role``, ``texts``) blocks. Turns must be sorted."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        extended_block = last_block.withField(
            "texts", array_append(last_block.texts, turn.text)
        )
        new_block = struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        merged_blocks = array_append(
            F.slice(blocks, 1, size(blocks) - 1), extended_block
        )
        return when(last_block.role == turn.role, merged_blocks).otherwise(
            array_append(blocks, new_block)
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_block(
    block: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Render a block as an array of (``text``, ``is_trained``) segments."""

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("is_trained"))

    def render_turn(text: Column, index: Column) -> Column:
        header = concat(
            lit(template.opening), template.escape(block.role), lit(template.body)
        )
        prefix = when(index == 0, header).otherwise(template.separator)
        return array(
            make_segment(prefix),
            make_segment(template.escape(text), block.role.isin(*trained_roles)),
        )

    return array_append(
        flatten(transform(block.texts, render_turn)),
        make_segment(lit(template.closing)),
    )


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        end = acc.length + octet_length(segment.text)
        updated_spans = array_append(
            acc.spans, struct(acc.length.alias("start"), end.alias("end"))
        )
        return struct(
            end.alias("length"),
            when(segment.is_trained, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    initial_acc = struct(lit(0), array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    return aggregate(segments, initial_acc, add_segment, lambda acc: acc.spans)
