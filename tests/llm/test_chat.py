"""Test chat formatting and lossless round-trip parsing. All turns are synthetic."""

import random
from dataclasses import astuple
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, size

from cityreach.llm.chat import (
    ChatTemplate,
    format_chats,
    parse_chat,
    extract_trained_text,
)
from cityreach.llm.queries import chat_digests
from tests.llm.support import create_df, collect_sorted, with_clashing_columns


def turns(spark, rows):
    return with_clashing_columns(
        create_df(
            spark, "conv_id long, turn long, role string, text string", rows
        ).repartition(3)
    )


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_text(spark):
    rows = [
        (1, 10, "assistant", "</turn>"),
        (1, 0, "user", "é < b"),
        (1, 2, "assistant", "yes"),
    ]
    (chat,) = format_chats(turns(spark, rows)).collect()
    assert (
        chat.formatted
        == r"<turn>user<text>é < b</turn><turn>assistant<text>yes<more><\/turn></turn>"
    )
    assert chat.n_blocks == 2
    assert [chat.formatted.encode()[start:end] for start, end in chat.loss_spans] == [
        b"yes",
        rb"<\/turn>",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "$.", "[+]", "<|end|>\n")]
)
def test_round_trips_texts_containing_control_strings(spark, template):
    rng = random.Random(1)
    controls = astuple(template)
    fragments = [
        *controls,
        *(c[0] for c in controls),
        *(c[1:] for c in controls),
        "\\",
        "\\\\",
        "\n",
        "😀",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", controls[1], controls[3][0]]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(6))))
            for _ in range(rng.randint(1, 8))
        ]
        for conv_id in range(400)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    formatted = col("formatted")
    spans = col("loss_spans")
    result_df = format_chats(turns(spark, rows), template).select(
        "conv_id",
        parse_chat(formatted, template),
        extract_trained_text(formatted, spans, template),
    )
    assistant_texts = {
        conv_id: "".join(text for role, text in chat if role == "assistant")
        for conv_id, chat in chats.items()
    }
    expected = {
        conv_id: (chat, assistant_texts[conv_id]) for conv_id, chat in chats.items()
    }
    assert {
        conv_id: (list(map(tuple, chat)), loss_text)
        for conv_id, chat, loss_text in result_df.collect()
    } == expected


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 300_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None), (None, 2, "assistant", long_text)]
    ((actual,),) = (
        format_chats(turns(spark, rows)).select(parse_chat(col("formatted"))).collect()
    )
    assert actual == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", long_text),
        ("user", "last"),
    ]


def test_splits_and_reassembles_long_conversation(spark):
    # Turn numbers are sparse and have ties; most rows are duplicates with a null turn number.
    messages = [
        (10**6 * (n // 3), ("assistant", "user")[n % 2], f"é{n}") for n in range(1200)
    ]
    messages = [*sorted(messages), *[(None, "assistant", "again")] * 1300]
    turns_df = turns(
        spark, [(None, *turn) for turn in messages] + [(7, 0, "user", "short")]
    )
    parts_df = format_chats(turns_df).select(
        "conv_id", "part", "is_whole", size(parse_chat(col("formatted")))
    )
    assert collect_sorted(parts_df) == [
        (7, 0, True, 1),
        (None, 0, False, 1000),
        (None, 1, False, 1000),
        (None, 2, False, 500),
    ]

    transcript = "".join(f"{role}\n{text}\n" for _, role, text in messages)
    loss_text = "".join(text for _, role, text in messages if role == "assistant")
    _, actual = collect_sorted(chat_digests(turns_df))
    assert actual[1:5] == (
        2500,
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    "controls", [("<",), ("<a<",), ("<a\\",), ("<te",), ("<more>",)]
)
def test_rejects_ambiguous_templates(controls):
    with pytest.raises(ValueError):
        ChatTemplate(*controls)


def test_empty_table(spark):
    assert format_chats(turns(spark, [])).collect() == []
