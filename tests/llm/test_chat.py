"""Tests for conversation formatting. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from roomtally.llm.chat import ChatTemplate, format_conversations
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS, uses_python_udf
from tests.rows import table

TEMPLATE = ChatTemplate()


def _make_turns_df(spark, rows):
    return table(spark, "conv_id long, turn long, role string, text string", rows)


def _collect_parsed_turns(formatted):
    turns = TEMPLATE.turns_in(F.col("formatted"))
    loss_text = TEMPLATE.text_under(F.col("formatted"), F.col("loss_spans"))
    return (
        formatted.withColumns({"turns": turns, "loss": loss_text})
        .sort("conv_id", "part")
        .collect()
    )


def test_merges_adjacent_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [(1, 3, "assistant", "c"), (1, 1, "user", "🙂"), (1, 2, "assistant", "ab")]
    formatted = format_conversations(_make_turns_df(spark, rows))
    (chat,) = formatted.collect()
    assert (
        chat.formatted
        == "<|turn|>user<|text|>🙂</s><|turn|>assistant<|text|>ab<|more|>c</s>"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["ab", "c"]
    assert chat.n_blocks == 2 and not uses_python_udf(formatted)


def test_control_tokens_in_text_and_roles_are_escaped_and_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.controls,
        "<",
        "<|",
        "|>",
        "/s>",
        "\\",
        "\\\\",
        "$1",
        "\n",
        "a",
        "🙂",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", "assistant", make_fuzz_text()]),
                make_fuzz_text(),
            )
            for _ in range(6)
        ]
        for _ in range(60)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(chats)
        for i, turn in enumerate(turns)
    ]
    actual = _collect_parsed_turns(format_conversations(_make_turns_df(spark, rows)))
    for chat, turns in zip(actual, chats, strict=True):
        assert chat.turns == turns
        assert chat.loss == "".join(text for role, text in turns if role == "assistant")
        assert (
            chat.formatted.count("</s>") == chat.n_blocks
            and "[INST]" not in chat.formatted
        )


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 1, "user", "a"), (None, 0, None, None)]
    (chat,) = _collect_parsed_turns(
        format_conversations(_make_turns_df(spark, rows).repartition(3))
    )
    assert chat.turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]


def test_edge_case_and_long_texts_round_trip_with_conflicting_column_names(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    turns = _make_turns_df(
        spark, [(1, i, "assistant", text) for i, text in enumerate(texts)]
    )
    conflicting_df = turns.withColumns(
        {name: F.lit(7) for name in ("key", "part", "formatted")}
    )
    (chat,) = _collect_parsed_turns(format_conversations(conflicting_df))
    assert [turn.text for turn in chat.turns] == [text or "" for text in texts]


def test_splits_long_conversation_without_losing_turns(spark, as_if_large):
    rows = [(1, 10 * i, "assistant", str(i)) for i in range(95)] + [
        (2, 0, "user", "hi")
    ]
    parts = _collect_parsed_turns(
        format_conversations(_make_turns_df(spark, rows), part_turns=40)
    )
    sizes = [(part.conv_id, part.part, len(part.turns)) for part in parts]
    assert sizes == [(1, 0, 40), (1, 1, 40), (1, 2, 15), (2, 0, 1)]
    assert [part.is_cut for part in parts] == [True, True, True, False]
    assert "".join(part.loss for part in parts) == "".join(map(str, range(95)))


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(_make_turns_df(spark, [])).isEmpty()


@pytest.mark.parametrize("closing", ["#", "a\\b", "<<end", "<|turn|>!"])
def test_rejects_unparseable_markers(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
