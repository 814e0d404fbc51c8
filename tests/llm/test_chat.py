"""Tests for chat template formatting and parsing. All conversations are synthetic."""

import random
from itertools import batched, groupby
from math import ceil

import pytest
from pyspark.sql.functions import col

from tests.llm.support import with_conflicting_columns
from vinledger.llm.chat import (
    Template,
    format_conversations,
    parse_messages,
    extract_loss_texts,
)


def round_trip_conversations(
    spark, rows: list[tuple], template: Template = Template(), **options
) -> dict:
    messages = spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    formatted = format_conversations(
        with_conflicting_columns(messages), template, **options
    )
    parsed = formatted.withColumns(
        {
            "messages": parse_messages("formatted", template, col("resumed_role")),
            "trained": extract_loss_texts(
                col("formatted"), col("loss_spans"), template
            ),
        }
    )
    return {(row.conv_id, row.part): row for row in parsed.collect()}


def test_merges_consecutive_same_role_messages_into_one_turn(spark):
    rows = [
        (1, 2, "assistant", "Sí </s>"),
        (1, 0, "user", "Hello"),
        (1, 1, "user", "Anyone?"),
    ]
    [result] = round_trip_conversations(spark, rows).values()
    assert result.formatted == (
        r"<s>user<|text|>Hello<|more|>Anyone?</s><s>assistant<|text|>Sí <\/s></s>"
    )
    assert result.loss_spans == [(59, 9)]


@pytest.mark.parametrize(
    "template", [Template(), Template("«a»", "«b»", "«c»", "«d»", ("$x",))]
)
def test_messages_with_control_strings_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        part for control in template.controls for part in (control[0], control[1:])
    ]
    parts = [
        *template.controls,
        *fragments,
        "\\",
        "\\\\",
        "\n",
        "😀",
        "\ufeff",
        "$1",
        " ",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "",
        template.role_end,
        f"a\n{template.turn_end}",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(parts, k=rng.randrange(7))),
        )
        for conv_id in range(200)
        for turn in range(rng.randrange(1, 9))
    ]
    results = round_trip_conversations(spark, rng.sample(rows, len(rows)), template)
    for conv_id, conv_rows in groupby(rows, key=lambda row: row[0]):
        messages, result = [row[2:] for row in conv_rows], results[conv_id, 0]
        assert result.messages == messages
        assert result.trained == [
            text for role, text in messages if role == "assistant"
        ]
        turns = [role for role, _ in groupby(role for role, _ in messages)]
        assert result.formatted.count(template.turn_start) == len(turns)
        assert not any(reserved in result.formatted for reserved in template.reserved)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", None),
    ]
    results = round_trip_conversations(spark, rows)
    user_messages = [("user", "a"), ("user", "a"), ("user", "b")]
    assert results[1, 0].messages == [
        ("", ""),
        *user_messages,
        ("assistant", long_text),
    ]
    assert results[None, 0].trained == [""]
    assert round_trip_conversations(spark, []) == {}


def test_splits_long_conversation_into_parts(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(5_000)
    ]
    parts = round_trip_conversations(spark, rows)
    [unsplit] = round_trip_conversations(
        spark, rows, messages_per_part=len(rows)
    ).values()
    assert [m for part in range(5) for m in parts[1, part].messages] == unsplit.messages
    assert unsplit.trained == [text for *_, text in rows[1::2]]


def test_part_size_is_bounded_regardless_of_turn_numbers(spark, small_batches):
    conversations = {
        None: [(0, "assistant", "again")] * 9,
        1: [(None, "user", text) for text in "abcde"],
        2: [(turn * 10**6, "assistant", "far") for turn in range(-2, 2)],
        3: [
            (turn, role, "tie")
            for turn in (0, 1)
            for role in ("assistant", *["user"] * 3)
        ],
    }
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in reversed(conv_rows)
    ]
    results = round_trip_conversations(spark, rows, messages_per_part=4)
    assert {key: (row.parts, row.messages) for key, row in results.items()} == {
        (conv_id, part): (ceil(len(conv_rows) / 4), [row[1:] for row in batch])
        for conv_id, conv_rows in conversations.items()
        for part, batch in enumerate(batched(conv_rows, 4))
    }


@pytest.mark.parametrize("size", [1, 3])
def test_concatenated_parts_match_unsplit_conversation(spark, size):
    roles = ["user"] * 2 + ["assistant"] * 7 + ["<s>"] * 4 + [""] * 3 + ["assistant"]
    rows = [
        (1, turn, role, "é<|more|>" * (turn % 4)) for turn, role in enumerate(roles)
    ]
    [unsplit] = round_trip_conversations(spark, rows).values()
    parts = [
        part
        for _, part in sorted(
            round_trip_conversations(spark, rows, messages_per_part=size).items()
        )
    ]
    assert "".join(part.formatted for part in parts) == unsplit.formatted
    assert [message for part in parts for message in part.messages] == [
        row[2:] for row in rows
    ]
    assert [text for part in parts for text in part.trained] == unsplit.trained


def test_loss_spans_handle_varying_lengths_and_escaped_role(spark):
    rows = [
        (count, turn, "<s>", "é" * turn)
        for count in range(1, 35)
        for turn in range(count)
    ]
    for (count, _), result in round_trip_conversations(
        spark, rows, trained_role="<s>"
    ).items():
        assert result.trained == ["é" * turn for turn in range(count)]


@pytest.mark.parametrize("marker", ["", "<", "<s>x", "<<x>", r"<\x>"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError):
        Template(message_break=marker)
