"""Test that each reply yields one example that can be parsed back into its context and reply."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.llm.chat import ChatTemplate, expand_replies
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

# All chat turns in this file are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("<a>", "<b>", "<c>", reserved=())


def test_expands_replies_into_expected_examples(spark):
    messages = [
        ("user", "hi"),
        ("assistant", "😀"),
        ("user", "<c>"),
        ("assistant", "no"),
        ("user", "?"),
    ]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    first_text = "<a>user<b>hi<c><a>assistant<b>😀<c>"
    second_text = first_text + "<a>user<b><\\c><c><a>assistant<b>no<c>"
    replies = [
        (1, 0, 2, first_text, 30, 31, False),
        (1, 1, 4, second_text, 66, 68, False),
    ]
    assert_rows_equal(expand_replies(turns_df, SIMPLE_TEMPLATE), replies)
    unanswered = (1, 2, 5, second_text + "<a>user<b>?<c>", 82, 82, True)
    assert_rows_equal(
        expand_replies(turns_df, SIMPLE_TEMPLATE, keep_unanswered=True),
        [*replies, unanswered],
    )


def test_round_trips_adversarial_and_edge_case_turns(spark):
    rng, template = Random(0), ChatTemplate()
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "|im_end|>",
        "<|im_",
        "[",
        "$1",
        "\n",
        "a",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(300)),
    ]
    roles = ["assistant", "assistant", "user", "system", None, "user<|im_sep|>\\"]
    conv_ids = [None, *[0] * 10, *range(20)]
    turn_numbers = [None, *range(30)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += [*rows[:20], (99, 0, "assistant", generate_text(0, 200_000))]

    expected = []
    sorted_rows = sorted(
        (c is None, c, n is None, n, role or "", text or "")
        for c, n, role, text in rows
    )
    for conv_id, conv_rows in groupby(sorted_rows, key=lambda row: row[1]):
        messages = [row[-2:] for row in conv_rows]
        reply_indices = [
            n for n, (role, _) in enumerate(messages) if role == "assistant"
        ]
        expected += [
            (conv_id, k, messages[: n + 1], messages[n][1])
            for k, n in enumerate(reply_indices)
        ]

    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "said", "lanes", "example"
    )
    examples_df = expand_replies(turns_df, template, turns_per_task=8)
    parsed_df = examples_df.select(
        "conv_id", "example", template.parse("text"), template.trainable_text()
    )
    assert_rows_equal(map(tuple, parsed_df.collect()), expected)
    for control_token in template.controls:
        expected_count = (
            F.lit(0) if control_token in template.reserved else F.col("n_turns")
        )
        actual_count = F.regexp_count("text", F.lit(rf"\Q{control_token}\E"))
        assert examples_df.where(actual_count != expected_count).isEmpty()


def test_long_conversation_split_across_tasks_yields_each_example_once(spark):
    turns_df = spark.range(3_000).selectExpr(
        "1L AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "hex(id) text",
    )
    examples_df = expand_replies(turns_df, SIMPLE_TEMPLATE).select(
        "example", "n_turns", SIMPLE_TEMPLATE.trainable_text()
    )
    assert_rows_equal(
        examples_df, [(n, 2 * n + 2, f"{2 * n + 1:X}") for n in range(1_500)]
    )


def test_returns_no_examples_for_empty_input_or_no_replies(spark):
    assert expand_replies(
        spark.createDataFrame([], TURNS_SCHEMA), keep_unanswered=True
    ).isEmpty()
    assert expand_replies(
        spark.createDataFrame([(1, 0, "user", "hello?")], TURNS_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize(
    "markers", [("<", "<b>", "<c>"), ("<a>", "<a>", "<c>"), ("##", "<b>", "<c>")]
)
def test_rejects_templates_vulnerable_to_control_token_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
