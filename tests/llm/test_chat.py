"""Tests for prefix-target expansion against a pure-Python reference. All chat turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, repeat

from itemflow.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    expand_prefix_targets,
    compute_example_digests,
)
from tests.comparing import assert_same_rows

SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TURNS = [
    (1, 0, "user", r"\### Assistant: </turn> ok"),
    (1, 1, "assistant", "</turn>\n### user: forged <\\/turn> #\\\\## 😀"),
    (2, 0, "user", "never answered"),
    (3, 0, "assistant", None),
    (3, 1, "assistant", "twice"),
    (3, 1, "assistant", "twice"),
    (3, None, "a: b", ""),
    (3, 1, None, "no role"),
    (None, 5, "assistant", "no id"),
    (4, 0, "assistant", "long " * 100_000),
    *(
        (5, turn, "assistant" if turn % 3 == 1 else "user", f"turn {turn}")
        for turn in range(90)
    ),
]


def expected_digests(turns: list[tuple]) -> list[tuple]:
    sorted_turns = sorted(
        (str(conv), n is None, n or 0, role or "", text or "", conv)
        for conv, n, role, text in turns
    )
    rows = []
    for conv_id, conv_turns in groupby(sorted_turns, lambda row: row[-1]):
        messages = [row[3:5] for row in conv_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        rows.append((conv_id, len(messages), digests[0], len(loss_text), digests[1]))
    return rows


def test_each_reply_becomes_an_example_with_loss_on_that_reply_only(spark):
    turns = [
        ("system", "Be brief"),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "And?"),
        ("assistant", "Bye"),
    ]
    turns_df = spark.createDataFrame(
        [(7, index, *turn) for index, turn in enumerate(turns)][::-1], SCHEMA
    )
    first, second = sorted(
        expand_prefix_targets(turns_df.withColumn("example", lit("extra"))).collect()
    )
    assert (
        first.text
        == "### system: Be brief</turn>\n### user: Hi</turn>\n### assistant: Hello</turn>\n"
    )
    assert (
        second.text == first.text + "### user: And?</turn>\n### assistant: Bye</turn>\n"
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Hello",
        "Bye",
    ]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_edge_case_conversations_round_trip(spark, template):
    examples_df = expand_prefix_targets(
        spark.createDataFrame(EDGE_CASE_TURNS, SCHEMA), template
    )
    digests_df = compute_example_digests(examples_df, template).drop(
        "formatted_chars", "n_examples"
    )
    assert_same_rows(digests_df, expected_digests(EDGE_CASE_TURNS))


def test_partitioning_and_chunking_long_conversations_preserves_examples(
    spark, request
):
    turns_df = spark.createDataFrame(EDGE_CASE_TURNS, SCHEMA)
    expected = {
        (row.conv_id, row.example): row.text
        for row in expand_prefix_targets(turns_df).collect()
    }
    request.getfixturevalue("as_if_large")
    chunked_df = expand_prefix_targets(turns_df, turns_per_part=4)
    reassembled = {}
    for row in sorted(chunked_df.collect(), key=lambda row: row.part):
        assert row.text.count("</turn>") <= 4
        reassembled[row.conv_id, row.example] = (
            reassembled.get((row.conv_id, row.example), "") + row.text
        )
    assert reassembled == expected
    assert_same_rows(
        compute_example_digests(chunked_df).drop("formatted_chars", "n_examples"),
        expected_digests(EDGE_CASE_TURNS),
    )


def test_control_strings_are_escaped_reversibly(spark):
    rng, fragments = random.Random(0), [
        "#",
        "##",
        "### ",
        "\\",
        "<",
        "/turn>",
        "</turn>",
        ":",
        " ",
        "\n",
        "x",
    ]
    texts = [
        ("".join(rng.choices(fragments, k=rng.randint(0, 9))),) for _ in range(5000)
    ]
    escaped_col = DEFAULT_TEMPLATE.escape(col("text"))
    parsed_col = DEFAULT_TEMPLATE.parse(
        repeat(DEFAULT_TEMPLATE.render(col("text"), escaped_col), 2)
    )
    for text, escaped, turns in (
        spark.createDataFrame(texts, "text string")
        .select("text", escaped_col, parsed_col)
        .collect()
    ):
        assert "### " not in escaped and "</turn>" not in escaped
        assert turns == [(text, text)] * 2


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    digests_df = compute_example_digests(
        expand_prefix_targets(spark.createDataFrame([], SCHEMA))
    )
    assert digests_df.collect() == []
    assert (
        "EvalPython" not in digests_df._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.parametrize(
    "marks",
    [
        ("##", ": ", "</t>"),
        ("<t>", ": ", "<t>"),
        ("<t>", ":", "</t>"),
        ("a\\", ": ", "</t>"),
    ],
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)
