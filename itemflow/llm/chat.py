"""Expand conversations into training examples: one per assistant turn, with all earlier turns as context.

Uses only built-in Spark functions.
"""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    floor,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from itemflow.llm.tasks import text_or_empty
from itemflow.operators.ordered import OrderedGroups
from itemflow.operators.skew import task_count

TRAINED_ROLE = "assistant"
TURNS_PER_PART = 128


@dataclass(frozen=True)
class ChatTemplate:
    r"""Delimiters for formatting a turn. The default format is ``### user: Hello</turn>`` followed by a newline.

    A delimiter inside a role or text is escaped with a backslash after its first character: ``<\/turn>``. If there
    are already backslashes at that position, one more is added. This prevents content from being parsed as a turn
    boundary and leaves all other text unchanged.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>"

    def __post_init__(self) -> None:
        delimiters = astuple(self)
        if any(
            len(delim) < 2 or "\\" in delim or "\n" in delim for delim in delimiters
        ):
            raise ValueError(
                "a control string has at least two characters, and no backslash or line break"
            )
        for (i, left), (j, right) in product(enumerate(delimiters), repeat=2):
            if (i != j and left in right) or any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            ):
                raise ValueError(
                    f"the control strings {left!r} and {right!r} can overlap"
                )

    def escape(self, text: Column) -> Column:
        return _escape(text, (self.turn_start, self.turn_end))

    def unescape(self, text: Column) -> Column:
        return _unescape(text, (self.turn_start, self.turn_end))

    def render(self, role: Column, escaped_text: Column) -> Column:
        header = concat(
            lit(self.turn_start), _escape(role, astuple(self)), lit(self.role_end)
        )
        return concat(header, escaped_text, lit(self.closing))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each a struct of ``role`` and ``text``."""

        def parse_turn(line: Column) -> Column:
            header = substring_index(line, self.role_end, 1)
            role = _unescape(
                substr(header, lit(len(self.turn_start) + 1)), astuple(self)
            )
            text = self.unescape(substr(line, length(header) + len(self.role_end) + 1))
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    @property
    def closing(self) -> str:
        return f"{self.turn_end}\n"


DEFAULT_TEMPLATE = ChatTemplate()


def expand_prefix_targets(
    conversations: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build one training example per assistant turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``example`` (zero-based), ``n_examples``, ``part``, ``text``, and the loss mask as the code
    point range [``loss_start``, ``loss_end``). Only the example's last reply is trainable. Any turns after the
    conversation's last reply go into a final example with an empty loss mask, so no turns are dropped.

    Each example is one row unless it exceeds ``turns_per_part`` turns, in which case it is split into ordered parts
    so that no task has to hold an entire long conversation in memory.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Null roles and texts become empty strings,
    duplicate rows count as separate turns, null IDs form one conversation, and extra columns are ignored.
    """
    parts = _split_into_parts(conversations, template, turns_per_part)
    is_multipart = col("n_turns") > turns_per_part
    # Each part is replicated for every later example, so repartition long conversations first to avoid skew.
    rebalanced = parts.filter(~is_multipart).union(
        parts.filter(is_multipart).repartition(task_count(parts), "conv_id", "part")
    )
    examples = rebalanced.withColumn(
        "example", explode(sequence(col("turns")[0]["example"], col("n_examples") - 1))
    )
    prefixes = examples.withColumn(
        "turns", F.filter("turns", lambda turn: turn["example"] <= col("example"))
    )
    last_turn = element_at("turns", -1)
    reply_chars = when(
        last_turn["example"] == col("example"), last_turn["reply_chars"]
    ).otherwise(0)
    loss_end = aggregate(
        "turns.chars",
        lit(-len(template.closing)).cast("long"),
        lambda acc, chars: acc + chars,
    )
    return prefixes.withColumn("loss_end", loss_end).select(
        "conv_id",
        "example",
        "n_examples",
        "part",
        concat_ws("", "turns.line").alias("text"),
        (col("loss_end") - reply_chars).alias("loss_start"),
        "loss_end",
    )


def trainable_text(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Return the unescaped text covered by an example row's loss mask."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return template.unescape(
        when(end > start, substring("text", start + 1, end - start)).otherwise("")
    )


def compute_example_digests(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute counts and checksums per ``conv_id`` for validating examples against the source before training.

    ``n_turns`` and ``turns_sha256`` (over each turn's role and text, both newline-terminated) are derived from the
    last example. ``loss_chars`` and ``loss_sha256`` cover the trainable text of all examples in order, and
    ``formatted_chars`` is the examples' total length. SHA-256 does not support partial aggregation, so unlike the
    expansion, this check collects one copy of each conversation into a single row.
    """
    turns = when(col("example") == col("n_examples") - 1, template.parse(col("text")))
    parsed_parts = examples.select(
        "conv_id",
        "example",
        "part",
        turns.alias("turns"),
        trainable_text(template).alias("loss"),
        length("text").alias("chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )

    def compute_digest(col_name: str) -> Column:
        chunks = collect_list(
            when(col(col_name) != "", struct("example", "part", col_name))
        )
        return sha2(concat_ws("", sort_array(chunks)[col_name]), 256)

    return (
        parsed_parts.withColumns(
            {"transcript": concat_ws("", lines), "n_turns": array_size("turns")}
        )
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            compute_digest("transcript").alias("turns_sha256"),
            F.sum(length("loss")).alias("loss_chars"),
            compute_digest("loss").alias("loss_sha256"),
            F.sum("chars").alias("formatted_chars"),
            (F.max("example") + 1).alias("n_examples"),
        )
    )


def _split_into_parts(
    conversations: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Group rendered ``turns`` into parts, tagging each turn with the first ``example`` that includes it."""
    turns = conversations.select(
        "conv_id",
        col("turn").isNull().alias("has_no_turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    is_reply = (col("role") == TRAINED_ROLE).cast("int")
    example_index = col("replies") - is_reply
    numbered_turns = (
        OrderedGroups.of(turns, ["conv_id"], ["has_no_turn", "turn", "role", "text"])
        .with_running_sum(place=lit(1), replies=is_reply)
        .with_totals(n_turns=count("*"), n_examples=F.max(example_index + 1))
        .rows.withColumn("text", template.escape(col("text")))
        .withColumn("line", template.render(col("role"), col("text")))
    )
    length_cols = length("line").alias("chars"), (is_reply * length("text")).alias(
        "reply_chars"
    )
    turn_struct = struct("place", example_index.alias("example"), "line", *length_cols)
    part_index = floor((col("place") - 1) / turns_per_part).alias("part")
    sorted_turns = sort_array(collect_list(turn_struct)).alias("turns")
    return numbered_turns.groupBy("conv_id", "n_turns", "n_examples", part_index).agg(
        sorted_turns
    )


def _escape(text: Column, delimiters: Sequence[str]) -> Column:
    pattern = "|".join(
        rf"{re.escape(delim[0])}(?=\\*{re.escape(delim[1:])})" for delim in delimiters
    )
    return regexp_replace(text, pattern, r"$0\\")


def _unescape(text: Column, delimiters: Sequence[str]) -> Column:
    pattern = "|".join(
        rf"(?<={re.escape(delim[0])}\\)(?=\\*{re.escape(delim[1:])})"
        for delim in delimiters
    )
    return regexp_replace(text, rf"\\(?:{pattern})", "")
