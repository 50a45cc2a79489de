"""Convert conversations into prefix-target training examples.

Each assistant turn becomes a separate example: all earlier turns are its context, and only the
reply contributes to the loss. A turn is formatted as ``<|role|>``, a newline, its text, ``</s>``
and a newline. No Python runs on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import column
from quayside.operators.lookup import lookup_join

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# Chat template delimiters, plus strings that common chat tokenizers treat as control tokens.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

_LAST_SEGMENT = (1 << 63) - 1
_SEGMENT_POSITION_TYPE = (
    "struct<first_example: bigint, n_replies: bigint, is_answered: boolean>"
)


def escape(text: Column) -> Column:
    """Insert a backslash after each control string's first character and double existing ones."""
    patterns = [
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in CONTROL_STRINGS
    ]
    return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_prefix_targets(
    turns: DataFrame,
    target_role: str = "assistant",
    train_turn_end: bool = True,
    keep_unanswered: bool = False,
    turns_per_segment: int | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Build one example per ``target_role`` turn from a DataFrame with one row per turn.

    Returns the ID, ``example_no`` (zero-based), ``n_turns``, the formatted ``text``, the loss mask
    as ``loss_start`` (zero-based code point offset) and ``loss_length``, and ``is_whole``, which is
    true if the example contains the entire conversation. ``train_turn_end`` includes the reply's
    end marker in the loss. With ``keep_unanswered``, a conversation that does not end in a reply
    gets a final example with an empty mask, so that no turn is dropped.

    By default each example is one row, so its conversation must fit in a task. ``turns_per_segment``
    removes that limit: conversations are split at multiples of that turn number, and each segment
    is formatted and expanded independently. An example then has one row per ``segment`` up to its
    reply; concatenate their texts in segment order to rebuild it. Turn counts and masks are
    relative to each row, and ``is_split`` flags conversations with multiple segments.

    Turns are ordered by number (nulls last), then by role and text; duplicates are kept. A null
    role or text is treated as empty, and rows with a null ID form one conversation. Empty input
    yields no examples. Nothing is truncated, and the shuffle happens before turns are replicated
    as context.
    """
    if turns_per_segment is not None and turns_per_segment < 1:
        raise ValueError("needs turns_per_segment >= 1")
    role, text = (
        F.coalesce(column(name).cast("string"), F.lit(""))
        for name in (role_column, text_column)
    )
    normalized = (
        turns.select(column(id_column), column(turn_column), role, text)
        .toDF("id", "turn", "role", "text")
        .withColumn("is_reply", F.col("role") == target_role)
    )
    if turns_per_segment is None:
        segment_defaults = {
            "segment": F.lit(0).cast("bigint"),
            "place": F.lit(None).cast(_SEGMENT_POSITION_TYPE),
        }
        segments = _format_turns(normalized, ["id"], train_turn_end).withColumns(
            segment_defaults
        )
    else:
        segment = F.coalesce(
            F.floor(F.col("turn") / turns_per_segment), F.lit(_LAST_SEGMENT)
        )
        normalized = normalized.withColumn("segment", segment)
        key = ["id", "segment"]
        segments = lookup_join(
            _format_turns(normalized, key, train_turn_end),
            _compute_segment_positions(normalized),
            key,
            "segment",
        )
    return _expand_segments(segments, keep_unanswered).withColumnRenamed(
        "id", id_column
    )


def _format_turns(turns: DataFrame, key: list[str], train_turn_end: bool) -> DataFrame:
    """Concatenate formatted turns per key, with ``targets`` spans and a no-loss ``context`` span."""
    cumulative_window = (
        Window.partitionBy(*key)
        .orderBy(F.asc_nulls_last("turn"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    formatted_turn = F.concat(
        F.lit(ROLE_START), escape(F.col("role")), F.lit(ROLE_END), "body"
    )
    body_length = F.length("body").cast("bigint")
    target = _target_struct(
        n_turns=F.col("position"),
        stop=F.col("stop"),
        loss_start=F.col("stop") - len(TURN_END) - body_length,
        loss_length=body_length + (len(TURN_END.rstrip()) if train_turn_end else 0),
    )
    end_offset = F.max("stop")
    context = _target_struct(
        n_turns=F.count("*"),
        stop=end_offset,
        loss_start=end_offset,
        loss_length=F.lit(0),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "written")))
    return (
        turns.withColumn("position", F.count("*").over(cumulative_window))
        .withColumn("body", escape(F.col("text")))
        .withColumn("written", F.concat(formatted_turn, F.lit(TURN_END)))
        .withColumn("stop", F.sum(F.length("written")).over(cumulative_window))
        .groupBy(*key)
        .agg(
            F.array_join(sorted_turns["written"], "").alias("whole"),
            F.sort_array(F.collect_list(F.when(F.col("is_reply"), target))).alias(
                "targets"
            ),
            context.alias("context"),
        )
    )


def _compute_segment_positions(turns: DataFrame) -> DataFrame:
    """Compute segment positions (``place``) in multi-segment conversations without reading text."""
    conversation_window = Window.partitionBy("id")
    prior_replies = F.sum("replies").over(
        conversation_window.orderBy("segment")
    ) - F.col("replies")
    position = F.struct(
        prior_replies.alias("first_example"),
        F.sum("replies").over(conversation_window).alias("n_replies"),
        F.max_by("ends_in_reply", "segment")
        .over(conversation_window)
        .alias("is_answered"),
    )
    return (
        turns.groupBy("id", "segment")
        .agg(
            F.count_if("is_reply").alias("replies"),
            F.max_by("is_reply", F.struct("turn", "role")).alias("ends_in_reply"),
        )
        .select(
            "id",
            "segment",
            F.when(F.count("*").over(conversation_window) > 1, position).alias("place"),
        )
        .dropna(subset="place")
    )


def _expand_segments(segments: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Explode each segment into one row per reply in it and one context row per later example."""
    ends_in_reply = F.array_contains("targets.n_turns", F.col("context.n_turns"))
    is_answered = F.coalesce("place.is_answered", ends_in_reply)
    needs_extra_example = ~is_answered & F.lit(keep_unanswered)
    first_example = F.coalesce("place.first_example", F.lit(0))
    last_example = (
        F.coalesce("place.n_replies", F.size("targets"))
        + needs_extra_example.cast("int")
        - 1
    )
    example_numbers = F.when(
        first_example <= last_example,
        F.sequence(first_example.cast("int"), last_example.cast("int")),
    )
    segment_target = F.get("targets", (F.col("example_no") - first_example).cast("int"))
    return (
        segments.withColumn("example_no", F.explode(example_numbers))
        .withColumn("target", F.coalesce(segment_target, "context"))
        .select(
            *("id", "example_no", "target.n_turns"),
            F.substring("whole", 1, F.col("target.stop").cast("int")).alias("text"),
            *("target.loss_start", "target.loss_length"),
            (
                (F.col("example_no") == last_example)
                & (is_answered | needs_extra_example)
            ).alias("is_whole"),
            "segment",
            F.col("place").isNotNull().alias("is_split"),
        )
    )


def _target_struct(**fields: Column) -> Column:
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in fields.items())
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(
            F.substr(turn, F.lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_target_text() -> Column:
    """Return the unescaped text selected by an example's loss mask."""
    start, length = (F.col(name).cast("int") for name in ("loss_start", "loss_length"))
    return unescape(F.substring("text", start + 1, length))
