"""Tests for expanding conversations into training examples. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from quayside.llm import chat
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows, create_df, get_query_plan

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_creates_one_example_per_reply_with_prior_turns_as_context(spark, capsys):
    messages = zip(["user", "assistant"] * 3, ["Hi", "Yé😀", "And?", "No", "Oh"])
    turns_df = create_df(
        spark,
        TURN_SCHEMA,
        *reversed([(1, i, *turn) for i, turn in enumerate(messages)]),
    )
    examples_df = chat.expand_prefix_targets(turns_df)
    first_text = "<|user|>\nHi</s>\n<|assistant|>\nYé😀</s>\n"
    second_text = first_text + "<|user|>\nAnd?</s>\n<|assistant|>\nNo</s>\n"
    plan = get_query_plan(examples_df, capsys)
    assert plan.count("hashpartitioning") == 1 and "Python" not in plan
    assert_rows(
        examples_df.select(
            "example_no", "n_turns", "text", chat.extract_target_text(), "is_whole"
        ),
        [(0, 2, first_text, "Yé😀</s>", False), (1, 4, second_text, "No</s>", False)],
    )


def test_text_and_roles_round_trip_without_control_token_injection(spark):
    rng = random.Random(6)
    fragments = [
        *chat.CONTROL_STRINGS,
        *"<|>/s[]\\\n $",
        "\\\\",
        "\r\n",
        "😀",
        "$1",
        "<|assistant|>\n",
    ]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice(["assistant", "user", generate_random_text()]),
                generate_random_text(),
            )
            for _ in range(1 + conv_id % 5)
        ]
        for conv_id in range(400)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, conv in enumerate(conversations)
        for i, turn in enumerate(conv)
    ]
    examples_df = chat.expand_prefix_targets(
        create_df(spark, TURN_SCHEMA, *rows), train_turn_end=False
    )
    parsed_df = examples_df.select(
        "conv_id", "text", chat.parse_turns(F.col("text")), chat.extract_target_text()
    )
    actual = []
    for conv_id, text, turns, target_text in parsed_df.collect():
        assert list(map(tuple, turns)) == conversations[conv_id][: len(turns)]
        assert text.count("</s>") == len(turns)
        assert not any(marker in text for marker in ("<s>", "[INST]", "[/INST]"))
        actual.append((conv_id, len(turns) - 1, "assistant", target_text))
    assert_rows(actual, [row for row in rows if row[2] == "assistant"])


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, "assistant", None),
        *[(1, 0, "user", "b")] * 2,
        (1, 0, "user", "a"),
        (1, 5, None, ""),
        (None, 0, "user", "unanswered"),
        (2, 0, "assistant", long_text),
    ]
    turns_df = with_clashing_columns(create_df(spark, TURN_SCHEMA, *rows))
    examples_df = chat.expand_prefix_targets(turns_df, keep_unanswered=True)
    ordered_text = (
        "<|user|>\na</s>\n"
        + "<|user|>\nb</s>\n" * 2
        + "<||>\n</s>\n<|assistant|>\n</s>\n"
    )
    assert_rows(
        examples_df.select("conv_id", "text", chat.extract_target_text(), "is_whole"),
        [
            (1, ordered_text, "</s>", True),
            (None, "<|user|>\nunanswered</s>\n", "", True),
            (2, f"<|assistant|>\n{long_text}</s>\n", f"{long_text}</s>", True),
        ],
    )
    assert_rows(chat.expand_prefix_targets(create_df(spark, TURN_SCHEMA)), [])


@pytest.mark.parametrize(
    ("keep_unanswered", "broadcast_bytes"), [(False, "10m"), (True, -1)]
)
def test_concatenated_segments_match_unsegmented_examples(
    spark, configure, keep_unanswered, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = random.Random(3)
    turn_numbers = [None, *range(-4, 14)]
    roles = ["user", "assistant", "assistant", None]
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(roles),
            rng.choice([None, f"é</s>{i}"]),
        )
        for conv_id in [None, *range(150)]
        for i in range(rng.randrange(1, 14))
    ]
    turns_df = with_clashing_columns(create_df(spark, TURN_SCHEMA, *rows, *rows[:20]))

    def collect_examples(turns_per_segment):
        expanded_df = chat.expand_prefix_targets(
            turns_df,
            keep_unanswered=keep_unanswered,
            turns_per_segment=turns_per_segment,
        )
        examples = {}
        for row in (
            expanded_df.withColumn("loss", chat.extract_target_text())
            .orderBy("segment")
            .collect()
        ):
            key = row.conv_id, row.example_no, row.is_whole
            n_turns, text, target_text = examples.get(key, (0, "", ""))
            examples[key] = (
                n_turns + row.n_turns,
                text + row.text,
                target_text + row.loss,
            )
        return examples

    assert collect_examples(3) == collect_examples(None)
    assert_rows(
        chat.expand_prefix_targets(create_df(spark, TURN_SCHEMA), turns_per_segment=3),
        [],
    )


def test_long_conversation_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    turns_df = spark.range(4000).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "'Hm' AS text",
    )
    examples_df = chat.expand_prefix_targets(turns_df, turns_per_segment=20)
    partition_stats_df = examples_df.groupBy(F.spark_partition_id()).agg(
        F.sum("n_turns"), F.max("n_turns")
    )
    _, turn_counts, max_segment_sizes = zip(*partition_stats_df.collect())
    assert sum(turn_counts) == sum(range(2, 4001, 2))
    assert max(max_segment_sizes) == 20 and max(turn_counts) < 0.25 * sum(turn_counts)
