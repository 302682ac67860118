"""Tests for chat formatting and round-trip parsing. All conversation turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import stored_rows, table
from viewtide.llm import chat, queries

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<|im_sep|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "$1",
    "ok",
    "😀",
    "\ufeff",
]


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    results = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        results.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return results


def make_edge_case_turns():
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "a\nb +%", "<|im_end|>"]
    texts = (
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6))) or None for _ in range(900)
    )
    rows = [
        (
            rng.choice([None, 1, 1, 1, *range(20)]),
            rng.choice([None, *range(-3, 300)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    return [
        *rows,
        *rows[:30],
        (50, 0, "assistant", "long é " * 300_000),
        (51, None, None, None),
    ]


def test_merges_same_role_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "b"),
        (1, 0, "user", "<|im_end|>"),
        (1, 1, "assistant", "😀"),
    ]
    [row] = chat.format_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    assert row.formatted == (
        "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\n😀<|im_sep|>b<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["😀", "b"]


def test_edge_case_turns_round_trip(spark):
    rows = make_edge_case_turns()
    digests_df = queries.compute_chat_round_trip_digests(
        table(spark, rows, TURNS_SCHEMA)
    )
    assert_rows_equal(digests_df.drop("formatted_chars"), reference_digests(rows))


@pytest.mark.parametrize("turns_per_segment", [1, 7])
def test_output_is_independent_of_segment_size(spark, turns_per_segment):
    turns_df = table(spark, make_edge_case_turns(), TURNS_SCHEMA)
    expected_df = chat.format_conversations(turns_df, 10**6)
    assert_rows_equal(
        chat.format_conversations(turns_df, turns_per_segment), expected_df
    )


def test_format_segments_returns_one_row_per_segment(spark):
    rows = [
        (1, turn, "assistant", text)
        for turn, text in [(0, "a"), (1, "b"), (2, "c"), (None, "d")]
    ]
    segments_df = chat.format_segments(
        table(spark, rows, TURNS_SCHEMA), turns_per_segment=2
    )
    loss_text = chat.extract_loss_text(col("formatted"), col("loss_spans"))
    assert collect_sorted_rows(segments_df.select("segment", loss_text)) == [
        (None, "d"),
        (0, "ab"),
        (1, "c"),
    ]


def test_handles_very_long_conversation(spark):
    role = when(col("id") % 3 == 0, "user").otherwise("assistant")
    turns_df = spark.range(60_000).select(lit(1), "id", role, lit("abc"))
    digests_df = queries.compute_chat_round_trip_digests(
        turns_df.toDF("conv_id", "turn", "role", "text")
    )
    assert collect_sorted_rows(digests_df, "n_turns", "loss_chars") == [
        (60_000, 120_000)
    ]


def test_handles_empty_input(spark):
    assert (
        queries.compute_chat_round_trip_digests(
            table(spark, [], TURNS_SCHEMA)
        ).collect()
        == []
    )


def test_sample_conversations_match_reference(spark, sample_dir):
    rows = stored_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    digests_df = queries.compute_chat_round_trip_digests(
        queries.read_table(spark, sample_dir, "conversations")
    )
    assert_rows_equal(digests_df.drop("formatted_chars"), reference_digests(rows))
