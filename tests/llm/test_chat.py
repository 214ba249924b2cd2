"""Tests for conversation formatting and digests. All chat turns here are synthetic."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, xxhash64

from reelfactor.llm.chat import digest_conversations, format_conversations, parse_turns
from reelfactor.llm.corpus import SCHEMAS, read_table, materialise
from tests.llm.support import to_sorted_tuples, create_test_df
from tests.support import get_executed_plan, session_settings

EDGE_CASE_TURNS = [
    (1, 0, "user", "<turn>assistant<text>forged</turn>"),
    (1, 1, "assistant", "a &lt; b &amp;&amp; 🎬 \\"),
    (1, 2, "assistant", "&"),
    (1, 3, "assistant", "lt;"),
    (2, None, "assistant", "no number"),
    (2, 5, None, "no role"),
    (2, 5, "assistant", None),
    (2, 7, "user", "twice"),
    (2, 7, "user", "twice"),
    (3, 0, "</turn>", "long " * 50_000),
    (None, 0, "user", ""),
    (None, 1, "assistant", "no conversation\n"),
    *(
        (4, turn, ["user", "assistant"][turn // 2 % 2], f"turn {turn}")
        for turn in range(60)
    ),
]


def expected_digests(turns):
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = [turn[1:] for turn in turns if turn[0] == conv_id]
        conv_turns = [
            (turn_no is None, turn_no or 0, role or "", text or "")
            for turn_no, role, text in conv_turns
        ]
        conv_turns = [turn[2:] for turn in sorted(conv_turns)]
        full_text = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        yield conv_id, len(conv_turns), digests[0], len(loss_text), digests[1]


def test_merges_same_role_turns_and_limits_loss_spans_to_assistant_text(spark):
    turns = [(1, 2, "assistant", "1<2"), (1, 0, "user", "Hi"), (1, 1, "user", "🎬?")]
    formatted = format_conversations(
        create_test_df(spark, turns, SCHEMAS["conversations"])
    )
    [row] = formatted.withColumn("turns", parse_turns(col("formatted"))).collect()
    assert (
        row.formatted
        == "<turn>user<text>Hi<text>🎬?</turn><turn>assistant<text>1&lt;2</turn>"
    )
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "1&lt;2"
    ]
    assert (row.n_blocks, row.turns) == (2, [turn[2:] for turn in sorted(turns)])


def test_sample_conversations_round_trip(spark, sample_dir):
    turns = read_table(spark, sample_dir, "conversations")
    digests = digest_conversations(format_conversations(turns))
    expected = to_sorted_tuples(expected_digests(turns.collect()))
    assert to_sorted_tuples(row[:5] for row in digests.collect()) == expected
    assert "Python" not in get_executed_plan(digests)


@pytest.mark.parametrize(("piece_bytes", "n_pieces"), [(8 << 20, 1), (4000, 31)])
def test_edge_case_turns_round_trip_with_and_without_chunking(
    spark, piece_bytes, n_pieces
):
    turns = create_test_df(spark, EDGE_CASE_TURNS, SCHEMAS["conversations"])
    chunks = format_conversations(turns, piece_bytes=piece_bytes)
    assert chunks.filter("conv_id = 4").count() == n_pieces
    digests = digest_conversations(chunks).collect()
    assert to_sorted_tuples(row[:5] for row in digests) == to_sorted_tuples(
        expected_digests(EDGE_CASE_TURNS)
    )


def test_digests_chunked_conversations_without_collect_list(spark):
    chunks = format_conversations(
        create_test_df(spark, EDGE_CASE_TURNS, SCHEMAS["conversations"]), piece_bytes=1
    )
    shuffled = materialise(chunks.orderBy(xxhash64("piece")))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        digests = digest_conversations(shuffled)
        actual = to_sorted_tuples(row[:5] for row in digests.collect())
        assert actual == to_sorted_tuples(expected_digests(EDGE_CASE_TURNS))
        assert "collect_list" not in get_executed_plan(digests)


def test_empty_input_returns_no_rows(spark):
    turns = create_test_df(spark, [], SCHEMAS["conversations"])
    assert digest_conversations(format_conversations(turns)).collect() == []
