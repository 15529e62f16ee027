"""Tests for chat deduplication and rendering. All chat turns are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.support import LONG_TEXT, create_df
from tests.support import to_dicts, index_by_key
from tillbook.llm.chats import collapse_snapshots, render_chats


def create_logs_df(spark, rows):
    base_df = create_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    return base_df.withColumns(
        dict.fromkeys(
            ("position", "digest", "before", "hash", "_group"), F.lit("extra")
        )
    )


def test_maximal_conversations_match_brute_force(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = {
        conv_id: rng.choices(messages, k=rng.randint(1, 6)) for conv_id in range(300)
    }
    rows = [
        (conv_id, conv_id + 3 * i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]

    def is_superseded_by(conv_id, other_id):
        chat = chats[conv_id]
        return chats[other_id][: len(chat)] == chat and (
            len(chats[other_id]) > len(chat) or other_id < conv_id
        )

    expected = {
        conv_id: (
            "".join("%s:%s;" % turn for turn in chat),
            list(chats.values()).count(chat),
        )
        for conv_id, chat in chats.items()
        if not any(is_superseded_by(conv_id, other_id) for other_id in chats)
    }
    rendered_df = render_chats(
        collapse_snapshots(create_logs_df(spark, rows)), "%s:%s;"
    )
    assert index_by_key(rendered_df, "conv_id", "rendered", "n_copies") == expected


def test_long_conversation_is_rendered_in_parts(spark):
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, length in ((1, 599), (2, 600))
        for turn in range(length)
    ]
    parts = to_dicts(
        render_chats(collapse_snapshots(create_logs_df(spark, rows))).orderBy("part")
    )
    assert [(part["conv_id"], part["n_turns"]) for part in parts] == [
        (2, 256),
        (2, 256),
        (2, 88),
    ]
    expected_text = "".join(
        f"<|im_start|>user\n{turn}<|im_end|>\n" for turn in range(600)
    )
    assert "".join(part["rendered"] for part in parts) == expected_text


def test_detects_prefixes_across_parts(spark):
    chats = {
        1: "abcde",
        2: "ab",
        3: "abc",
        4: "abcd",
        5: "cd",
        6: "cdabe",
        7: "xbcd",
        8: "abcde",
        9: "e",
        10: "ba",
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, chat in chats.items()
        for turn, text in enumerate(chat)
    ]
    parts = to_dicts(
        collapse_snapshots(create_logs_df(spark, rows * 3), part_turns=2).orderBy(
            "conv_id", "part"
        )
    )
    actual = [
        (part["conv_id"], "".join(message["text"] for message in part["messages"]))
        for part in parts
    ]
    expected = {1: "ab cd e", 6: "cd ab e", 7: "xb cd", 9: "e", 10: "ba"}
    assert actual == [
        (conv_id, part) for conv_id, chat in expected.items() for part in chat.split()
    ]
    assert {part["conv_id"] for part in parts if part["n_copies"] == 2} == {1}


def test_texts_are_shuffled_once(spark):
    rendered_df = render_chats(
        collapse_snapshots(
            create_logs_df(spark, [(1, 0, "user", "a"), (1, 1, "assistant", "b")])
        )
    )
    assert (
        rendered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 0, None, None),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 0, "user", "x"),
        (2, 0, "user", "y"),
        (3, 5, "user", "y"),
        (3, 5, "user", "x"),
        (4, 0, "u", LONG_TEXT),
    ]
    actual = index_by_key(
        render_chats(collapse_snapshots(create_logs_df(spark, rows)), "%s:%s;"),
        "conv_id",
        "rendered",
    )
    assert actual.pop(2) in ("user:x;user:y;", "user:y;user:x;")
    assert actual == {1: "unknown:;user:last;", 4: f"u:{LONG_TEXT};"}


def test_empty_input_returns_no_chats(spark):
    assert render_chats(collapse_snapshots(create_logs_df(spark, []))).isEmpty()
