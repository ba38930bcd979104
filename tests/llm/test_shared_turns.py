"""Tests for joining turns to trie nodes and dropping prefix conversations. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelcast.llm.prefix_trie import (
    drop_prefix_conversations,
    build_prefix_trie,
    with_node_turns,
)
from reelcast.operators import joins
from reelcast.runtime import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.brute_force import group_turns_by_conversation
from tests.llm.corpora import generate_chat_turns

LONG_CHAT = [(500, turn // 2, "user", f"line {turn % 3}") for turn in range(400)]
EDGE_CASE_TURNS = [
    (None, 0, "user", "lost"),
    (501, None, None, None),
    (501, None, None, None),
    (502, 0, "a", "b " * 50_000),
]
TURNS = (
    generate_chat_turns(random.Random(0), list(range(60))) + LONG_CHAT + EDGE_CASE_TURNS
)


def make_turn_df(spark, rows: list[tuple]):
    turns_df = create_local_dataframe(
        spark, rows, "conv_id long, turn int, role string, text string"
    )
    return turns_df.withColumns({"row": F.lit("own"), "depth": F.lit(-1)})


@pytest.mark.parametrize("rows", [TURNS, []], ids=["odd", "empty"])
def test_every_prefix_is_stored_once_with_its_last_turn(spark, rows):
    min_id_by_prefix = {}
    for conv_id, turns in sorted(group_turns_by_conversation(rows).items()):
        for depth in range(len(turns) + 1):
            min_id_by_prefix.setdefault(turns[:depth], conv_id)
    expected = [
        (conv_id, len(prefix), *(prefix[-1] if prefix else (None, None)))
        for prefix, conv_id in min_id_by_prefix.items()
    ]
    turns_df = make_turn_df(spark, rows)
    assert_same_rows(
        with_node_turns(build_prefix_trie(turns_df), turns_df).select(
            "conv_id", "depth", "role", "text"
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [TURNS, []], ids=["odd", "empty"])
def test_drops_prefix_and_duplicate_conversations(spark, monkeypatch, rows):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    conversations = group_turns_by_conversation(rows).items()
    expected_ids = {
        conv_id
        for conv_id, turns in conversations
        if not any(
            other_turns[: len(turns)] == turns
            and (other_turns != turns or other_id < conv_id)
            for other_id, other_turns in conversations
        )
    }
    assert not rows or 3 < len(expected_ids) < len(conversations)
    expected = [(*row, "own", -1) for row in rows if row[0] in expected_ids]
    assert_same_rows(drop_prefix_conversations(make_turn_df(spark, rows)), expected)
