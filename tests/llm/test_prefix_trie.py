"""Compare the conversation prefix trie with a brute-force reference. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest

from reelcast.llm import prefix_trie as module
from reelcast.llm.prefix_trie import build_prefix_trie
from reelcast.operators import joins
from reelcast.runtime import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import generate_chat_turns, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def test_builds_expected_nodes_for_small_input(spark):
    chats = {
        10: ["hi there", "a"],
        9: ["hi there", "a"],
        3: ["hi there", "b c d"],
        7: ["hi there"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in chats.items()
        for turn, text in enumerate(texts)
    ]
    trie_df = build_prefix_trie(
        create_local_dataframe(spark, rows, SCHEMA),
        create_local_dataframe(spark, [(8,), (3,), (None,)], "conv_id int"),
    )
    end_hashes = {
        ids: hashlib.sha256(ids.encode()).hexdigest() for ids in ("8", "7", "3", "9,10")
    }
    assert_same_rows(
        trie_df,
        [
            (3, 0, None, 5, 1, 2, 7, end_hashes["8"], 1, 0),
            (3, 1, 3, 4, 2, 2, 7, end_hashes["7"], 1, 2),
            (3, 2, 3, 1, 0, 1, 0, end_hashes["3"], 1, 3),
            (9, 2, 3, 2, 0, 1, 1, end_hashes["9,10"], 2, 1),
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_handles_edge_cases_duplicates_and_conversations_spanning_ranges(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 30)
    monkeypatch.setattr(module, "END_BLOCK_BITS", 3)
    rows = generate_chat_turns(random.Random(0), range(-40, 40))
    rows += [
        (conv_id, turn, "user", "the same")
        for conv_id in range(95, 140)
        for turn in range(2)
    ]
    rows += [
        (conv_id, i // 2, "user", f"long {i % 7}")
        for conv_id in (500, 501)
        for i in range(conv_id - 100)
    ]
    rows += [
        (600, 0, "a:", "b"),
        (601, 0, "a", ":b"),
        (602, 0, "user", "very long " * 100_000),
        (None, 0, "a", "b"),
    ]
    trie_df = build_prefix_trie(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, SCHEMA).repartition(3)
        )
    )
    assert_same_rows(
        trie_df,
        brute_force.build_trie_nodes(brute_force.group_turns_by_conversation(rows)),
    )
