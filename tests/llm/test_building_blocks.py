"""Tests for word hashing, sharded sums, hash arrays, connected components and the scratch directory."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelcast.llm.cluster import ScratchDir
from reelcast.llm.components import connected_components, local_connected_components
from reelcast.llm.counting import PACKED_SCHEMA, ShardedSum, assign_shards
from reelcast.llm.hash_arrays import HashArrays
from reelcast.llm.words import (
    WORD_PATTERN,
    Words,
    distinct_per_text,
    mix,
    reduce_sliding_windows,
    iter_text_chunks,
)
from reelcast.runtime import ship_package_to_workers, create_local_dataframe
from tests.llm import brute_force

TEXT_FRAGMENTS = ["a", "é", "\x00", " ", "\n", "\x0b", "\x1c", "\xa0", "b" * 15]


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_words_match_pattern_and_hash_without_collisions(texts):
    words = Words([text.encode() for text in texts])
    expected = [
        word.encode() for text in texts for word in re.findall(WORD_PATTERN, text)
    ]
    assert (
        words.passages(np.arange(len(expected)), np.arange(len(expected)) + 1)
        == expected
    )
    assert words.counts.tolist() == [
        len(re.findall(WORD_PATTERN, text)) for text in texts
    ]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@pytest.mark.parametrize("width", [1, 2, 5, 8, 35])
def test_sliding_windows(width):
    values = np.random.default_rng(0).choice(3, 3000, p=[0.9, 0.05, 0.05])
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = reduce_sliding_windows(mix(values), width).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )
    assert reduce_sliding_windows(values, width, np.maximum).tolist() == list(
        map(max, windows)
    )
    assert len(reduce_sliding_windows(values[: width - 1], width)) == 0


def test_distinct_per_text_does_not_deduplicate_across_texts():
    actual = distinct_per_text(np.array([7, 3, 7, 7, 9]), np.array([0, 3, 3, 5, 5]))
    assert [part.tolist() for part in actual] == [
        [3, 7, 7, 9],
        [1, 2, 1, 1],
        [0, 2, 2, 4, 4],
    ]


def test_chunking_does_not_split_texts():
    chunks = [
        texts
        for _, texts in iter_text_chunks(
            pa.array(["a" * 500, None, "b", "c" * 500]), 300
        )
    ]
    assert len(chunks) > 1
    assert sum(chunks, []) == [b"a" * 500, b"", b"b", b"c" * 500]


@pytest.mark.parametrize("fan_out", [1024, 2])
def test_sharded_sum_with_one_or_three_shuffles(spark, fan_out):
    ship_package_to_workers(spark)
    rng = np.random.default_rng(0)
    counter = ShardedSum(7, n_keys=2, fan_out=fan_out)
    records = rng.integers(0, 30, (3, 5000)) * np.array([[1], [2**40], [70_000]])
    batches = [
        counter.deal(part[:2], part[2:])
        for part in np.split(records, [0, 1, 2000], axis=1)
    ]
    sharded_df = spark.createDataFrame(pa.Table.from_batches(batches), PACKED_SCHEMA)

    def to_arrow_table(_, sums) -> pa.Table:
        return pa.table([*sums.keys, sums.values[0]], list("abn"))

    expected = Counter()
    for key_a, key_b, value in records.T.tolist():
        expected[key_a, key_b] += value
    actual = counter.gather(
        sharded_df, to_arrow_table, "a long, b long, n long"
    ).collect()
    assert sorted(actual) == sorted((*key, total) for key, total in expected.items())


@pytest.mark.parametrize("compact", [False, True])
@pytest.mark.parametrize("size", [2, 50_000])
def test_hash_array_lookup_returns_stored_values_and_zeros_for_missing_keys(
    tmp_path, compact, size
):
    table = HashArrays.create(str(tmp_path), "test", 5, 2, compact)
    hashes = np.sort(mix(np.arange(size)))
    values = np.column_stack([np.arange(size) % 300 + 1, np.arange(size) % 2 * 2**40])
    for shard in np.unique(shards := assign_shards(hashes, 5)):
        table.write(shard, hashes[shards == shard], list(values[shards == shard].T))
    rows, row_indices = table.lookup(
        np.concatenate([hashes[::-1], mix(np.arange(size, size + 50_000))])
    )
    np.testing.assert_array_equal(
        rows[row_indices], np.concatenate([values[::-1], np.zeros((50_000, 2))])
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (7, 7),
        (199, 100),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    roots = brute_force.components(300, edges)
    assert local_connected_components(300, *np.array(edges).T).tolist() == roots
    actual = connected_components(
        create_local_dataframe(spark, edges, "node long, root long")
    ).collect()
    assert sorted(actual) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]


def test_scratch_dir_uses_checkpoint_dir_and_deletes_only_its_own_tables(spark):
    conf_before = spark.conf.getAll
    scratch = ScratchDir(spark, "test")
    owned_df = scratch.store(spark.range(3))
    other_df = ScratchDir(spark, "other").store(spark.range(2))
    assert spark.conf.get("spark.checkpoint.dir") in scratch.root
    scratch.discard(owned_df, other_df)
    assert not list(Path(scratch.root.removeprefix("file:")).iterdir())
    assert other_df.count() == 2
    assert spark.conf.getAll == conf_before
