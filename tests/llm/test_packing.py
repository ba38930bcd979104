"""Tests for tokenization and sequence packing, including a lossless round trip."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelcast.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack,
    plan_sequences,
)
from reelcast.llm.tokenizing import CachingEncoder, tokenize_documents
from reelcast.runtime import create_local_dataframe
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    prose,
    tokenizer_path,
    with_conflicting_columns,
    with_edge_case_rows,
)


def n_sequences(patterns) -> int:
    return sum(pattern.n_sequences for pattern in patterns)


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_assigns_every_piece_once_within_capacity(counts):
    assigned_counts = Counter()
    for lengths, n_repeats in plan_sequences(counts, 60):
        assert 0 < sum(lengths.elements()) <= 60 and n_repeats > 0
        assigned_counts.update(
            {length: count * n_repeats for length, count in lengths.items()}
        )
    assert assigned_counts == counts


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 30)))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        free_space += [30] * all(space < length for space in free_space)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    actual = [
        30 - sum(length_counts.elements())
        for length_counts, n_repeats in best_fit_decreasing(Counter(lengths), 30)
        for _ in range(n_repeats)
    ]
    assert sorted(actual) == sorted(free_space)


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    counts = {4: 200, 3: 400}
    assert (
        n_sequences(plan_sequences(counts, 10)),
        n_sequences(best_fit_decreasing(counts, 10)),
    ) == (200, 234)


@pytest.mark.parametrize("typical_length", [20, 700])
def test_realistic_lengths_pack_within_one_sequence_of_lower_bound(typical_length):
    lengths = (
        np.random.default_rng(0)
        .lognormal(math.log(typical_length), 1, 5000)
        .astype(int)
        % 4096
        + 1
    ).tolist()
    assert (
        n_sequences(plan_sequences(Counter(lengths), 4096))
        <= math.ceil(sum(lengths) / 4096) + 1
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_preserves_token_ids(name, by_word):
    rng = random.Random(0)
    encoder = CachingEncoder(
        Path(tokenizer_path(name)).read_text("utf-8"), remembered_words=150
    )
    fragments = [
        *"a1Σİ'.é́中😀\xa0\x1c\x00 ",
        " ",
        " ",
        "\n",
        "\x0b",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    assert encoder.by_word == by_word
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(30)
        ]
        ids, offsets = encoder.encode([text.encode() for text in texts])
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = with_edge_case_rows(
        [prose(rng, rng.randrange(60)) for _ in range(150)]
        + ["a " * 63, "a " * 64]
        + ["hot"] * 90
    )
    pieces = tokenize_documents(
        with_conflicting_columns(documents(spark, rows)), tokenizer_path(), 64, end_id=1
    )
    packed = pack(with_conflicting_columns(pieces), 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }

    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 64, start, tuple(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        ]
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length].tolist()),
        )
        for row in packed.collect()
    ]
    assert_same_rows(actual, expected)
    n_tokens = sum(len(piece[-1]) for piece in expected)
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert sorted(sequences) == list(range(len(sequences))) and len(
        sequences
    ) <= 1.01 * math.ceil(n_tokens / 64)
    assert_extra_columns_preserved(packed, "offset")


def test_packing_is_independent_of_input_partitioning(spark):
    pieces = create_local_dataframe(
        spark, [(i % 40, i % 7 + 1) for i in range(300)], "doc_id long, length int"
    )
    assert_same_rows(
        pack(pieces.repartition(5), 9), rows_of(pack(pieces.coalesce(1), 9))
    )


@pytest.mark.parametrize("length", [None, 0, 10])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 9"):
        pack(create_local_dataframe(spark, [(length,), (9,)], "length int"), 9)
