"""Tests for resampling sources to match target mixture weights."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from reelcast.llm.mixing import mix_sources, plan_mix
from reelcast.operators import joins
from reelcast.runtime import create_local_dataframe
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import assert_extra_columns_preserved, with_conflicting_columns

# Number of ten-word documents per source, in code point order with nulls last.
SOURCE_SIZES = {"": 20, "B": 140, "a": 1500, "blank": 0, "é": 300, None: 40}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    rows = [(doc_id, "one\ttwo  " * 5, source) for doc_id, source in enumerate(sources)]
    rows[1:3] = [rows[0], (None, *rows[0][1:])]
    rows += [(-1, None, "blank"), (-2, " \n", "blank")]
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "doc_id long, text string, source string"
        ).repartition(3)
    )


def test_targets_are_capped_at_3x_source_size_and_excess_is_redistributed(docs):
    # The weights are 5, 2, 1, 5, 2, 1 over 20,000 words. "" and null are capped at 600 and 1,200. Redistributing the
    # excess pushes "B" past its cap of 4,200 and then "é" past its cap of 9,000, leaving 5,000 for "a".
    targets = {"": 600, "B": 4200, "a": 5000, "blank": 0, "é": 9000, None: 1200}
    plan = plan_mix(docs, (5, 2, 1))
    sampled_words = Counter()
    for row in plan.collect():
        assert (row.source_size, row.target) == (
            10 * SOURCE_SIZES[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.copies in (math.floor(row.rate), math.ceil(row.rate))
            and row.copies <= 3
        )
        sampled_words[row.source] += row.size * row.copies
    assert sampled_words == targets | {"a": pytest.approx(5000, rel=0.1)}
    assert_extra_columns_preserved(plan, "size", "rate", "copies")


def test_mix_matches_plan_across_broadcast_and_salted_joins(docs, monkeypatch):
    weights = {"a": 3, None: 1, "absent": 9}
    plan = plan_mix(docs, weights, share=0.2).collect()
    assert {(row.source, row.target) for row in plan if row.target} == {
        ("a", 3000),
        (None, 1000),
    }
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    mixed = mix_sources(docs.repartition(2), weights, share=0.2)
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.select("doc_id"),
        [(row.doc_id,) for row in plan for _ in range(row.copies)],
    )


def test_sampling_varies_by_seed_and_uses_no_python_udfs(docs, capsys):
    first, second = (
        mix_sources(docs, [1], seed=seed).select("doc_id") for seed in (1, 2)
    )
    assert Counter(rows_of(first)) != Counter(rows_of(second))
    first.explain()
    assert "Python" not in capsys.readouterr().out
