"""Tests for the Kneser-Ney language model against a reference implementation of the textbook formulas."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyarrow import fs

from reelcast.llm import cluster, excerpts, hash_arrays, language_model
from reelcast.llm.counting import ShardedSum
from reelcast.llm.hash_arrays import HashArrays
from reelcast.llm.language_model import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    fit_language_model,
)
from reelcast.runtime import get_shared_folder
from tests.compare import assert_same_rows
from tests.llm.brute_force import KneserNey
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)

_RNG = random.Random(0)
TRAINING_ROWS = with_edge_case_rows(
    [prose(_RNG, size) for size in [20, 40, 60] * 30 + [30_000]] + ["the the " * 2000]
)
UNSEEN_ROWS = list(
    enumerate(
        [prose(_RNG, 50) for _ in range(20)] + ["never seen words", "KAKA kaka"], 1000
    )
)


def force_sharded_models(monkeypatch) -> None:
    """Treat every model as too large to distribute to the executors, and fail on any attempt to do so."""
    monkeypatch.setattr(language_model, "MAX_MAPPED_ENTRIES", -1)
    monkeypatch.delattr(HashArrays, "distribute")


@pytest.mark.parametrize(
    ("order", "sharded"), [(1, False), (3, False), (4, False), (1, True), (3, True)]
)
def test_scores_match_reference_model(spark, tmp_path, monkeypatch, order, sharded):
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 5000)
    if sharded:
        force_sharded_models(monkeypatch)
    model = fit_language_model(
        with_conflicting_columns(documents(spark, TRAINING_ROWS)), order, tmp_path
    )
    reference = KneserNey([text for _, text in TRAINING_ROWS], order)
    counts = Counter(
        ngram[-1] for _, text in TRAINING_ROWS for ngram in reference.ngrams(text)
    )
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    assert model.discounts[0] != FALLBACK_DISCOUNTS

    expected = []
    for doc_id, text in TRAINING_ROWS + UNSEEN_ROWS:
        token_counts, score = [
            counts[ngram[-1]] for ngram in reference.ngrams(text)
        ], reference.score(text)
        base_score = sum(
            math.log10((count + 0.1) / (model.n_tokens + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                base_score,
                score,
                10 ** (-score / len(token_counts)),
            )
        )
    scored = LanguageModel.load(str(tmp_path)).score(
        with_conflicting_columns(documents(spark, TRAINING_ROWS + UNSEEN_ROWS))
    )
    assert_same_rows(
        scored.select(
            "doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"
        ),
        expected,
    )
    assert_extra_columns_preserved(scored, "score")


@pytest.mark.parametrize("sharded", [False, True])
def test_multiple_waves_preserve_scores_and_clean_up_intermediate_counts(
    spark, monkeypatch, sharded
):
    training_docs = documents(spark, TRAINING_ROWS)
    docs = documents(spark, TRAINING_ROWS + UNSEEN_ROWS)
    expected = fit_language_model(training_docs).score(docs).drop("text").collect()
    monkeypatch.setattr(cluster, "PIECES_PER_WAVE", 1)
    monkeypatch.setattr(cluster, "MAX_WAVES", 2)
    monkeypatch.setattr(excerpts, "BUNDLE_BYTES", 50_000)
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 5000)
    monkeypatch.setattr(language_model, "ShardedSum", partial(ShardedSum, fan_out=3))
    if sharded:
        force_sharded_models(monkeypatch)
    assert_same_rows(
        fit_language_model(training_docs).score(docs).drop("text"),
        list(map(tuple, expected)),
        tolerance=0,
    )
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    assert list(shared_dir.glob("waves-*"))
    assert not list(shared_dir.glob("waves-*/**/*.parquet"))


def test_only_ngram_orders_over_size_limit_stay_sharded(spark, monkeypatch):
    model = fit_language_model(documents(spark, TRAINING_ROWS))
    docs = documents(spark, TRAINING_ROWS + UNSEEN_ROWS)
    expected = list(map(tuple, model.score(docs).drop("text").collect()))
    distributed_tables = []
    monkeypatch.setattr(
        language_model, "MAX_MAPPED_ENTRIES", model.n_types + sum(model.n_ngrams[:2])
    )
    monkeypatch.setattr(
        HashArrays, "distribute", lambda table, _: distributed_tables.append(table)
    )
    assert_same_rows(model.score(docs).drop("text"), expected, tolerance=0)
    assert distributed_tables == [model.vocabulary, *model.ngrams[:2]]
    assert_same_rows(
        replace(model, n_ngrams=None).score(docs).drop("text"), expected, tolerance=0
    )


@pytest.mark.parametrize(
    "context",
    [("start", "start"), (b"kaka", b"kaka"), (b"the", b"the"), (b"new", b"kalo")],
)
def test_reference_probabilities_sum_to_one(context):
    reference = KneserNey([text for _, text in TRAINING_ROWS], 3)
    assert sum(
        reference.chance(context + unigram)
        for unigram in [*reference.counts[1], (b"unknown",)]
    ) == pytest.approx(1)


@pytest.mark.parametrize("sharded", [False, True])
def test_handles_empty_training_corpus(spark, monkeypatch, sharded):
    if sharded:
        force_sharded_models(monkeypatch)
    model = fit_language_model(documents(spark, []))
    scored = model.score(documents(spark, [(1, "a b")]))
    assert_same_rows(scored.drop("text"), [(1, 3, 0, 0.0, 0.0, 1.0)])
    assert model.score(documents(spark, [])).isEmpty()


def test_shards_are_read_from_unmounted_filesystem_without_local_copy(
    tmp_path, monkeypatch
):
    unmounted_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        hash_arrays, "open_folder", lambda location: (unmounted_fs, location)
    )
    table = HashArrays.create("models", "words", n_shards=2, width=1)
    table.write(0, np.array([3, 5, 8], np.uint64), [np.array([7, 9, 7])])
    rows, row_indices = table.lookup(
        np.array([8, 4, 5, 2**63], np.uint64), distributed=False
    )
    assert rows[row_indices, 0].tolist() == [7, 0, 9, 0]
    assert [array.ravel().tolist() for array in table.value_counts(0)] == [
        [7, 9],
        [2, 1],
    ]
