"""Tests for the permutation index against brute-force nearest-neighbour search."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from reelcast.llm import neighbours
from reelcast.llm.neighbours import build_index, footrule_distances
from reelcast.llm.queries import nearest_neighbours
from reelcast.runtime import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns, write_corpus


def make_vector_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "vec_id long, embedding array<double>"
        ).repartition(3)
    )


def test_inverted_index_footrule_distances_match_brute_force():
    rng = np.random.default_rng(0)
    rows, queries = np.split(
        np.array([rng.permutation(20)[:6] for _ in range(35)]), [30]
    )

    def get_pivot_ranks(prefix: np.ndarray) -> np.ndarray:
        return np.array(
            [
                prefix.tolist().index(pivot) if pivot in prefix else 6
                for pivot in range(20)
            ]
        )

    expected = [
        [np.abs(get_pivot_ranks(row) - get_pivot_ranks(query)).sum() for row in rows]
        for query in queries
    ]
    np.testing.assert_array_equal(list(footrule_distances(rows, queries, 20)), expected)


def test_recall_with_multiple_shards_and_many_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 1000)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    embeddings = np.random.default_rng(0).normal(size=(3000, 24))
    embeddings[::3] = embeddings[0]
    vector_df = make_vector_df(spark, list(enumerate(embeddings.tolist())))
    index = build_index(vector_df, n_pivots=256)
    queries = vector_df.where("vec_id % 50 = 0")
    assert (
        index.rows.count() == 3000
        and index.rerank_share < 0.25
        and index.recall >= 0.98
    )

    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    actual = sorted(index.search(queries, 5).collect())
    cosines = (unit_vectors @ unit_vectors.T).round(12) - 3 * np.eye(3000)
    true_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 50)
        for vec_id in np.argsort(-cosines[query_id], kind="stable")[:5]
    }
    recall = len(true_pairs & {(row.query_id, row.vec_id) for row in actual}) / len(
        true_pairs
    )
    held_out_pairs = {
        pair
        for pair in true_pairs
        if embeddings[pair[0]].tolist() not in index.probes["embedding"].to_pylist()
    }
    held_out_recall = len(
        held_out_pairs & {(row.query_id, row.vec_id) for row in actual}
    ) / len(held_out_pairs)
    assert (
        recall >= 0.95
        and held_out_pairs < true_pairs
        and index.measure_recall(queries, 5) == pytest.approx(held_out_recall)
    )
    assert (
        index.postings.count() == 2001 * neighbours.POSTINGS_PER_VECTOR
        and index.n_visited < 256 / neighbours.POSTINGS_PER_VECTOR
    )
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 3000, 50) for rank in range(1, 6)
    ]
    assert [row.vec_id for row in actual[:5]] == [3, 6, 9, 12, 15]
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-11)
        for row in actual
    )


def test_search_skips_invalid_vectors_and_returns_valid_ones(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [3e300, 4e300]),
        (1, [3e-300, 4e-300]),
        (3, [-2.0, 0.0]),
        (3, [0.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vector_df = make_vector_df(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 0.0]),
        ],
    )
    actual = build_index(vector_df).search(
        vector_df.where("vec_id = 0 or vec_id >= 10"), 5
    )
    assert_same_rows(actual.drop("rank"), [(0, 1, 0.6), (0, 2, 0.6), (0, 3, 0.0)])


def test_search_only_matches_vectors_of_same_dimension(spark):
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(
            rng.normal(size=dim).tolist() for dim in [8] * 200 + [3] * 5 + [20] * 4
        )
    )
    vector_df = make_vector_df(spark, rows)
    actual = build_index(vector_df).search(vector_df.where("vec_id >= 199"), 5)
    assert actual.where("query_id = 199 and vec_id < 199").count() == 5
    expected = [
        (
            query_id,
            vec_id,
            np.dot(query_vector, vector)
            / np.linalg.norm(query_vector)
            / np.linalg.norm(vector),
        )
        for query_id, query_vector in rows[200:]
        for vec_id, vector in rows
        if vec_id != query_id and len(vector) == len(query_vector)
    ]
    assert_same_rows(actual.where("query_id >= 200").drop("rank"), expected)


def test_skewed_pivot_is_split_across_shards_and_queries_prune_most_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 100)
    rng = np.random.default_rng(0)
    embeddings = np.repeat(rng.normal(size=(10, 16)), 200, axis=0) + 0.1 * rng.normal(
        size=(2000, 16)
    )
    vector_df = make_vector_df(spark, list(enumerate(embeddings.tolist())))
    index = build_index(vector_df, n_pivots=40)
    max_per_pivot, max_per_shard = (
        index.postings.groupBy(key).count().agg({"count": "max"})
        for key in ("pivot", "shard")
    )
    assert max_per_shard.first()[0] < 300 < max_per_pivot.first()[0]
    n_shards = index.postings.select("shard").distinct().count()
    assert index.visits(index.rows, 6).count() < 0.25 * n_shards * len(embeddings)


def test_reported_recall_reflects_missed_neighbours(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neighbours, "CALIBRATION_QUERIES", 1)
    monkeypatch.setattr(
        "reelcast.llm.queries.build_index",
        lambda vectors: build_index(vectors, n_pivots=32),
    )
    embeddings = np.random.default_rng(0).normal(size=(2000, 24)).astype(np.float32)
    corpus_dir = write_corpus(
        tmp_path,
        embeddings=[
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(embeddings.tolist())
        ],
    )
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    actual = nearest_neighbours(spark, corpus_dir).collect()
    true_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 2000, 50)
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    recall = len(true_pairs & {(row.query_id, row.vec_id) for row in actual}) / len(
        true_pairs
    )
    assert recall < 0.98 and all(
        row.index_recall == pytest.approx(recall) for row in actual
    )
