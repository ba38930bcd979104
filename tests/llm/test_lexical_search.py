"""Tests for BM25 search against brute-force scoring of every query-document pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from reelcast.llm import lexical_search
from reelcast.llm.lexical_search import LexicalIndex, build_lexical_index
from reelcast.llm.signatures import (
    COUNT_LEVELS,
    compute_presence_bitmaps,
    compute_probe_hashes,
    sliced_blocks,
)
from reelcast.operators import joins
from reelcast.runtime import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def rank_by_bm25(
    docs: list[tuple], queries: list[tuple], k: int, k1: int = 8, b: int = 90
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, counts) for doc_id, text in docs if (counts := Counter(tokenize(text)))
    ]
    n_docs = len(doc_term_counts)
    total_length = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms, rows = defaultdict(set), []
    for query_id, text in queries:
        query_terms[query_id].update(tokenize(text))

    def score(terms: set, counts: Counter) -> int:
        length_norm = 100 - b + b * counts.total() * n_docs // total_length
        idfs = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms & counts.keys()
        }
        return sum(
            idf * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term, idf in idfs.items()
        )

    for query_id, terms in query_terms.items():
        top_k = sorted(
            (-score(terms, counts), doc_id is None, doc_id or 0)
            for doc_id, counts in doc_term_counts
        )[:k]
        rows += [
            (query_id, rank, None if id_is_null else doc_id, -neg_score)
            for rank, (neg_score, id_is_null, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return rows


def make_query_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "query_id long, text string")
    )


def test_bit_slices_have_no_false_negatives_and_few_false_positives():
    rng = random.Random(0)
    texts = [prose(rng, rng.choice([0, 3, 40, 400])) for _ in range(300)]
    query_terms = sorted({*tokenize(prose(rng, 500))})
    n_indexed = n_false_positives = 0
    for batch in sliced_blocks(
        iter([pa.record_batch({"key": range(len(texts)), "text": texts})])
    ):
        (block,) = batch.to_pylist()
        term_counts = [Counter(tokenize(texts[key])) for key in block["keys"]]
        expected = (
            np.array(
                [[counts[term] for counts in term_counts] for term in query_terms]
            )[:, None]
            >= COUNT_LEVELS[:, None]
        )
        actual = np.unpackbits(
            compute_presence_bitmaps(
                block["slices"], block["width"], compute_probe_hashes(query_terms)
            ),
            axis=2,
            count=len(term_counts),
        )
        assert (actual >= expected).all() and block["n_terms"] == [
            counts.total() for counts in term_counts
        ]
        n_indexed = n_indexed + len(term_counts)
        n_false_positives = n_false_positives + (actual > expected).sum()
    assert n_indexed == sum(
        map(bool, texts)
    ) and 0 < n_false_positives < 0.01 * n_indexed * len(query_terms)


@pytest.mark.parametrize(
    ("broadcast_bytes", "block_terms", "constants"),
    [(1 << 20, 10**6, ()), (0, 600, (0, 100))],
)
def test_top_k_matches_brute_force(
    spark, monkeypatch, broadcast_bytes, block_terms, constants
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    rng = random.Random(0)
    texts = [prose(rng, rng.randrange(1, 150)) for _ in range(200)]
    texts += [texts[5]] * 100 + [
        prose(rng, 60_000),
        "Éa éA ÉA a_b A-B x9\x7fy  z",
        "?!",
    ]
    docs = with_edge_case_rows(texts)
    queries = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *texts[:6], texts[-2], prose(rng, 2000), "unheard of"]
        )
    )
    queries += [queries[9], (10, texts[20]), (None, texts[2]), (None, "one")]
    actual = build_lexical_index(
        with_conflicting_columns(documents(spark, docs)), *constants
    ).search(make_query_df(spark, queries), 5)
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(actual, rank_by_bm25(docs, queries, 5, *constants))


def test_score_bounds_prune_most_candidates_before_rescoring(spark, monkeypatch):
    rng = random.Random(0)
    original_best = LexicalIndex._best
    rescored_counts = []

    def spy_on_best(index, block, pairs, *args):
        rescored_counts.append(pairs.count())
        return original_best(index, block, pairs, *args)

    monkeypatch.setattr(LexicalIndex, "_best", spy_on_best)
    docs, queries = (
        list(enumerate(prose(rng, size) for _ in range(n)))
        for n, size in [(5000, 60), (10, 20)]
    )
    actual = build_lexical_index(documents(spark, docs).coalesce(1)).search(
        make_query_df(spark, queries), 10
    )
    assert_same_rows(actual, rank_by_bm25(docs, queries, 10))
    assert sum(rescored_counts) < 0.02 * len(docs) * len(queries)


@pytest.mark.parametrize(
    ("docs", "queries"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")] * 600, [(1, "a")])],
)
def test_returns_no_results_for_empty_inputs_or_zero_idf(spark, docs, queries):
    assert (
        build_lexical_index(documents(spark, docs))
        .search(make_query_df(spark, queries), 3)
        .isEmpty()
    )


def test_extending_saved_index_matches_full_rebuild(spark, tmp_path):
    rng = random.Random(1)
    old_rows = with_edge_case_rows(
        [prose(rng, rng.randrange(1, 60)) for _ in range(60)]
    )
    new_rows = [(50 + i, prose(rng, 200)) for i in range(40)] + [
        old_rows[3],
        (None, "a novel term"),
    ]
    index_dir = f"{tmp_path}/index"
    build_lexical_index(documents(spark, old_rows), k1=12, b=75).save(index_dir)
    loaded_index = LexicalIndex.load(documents(spark, old_rows), index_dir)
    extended_index = loaded_index.extended(
        with_conflicting_columns(documents(spark, new_rows))
    )
    queries = list(enumerate([old_rows[3][1], new_rows[0][1], "novel", None]))
    assert_same_rows(
        extended_index.search(make_query_df(spark, queries), 5),
        rank_by_bm25(old_rows + new_rows, queries, 5, 12, 75),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        extended_index.save(index_dir)
    with pytest.raises(ValueError, match="other documents"):
        LexicalIndex.load(
            documents(spark, [(old_rows[0][0], "rewritten"), *old_rows[1:]]), index_dir
        )
