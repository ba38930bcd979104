"""End-to-end tests for the corpus reports and pipeline."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from reelcast.llm import queries, statements
from reelcast.llm.__main__ import REPORTS
from reelcast.llm.cluster import ScratchDir
from reelcast.llm.packing import assemble_sequences
from reelcast.llm.tokenizing import tokenize_documents
from reelcast.runtime import map_concurrently
from tests.compare import assert_same_rows, to_pandas, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    apply_random_edits,
    junk,
    prose,
    tokenizer_path,
    with_conflicting_columns,
    write_corpus,
)
from tests.tables import supplied_data_dir

SQL_BY_QUERY = {
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    queries.near_duplicates: statements.NEAR_DUPLICATES_SQL,
    queries.archived_pages: statements.ARCHIVED_PAGES_SQL,
    queries.shared_prefixes: statements.SHARED_PREFIXES_SQL,
    queries.benchmark_matches: statements.BENCHMARK_MATCHES_SQL,
}


@pytest.mark.parametrize("report", SQL_BY_QUERY)
def test_reports_match_reference_sql(spark, report):
    data_dir = supplied_data_dir("sf0.001")
    sql = SQL_BY_QUERY[report]
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create(table)
        expected = conn.sql(sql)
        actual_df = report(spark, str(data_dir))
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


@pytest.mark.parametrize(
    ("report", "label", "n_folds", "fold"),
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_held_out_accuracy(spark, report, label, n_folds, fold):
    data_dir = supplied_data_dir("sf0.1")
    scores_pdf = to_pandas(report(spark, str(data_dir))).merge(
        pd.read_parquet(data_dir / "labels.parquet")
    )
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold
        for doc_id in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == scores_pdf[label])[
        scores_pdf.held_out
    ].mean() > 0.975


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rng = random.Random(0)
    docs = [
        {"doc_id": doc_id, "text": (prose if doc_id % 2 else junk)(rng, 30)}
        for doc_id in range(60)
    ]
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(60)]
    data_dirs = [
        write_corpus(
            tmp_path / str(flip),
            documents=docs,
            labels=[
                {"doc_id": doc_id, "quality": (doc_id + flip * held_out[doc_id]) % 2}
                for doc_id in range(60)
            ],
        )
        for flip in (0, 1)
    ]
    assert_same_rows(
        queries.quality_scores(spark, data_dirs[0]),
        rows_of(queries.quality_scores(spark, data_dirs[1])),
    )


def test_empty_tables_give_empty_reports(spark, tmp_path):
    reports = [*REPORTS, corpus_pipeline.run]
    data_dir = write_corpus(tmp_path)
    assert not any(
        map_concurrently(
            spark, lambda report: report(spark, data_dir).collect(), reports
        )
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    passage, texts = prose(rng, 60), [
        junk(rng, 100) if doc_id % 4 == 0 else prose(rng, 100) for doc_id in range(200)
    ]
    unique_prefixes = [prose(rng, 100), prose(rng, 100)]
    texts += [
        texts[1],
        apply_random_edits(rng, texts[2], 1),
        *(f"{prefix}\n{passage}" for prefix in unique_prefixes),
        passage,
    ]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx",
            "source": ["a", "b", None][doc_id % 3],
            "n_chars": len(text or ""),
        }
        for doc_id, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id % 4 > 0)} for doc_id in range(120)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[3], {}, {"text": prose(rng, 100)}],
        labels=labels,
    )

    scratch = ScratchDir(spark, "test")
    docs_df = with_conflicting_columns(
        queries.read_corpus_table(spark, data_dir, "documents")
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs_df.dtypes
        stage_dfs.append(scratch.store(stage(spark, stage_dfs[-1], data_dir)))
    filtered, deduplicated, trimmed, mixed, packed = (
        df.where("doc_id < 205").collect() for df in stage_dfs[1:]
    )

    clean_ids = [doc_id for doc_id in range(200) if doc_id % 4]
    assert sorted(row.doc_id for row in filtered) == sorted(
        [*clean_ids, 3, *range(200, 205)]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*clean_ids, 202, 203, 204]
    expected_texts = {doc_id: texts[doc_id] for doc_id in clean_ids} | dict(
        zip((202, 203), unique_prefixes)
    )
    assert {row.doc_id: row.text for row in trimmed} == expected_texts
    assert all(row.n_chars == len(row.text) for row in trimmed)
    source_fractions = {
        source: count / len(expected_texts)
        for source, count in Counter(row.source for row in mixed).items()
    }
    assert source_fractions == pytest.approx(
        {"a": 5 / 8, "b": 2 / 8, None: 1 / 8}, abs=0.06
    )
    assert set(mixed) <= set(trimmed)
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)
    assert max(row.offset + row.length for row in packed) == 4096


def test_packed_sequences_preserve_document_tokens(spark):
    rng = random.Random(0)
    docs_df = documents(
        spark, list(enumerate(prose(rng, n_words) for n_words in (5, 300, 3000)))
    )
    packed_df = ScratchDir(spark, "test").store(
        corpus_pipeline.pack_into_sequences(spark, docs_df, "")
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    unpacked_chunks = []
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        token_width = len(sequence.ids) // sequence.length
        unpacked_chunks.append(
            (
                chunk.doc_id,
                sequence.ids[
                    token_width
                    * chunk.offset : token_width
                    * (chunk.offset + chunk.length)
                ],
            )
        )
    assert_same_rows(
        tokenize_documents(docs_df, tokenizer_path(), 4096, 1).select("doc_id", "ids"),
        unpacked_chunks,
    )
