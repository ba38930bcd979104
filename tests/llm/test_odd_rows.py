"""Edge-case tests for every report column and pipeline stage. All texts and pages are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict
from html.parser import HTMLParser

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelcast.llm import queries
from reelcast.runtime import map_concurrently
from tests.compare import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    junk,
    prose,
    tokenizer_path,
    with_edge_case_rows,
    split_words,
    write_corpus,
)
from tests.tables import supplied_data_dir, read_rows

_RNG = random.Random(0)
ROWS = with_edge_case_rows(
    [
        *(prose(_RNG, 60) for _ in range(30)),
        *(junk(_RNG, 60) for _ in range(10)),
        prose(_RNG, 9000),
    ]
)
DOCS = [
    {"doc_id": doc_id, "text": text, "source": ["b", None][i % 2]}
    for i, (doc_id, text) in enumerate(ROWS)
]
EDGE_CASE_DOCS = DOCS[40 : 41 + len(EDGE_CASE_TEXTS)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 30)} for doc_id in range(2, 40)
    ]
    return write_corpus(tmp_path_factory.mktemp("odd"), documents=DOCS, labels=labels)


def expected_pieces() -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = []
    for doc_id, text in ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = np.split(ids, range(4096, len(ids), 4096))
        pieces += [
            (doc_id, i, 4096 * i, len(chunk), zlib.crc32(chunk.tobytes()))
            for i, chunk in enumerate(chunks)
        ]
    return pieces


def test_language_model_scores(spark, folder):
    held_out = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in ROWS
    }
    training_texts = [text for doc_id, text in ROWS if not held_out[doc_id]]
    reference = brute_force.KneserNey(training_texts, 3)
    expected = []
    counts = Counter(
        ngram[-1] for text in training_texts for ngram in reference.ngrams(text)
    )
    for doc_id, text in ROWS:
        token_counts, total = [
            counts[ngram[-1]] for ngram in reference.ngrams(text)
        ], counts.total()
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                held_out[doc_id],
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                base_score,
                reference.score(text),
            )
        )
    assert any(held_out.values())
    assert_same_rows(
        queries.language_model_scores(spark, folder).drop("perplexity"), expected
    )


def test_repeated_passages(spark, folder):
    expected = []
    for (doc_id, text), removed_positions in zip(
        ROWS,
        brute_force.find_repeated_word_positions([text for _, text in ROWS], 35),
        strict=True,
    ):
        deduplicated_text = b" ".join(
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        )
        expected.append(
            (
                doc_id,
                len(split_words(text)),
                len(removed_positions),
                hashlib.sha256(deduplicated_text).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


def test_packed_sequences(spark, folder):
    actual = queries.packed_sequences(spark, folder)
    sequence_lengths = defaultdict(int)
    assert_same_rows(
        actual.select("doc_id", "piece", "start", "length", "ids_crc32"),
        expected_pieces(),
    )
    for sequence_id, offset, length in sorted(
        rows_of(actual.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 4096 and len(
        sequence_lengths
    ) == math.ceil(sum(sequence_lengths.values()) / 4096)


def test_source_mix(spark, folder):
    sizes = {
        source: sum(
            len(split_words(doc["text"])) for doc in DOCS if doc["source"] == source
        )
        for source in ("b", None)
    }
    targets = {"b": sum(sizes.values()) * 5 / 7, None: sum(sizes.values()) * 2 / 7}
    actual = queries.source_mix(spark, folder).collect()
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in map(dict.values, DOCS)
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        rate = row.target / row.source_size
        assert row.taken in (row.size * math.floor(rate), row.size * math.ceil(rate))


class ArticleWordParser(HTMLParser):
    """Extract the text inside a page's `article` element."""

    def __init__(self, source: str):
        super().__init__()
        self.text, self.inside = "", False
        self.feed(source)

    def handle_starttag(self, tag, attributes):
        self.inside, self.text = self.inside or tag == "article", self.text + " " * (
            tag not in ("a", "b", "i")
        )

    def handle_endtag(self, tag):
        self.inside = self.inside and tag != "article"

    def handle_data(self, data):
        self.text += data * self.inside


def test_page_texts(spark, tmp_path):
    pages = read_rows(supplied_data_dir("sf0.01"), "pages")
    pages += [
        pages[0],
        {"page_id": -1},
        {"html": ""},
        {"page_id": -2, "html": "<article><p>é😀\n &amp;<p>b"},
    ]
    actual = queries.page_texts(spark, write_corpus(tmp_path, pages=pages)).collect()
    expected = [
        (
            page.get("page_id"),
            " ".join(ArticleWordParser(page.get("html", "")).text.split()),
        )
        for page in pages
    ]
    assert_same_rows(
        [(row.page_id, " ".join(row.text.split())) for row in actual], expected
    )
    assert (
        all(row.n_chars == len(row.text) for row in actual)
        and (-2, None, "é😀 &\n\nb", 7) in actual
    )


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, tmp_path):
    def compute_scores(flip_held_out: int) -> list[tuple]:
        label_flips = [
            flip_held_out * (zlib.crc32(str(doc_id).encode()) % 4 == 2)
            for doc_id in range(40)
        ]
        labels = [
            {"doc_id": doc_id, "toxic": int(doc_id >= 30) ^ label_flips[doc_id]}
            for doc_id in range(40)
        ]
        corpus_dir = write_corpus(
            tmp_path / str(flip_held_out), documents=DOCS[:40], labels=labels
        )
        return rows_of(queries.toxicity_scores(spark, corpus_dir))

    assert_same_rows(*map_concurrently(spark, compute_scores, [0, 1]))


def test_pipeline_stages_handle_edge_case_texts(spark, folder):
    docs = queries.read_corpus_table(spark, folder, "documents")
    results = map_concurrently(
        spark,
        lambda stage: stage[1](spark, docs, folder).collect(),
        corpus_pipeline.STAGES,
    )
    filtered, doc_deduplicated, passage_deduplicated, mixed = (
        Counter((row.doc_id, row.text) for row in rows) for rows in results[:4]
    )
    long_row, null_row, empty_row, blank_row, *short_rows = edge_case_rows = [
        (doc["doc_id"], doc["text"]) for doc in EDGE_CASE_DOCS
    ]
    assert [filtered[row] for row in (long_row, null_row, empty_row)] == [1, 1, 1]
    assert [
        doc_deduplicated[row] for row in (long_row, null_row, empty_row, blank_row)
    ] == [1, 1, 0, 0] and all(map(doc_deduplicated.get, short_rows))
    assert (
        all(passage_deduplicated[row] == 1 for row in edge_case_rows)
        and not passage_deduplicated[ROWS[0]]
    )
    assert (
        mixed[null_row] in (2, 3)
        and mixed[empty_row] in (0, 1)
        and set(mixed) <= set(ROWS)
    )
    pieces = [
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
        for row in results[4]
    ]
    assert_same_rows(pieces, expected_pieces())
