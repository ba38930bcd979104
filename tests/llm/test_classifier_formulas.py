"""Check toxicity and quality scores against reference formulas evaluated per text and per window."""

from __future__ import annotations

import math
import random
import string

import numpy as np
import pytest
import zstandard

from reelcast.llm import quality, text_cnn
from reelcast.llm.labelled import Calibration
from reelcast.llm.quality import fit_quality_on_sample
from reelcast.llm.text_cnn import TextCnn, hash_words
from reelcast.llm.toxicity import fit_toxicity_on_sample
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, junk, prose, with_edge_case_rows
from tests.llm.test_classifiers import INSULTS, make_sample, make_text_with_phrase


def chance(calibration: Calibration, margin: float) -> float:
    return (1 + math.tanh((calibration.slope * margin + calibration.intercept) / 2)) / 2


def network_margin(net: TextCnn, text: str | None) -> float:
    """Compute the CNN margin for one text, reusing only the library's word hashing."""
    normalised = "".join(
        " " if char in string.punctuation else char for char in (text or "").lower()
    )
    embedding = dict(zip(net.buckets, net.embeddings.astype(float)))
    zero_vector = np.zeros(text_cnn.DIMENSIONS)
    words = normalised.encode().split()
    vectors = [
        sum(
            embedding.get(bucket, zero_vector) for bucket in hash_words([word])[0][:, 0]
        )
        for word in words
    ]
    vectors += [zero_vector] * max(text_cnn.FILTER_WIDTHS)
    margin = float(net.output[-1])
    widths = np.repeat(text_cnn.FILTER_WIDTHS, text_cnn.FILTERS_PER_WIDTH)
    for width, weights, bias, output_weight in zip(
        widths, net.filters, net.biases, net.output
    ):
        windows = (
            np.concatenate(vectors[start : start + width])
            for start in range(len(words) + 1)
        )
        margin += output_weight * max(
            0.0, bias + max(weights[: len(window)] @ window for window in windows)
        )
    return margin


def compressed_size(dictionary: bytes, text: bytes) -> int:
    compressor = zstandard.ZstdCompressor(
        quality.COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    block_size = quality.BLOCK_BYTES
    return sum(
        len(compressor.compress(text[start : start + block_size]))
        for start in range(0, len(text), block_size)
    )


def test_toxicity_score_is_calibrated_sum_of_max_pooled_filters(spark):
    rng, labels = random.Random(1), [0, 1] * 60
    model = fit_toxicity_on_sample(
        make_sample(
            [
                make_text_with_phrase(rng, rng.choice(INSULTS) * label, 20)
                for label in labels
            ],
            labels,
        )
    )
    texts = [make_text_with_phrase(rng, phrase, 30) for phrase in ["", "", *INSULTS]]
    rows = with_edge_case_rows(
        [*texts, f"{prose(rng, text_cnn.BLOCK_WORDS + 50)} {INSULTS[0]}"]
    )
    margins = [network_margin(model.network, text) for _, text in rows]
    assert model.network.margins(
        [(text or "").encode() for _, text in rows]
    ) == pytest.approx(margins, abs=1e-3)
    expected = [
        (*row, chance(model.calibration, margin)) for row, margin in zip(rows, margins)
    ]
    assert_same_rows(
        model.score(documents(spark, rows)).select("doc_id", "text", "score"),
        expected,
        1e-3,
    )


@pytest.mark.parametrize(
    "dictionary_bytes", [1 << 18, 1 << 12], ids=["whole texts", "trained"]
)
def test_quality_score_is_calibrated_compression_gain_per_byte(
    spark, monkeypatch, dictionary_bytes
):
    monkeypatch.setattr(quality, "DICTIONARY_BYTES", dictionary_bytes)
    rng, labels = random.Random(1), [0, 1] * 100
    model = fit_quality_on_sample(
        make_sample([(prose if label else junk)(rng, 80) for label in labels], labels)
    )
    rows = with_edge_case_rows(
        [prose(rng, 50), junk(rng, 50), f"{prose(rng, 300)} {junk(rng, 30_000)}"]
    )
    expected = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        bad_dict_size, good_dict_size = (
            compressed_size(dictionary, raw) for dictionary in model.dictionaries
        )
        margin = (
            bad_dict_size - good_dict_size + quality.PRIOR_BYTES * model.typical_margin
        ) / (len(raw) + quality.PRIOR_BYTES)
        expected.append((doc_id, text, margin, chance(model.calibration, margin)))
    assert [row[-1] > 0.5 for row in expected[:3]] == [True, False, False]
    assert_same_rows(
        model.score(documents(spark, rows)).select("doc_id", "text", "margin", "score"),
        expected,
    )
