"""Tests for the quality and toxicity classifiers, evaluated on held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcast.llm import text_cnn
from reelcast.llm.labelled import (
    Calibration,
    LabelledSample,
    resolve_labels,
    sample_labelled_docs,
    sigmoid,
)
from reelcast.llm.quality import fit_quality, fit_quality_on_sample
from reelcast.llm.text_cnn import TextCnn, hash_words
from reelcast.llm.toxicity import (
    fit_toxicity,
    fit_toxicity_on_sample,
    flag_toxic,
    tune_language_thresholds,
)
from reelcast.runtime import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)

# Synthetic stand-ins for toxic words.
INSULTS = ["snarf", "Blorg!", "grumple"]


def make_text_with_phrase(rng: random.Random, phrase: str, n_words: int = 60) -> str:
    n_before = rng.randrange(n_words)
    return f"{prose(rng, n_before)} {phrase} {prose(rng, n_words - n_before)}"


def make_sample(texts: list[str], labels: list[int]) -> LabelledSample:
    return LabelledSample(
        [text.encode() for text in texts], np.array(labels, int), np.ones(len(labels))
    )


@pytest.mark.parametrize(
    ("fit", "write"),
    [
        (fit_quality, lambda rng, label: prose(rng, 80) if label else junk(rng, 80)),
        (
            fit_toxicity,
            lambda rng, label: make_text_with_phrase(rng, rng.choice(INSULTS) * label),
        ),
    ],
)
def test_unlabelled_documents_are_classified(spark, fit, write):
    rng = random.Random(0)
    true_labels = [int(rng.random() < 0.4) for _ in range(400)]
    rows = with_edge_case_rows([write(rng, label) for label in true_labels])
    labels = [
        *enumerate(true_labels[:300]),
        (0, true_labels[0]),
        (5, 1 - true_labels[5]),
        (None, 1),
        (6, None),
        (10**9, 1),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored = fit(
        docs, create_local_dataframe(spark, labels, "doc_id long, mark int"), "mark"
    ).score(docs)
    actual = scored.collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert len({row.score for row in actual if not row.text}) == 1
    assert (
        np.mean(
            [
                (row.score >= 0.5) == true_labels[row.doc_id]
                for row in actual
                if row.doc_id in range(300, 400)
            ]
        )
        >= 0.97
    )
    assert_extra_columns_preserved(scored, "score")


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1, 1], 0.8), ([0] * 8, 0.1)]
)
def test_falls_back_to_prior_when_a_class_is_missing(labels, score):
    sample = make_sample(["some text"] * len(labels), labels)
    texts = [b"", b"some text"]
    np.testing.assert_allclose(fit_quality_on_sample(sample).measures(texts)[1], score)
    np.testing.assert_allclose(
        fit_toxicity_on_sample(sample).probabilities(texts), score
    )


@pytest.mark.parametrize(
    "texts", [["", "", "", ""], ["a", "b", "c", "d"], ["s" * 300_000] * 4]
)
def test_degenerate_samples_produce_valid_probabilities(texts, monkeypatch):
    monkeypatch.setattr(text_cnn, "MIN_STEPS", 1)
    sample = make_sample(texts, [0, 1, 0, 1])
    quality_model = fit_quality_on_sample(sample)
    toxicity_model = fit_toxicity_on_sample(sample)
    for scores in (
        quality_model.measures(sample.texts)[1],
        toxicity_model.probabilities(sample.texts),
    ):
        assert ((scores > 0) & (scores < 1)).all()


def test_sample_respects_limits_and_weights_sum_to_population_size(spark):
    docs = documents(
        spark,
        [(doc_id, "x" * (5000 if doc_id % 7 == 0 else 10)) for doc_id in range(200)]
        * 2,
    )
    labels = resolve_labels(
        docs.select("doc_id", (F.col("doc_id") < 4).alias("rare")), "rare"
    )
    sample = sample_labelled_docs(docs, labels, max_rows=40, max_bytes=4000, seed=1)
    assert sample.labels.sum() == 3 and 10 < len(sample.texts) <= 23
    assert set(sample.texts) == {b"x" * 10}
    assert sample.weights.sum() == pytest.approx(200)


def test_calibration_recovers_true_odds_from_weighted_sample():
    rng = np.random.default_rng(0)
    margins = rng.normal(5, 2, 40_000)
    labels = (rng.random(len(margins)) < sigmoid(1.5 * margins - 10)).astype(int)
    sampled = (labels == 1) | (rng.random(len(margins)) < 0.25)
    calibration = Calibration.fit(
        margins[sampled],
        LabelledSample([], labels[sampled], np.where(labels[sampled], 1.0, 4.0)),
    )
    assert calibration == pytest.approx((1.5, -10), rel=0.05)


@pytest.fixture(scope="module")
def phrase_network() -> TextCnn:
    rng = random.Random(0)
    sample = make_sample(
        [
            make_text_with_phrase(rng, phrase, 15)
            for phrase in ["lost get", "get lost"] * 300
        ],
        [0, 1] * 300,
    )
    return TextCnn.train(sample.texts, sample.labels, seed=0)


def test_wide_filters_detect_word_order_at_any_position(phrase_network):
    filler = "filler " * (5 * text_cnn.BLOCK_WORDS - 1)
    texts = [
        f"{filler} get lost {filler}",
        "Get lost!",
        f"{filler} lost get",
        "lost get",
        "lost get",
    ]
    batch_margins = phrase_network.margins([text.encode() for text in texts])
    assert (batch_margins > 0).tolist() == [True, True, False, False, False]
    np.testing.assert_allclose(
        batch_margins,
        [phrase_network.margins([text.encode()])[0] for text in texts],
        atol=1e-4,
    )


def test_gradients_match_finite_differences(phrase_network):
    rng = np.random.default_rng(0)
    texts = [b"get lost kaka", b"", b"kalo lost get kami"]
    labels = np.array([0, 1, 1])
    param_names = ["filters", "biases", "output", "embeddings"]
    model = TextCnn(
        phrase_network.buckets,
        **{name: getattr(phrase_network, name).astype(float) for name in param_names},
    )
    buckets, offsets = hash_words(texts)
    *grads, (embedding_rows, embedding_grads) = model.gradients(
        model.rows_of(buckets), offsets, labels
    )
    grads.append(np.zeros_like(model.embeddings))
    np.add.at(grads[-1], embedding_rows, embedding_grads)

    def compute_loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels) * model.margins(texts)).mean()

    for name, grad in zip(param_names, grads, strict=True):
        loss_before = compute_loss()
        weights = getattr(model, name)
        weights += (step := 1e-7 * rng.normal(size=weights.shape) * (weights != 0))
        assert compute_loss() - loss_before == pytest.approx(
            (grad * step).sum(), rel=1e-3
        )


def test_thresholds_are_tuned_per_language(spark):
    scores_by_lang = {"low": (0.05, 0.2), None: (0.6, 0.9), "usual": (0.1, 0.8)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1) * 3
    ] + [("rare", 0.4, 0)]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    labelled_df = create_local_dataframe(
        spark, rows, "doc_id long, lang string, p double, toxic int"
    )
    scored = with_conflicting_columns(labelled_df).withColumn("score", labelled_df.p)
    flagged = flag_toxic(
        scored,
        tune_language_thresholds(scored, labelled_df, default=0.3, min_examples=3),
        default=0.3,
    )
    expected = [("low", 0.2), (None, 0.601), ("usual", 0.3), ("rare", 0.3)]
    assert_same_rows(flagged.select("lang", "threshold").distinct(), expected)
    assert [row.lang for row in flagged.collect() if row.flagged != row.toxic] == [
        "rare"
    ]
    assert_extra_columns_preserved(flagged, "score", "threshold")
