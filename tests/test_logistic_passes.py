"""Test that batched logistic regression fits share passes over the data."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorSlicer

from reelcast.learning.logistic import Logistic, LogisticFitter, LogisticModel
from reelcast.operators.vectors import assemble
from reelcast.runtime import checkpoint, create_local_dataframe

N, FOLDS = 150, 3
_RNG = np.random.default_rng(0)
X = _RNG.normal(size=(N, 6)) * (_RNG.random((N, 6)) < 0.4)
IS_HIT = X[:, 0] + _RNG.normal(size=N) > 0.5


@pytest.fixture(scope="module")
def fitter(spark) -> LogisticFitter:
    rows = [(i % FOLDS, int(IS_HIT[i]), *X[i].tolist()) for i in range(N)]
    df = create_local_dataframe(
        spark,
        rows,
        "fold int, label int, " + ", ".join(f"{name} double" for name in "abcdef"),
    )
    return LogisticFitter(
        checkpoint(assemble(df, list("abcdef")).drop(*"abcdef").repartition(3))
    )


def test_batched_fits_slice_features_once_and_match_individual_fits(
    fitter, monkeypatch
):
    estimators = [Logistic(features=(0, 2, 5), left_out=fold) for fold in range(FOLDS)]
    individual = [fitter.fit([estimator])[0] for estimator in estimators]
    slices = []
    original_transform = VectorSlicer.transform
    monkeypatch.setattr(
        VectorSlicer,
        "transform",
        lambda *args: slices.append(original_transform(*args)) or slices[-1],
    )
    batched = fitter.fit(estimators)
    assert len(slices) == 1
    np.testing.assert_allclose(
        [model.weights for model in batched],
        [model.weights for model in individual],
        atol=1e-6,
    )


def test_folds_fit_concurrently_when_partitions_saturate_cores(fitter, monkeypatch):
    barrier = threading.Barrier(FOLDS, timeout=60)
    original_fit = LogisticRegression.fit

    def fit_after_barrier(*args):
        barrier.wait()
        return original_fit(*args)

    monkeypatch.setattr(LogisticRegression, "fit", fit_after_barrier)
    assert min(fitter.held_out_auc(Logistic(tolerance=1e-3))[0]) > 0.5


def test_computes_gradients_without_exploding_rows(fitter, capsys):
    estimators = [Logistic(left_out=fold) for fold in (None, 1)]
    models = [
        LogisticModel(np.linspace(-scale, scale, 6), 0.5, 1, True) for scale in (1, 900)
    ]
    gradients_df = fitter._slopes(estimators, models)
    gradients_df.explain()
    assert "Generate" not in capsys.readouterr().out
    actual = {
        (fit_idx, feature_idx): gradient
        for fit_idx, feature_idx, gradient in gradients_df.collect()
    }
    for fit_idx, (estimator, model) in enumerate(zip(estimators, models, strict=True)):
        is_train = np.arange(N) % FOLDS != estimator.left_out
        errors = (
            (1 + np.tanh((X @ model.weights + model.intercept) / 2)) / 2 - IS_HIT
        )[is_train]
        expected = [errors.mean(), *(errors @ X[is_train] / len(errors))]
        assert [
            actual[fit_idx, feature_idx] for feature_idx in range(-1, 6)
        ] == pytest.approx(expected)
