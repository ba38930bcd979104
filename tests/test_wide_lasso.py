"""Tests for wide feature matrices and the screened Lasso, checked against the KKT conditions in NumPy."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcast.learning import moments, screening
from reelcast.learning.linear import Lasso, LeastSquares
from reelcast.learning.screening import fit_screened
from reelcast.operators import joins
from reelcast.operators.feature_table import FeatureTable
from reelcast.operators.vectors import MAX_NAMED_FEATURES, assemble, stored_entries
from reelcast.operators.vocabulary import Vocabulary
from reelcast.runtime import checkpoint, create_local_dataframe
from tests import brute_force
from tests.compare import assert_same_rows

_RNG = np.random.default_rng(0)
_INDEPENDENT_FEATURES = _RNG.random((120, 12)) * (_RNG.random((120, 12)) < 0.4)
# Twelve sparse features, a duplicate of the first, a constant column and an all-zero column.
X = np.column_stack(
    [
        _INDEPENDENT_FEATURES,
        _INDEPENDENT_FEATURES[:, 0],
        np.full(120, 0.5),
        np.zeros(120),
    ]
)
Y = (
    3
    + _INDEPENDENT_FEATURES @ np.linspace(4, -2, 12)
    + _RNG.normal(scale=0.3, size=120)
)


@pytest.fixture(scope="module")
def data(spark):
    feature_names = [f"x{i}" for i in range(X.shape[1])]
    schema = ", ".join(f"{name} double" for name in [*feature_names, "label"])
    return checkpoint(
        assemble(
            create_local_dataframe(spark, np.column_stack([X, Y]).tolist(), schema),
            feature_names,
        ).repartition(2)
    )


@pytest.fixture(scope="module")
def encoded(tables) -> dict[tuple, tuple[float | None, dict]]:
    """Return each film's label and nonzero features, keyed by (split, id)."""
    films = brute_force.join_films_with_ratings(tables)
    labels = [
        math.log1p(film["revenue"]) if brute_force.has_label(film) else None
        for film in films
    ]
    keys = [(film["split"], film["id"]) for film in films]
    return dict(zip(keys, zip(labels, brute_force.features("all_items", films, films))))


@pytest.mark.parametrize(
    "settings",
    [
        {"alpha": 0.03},
        {"alpha": 0.03, "fit_intercept": False, "positive": True},
        {"alpha": 0.01, "normalize": True},
    ],
)
def test_screening_with_small_blocks_matches_full_fit(data, monkeypatch, settings):
    monkeypatch.setattr(screening, "JOINING_AT_ONCE", 3)
    model, residual, block_sizes = fit_screened(Lasso(**settings), data)
    weights, intercept = brute_force.lasso(X, Y, **settings)
    np.testing.assert_allclose(
        X[:, model.positions] @ model.weights + model.intercept,
        X @ weights + intercept,
        1e-7,
    )
    assert residual < 1e-9 and block_sizes[0] == 3 and 12 not in model.positions


def test_large_alpha_fits_intercept_only_from_cold_or_warm_start(data):
    warm_start = fit_screened(Lasso(0.001), data).model
    for fit in (
        fit_screened(Lasso(50.0), data),
        fit_screened(Lasso(50.0), data, warm_start),
    ):
        assert not len(fit.model.positions) and fit.model.intercept == pytest.approx(
            Y.mean()
        )


def test_dense_solver_rejects_too_many_features(data, monkeypatch):
    monkeypatch.setattr(moments, "MAX_DENSE_FEATURES", 10)
    with pytest.raises(ValueError, match="15 features are more than the 10"):
        LeastSquares().fit(data)


def test_vectorizes_and_fits_when_vocabulary_exceeds_driver_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1 << 20)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    n_rows, rng = 2100, np.random.default_rng(1)
    indicators = [
        [f"common={row_id % 7}", *[f"rare={99 * row_id + i}" for i in range(100)]]
        for row_id in range(n_rows)
    ]
    labels = np.arange(n_rows) % 7 + rng.standard_cauchy(n_rows)
    df = create_local_dataframe(
        spark,
        zip(range(n_rows), labels, indicators),
        "id long, label double, indicators array<string>",
    )
    vocabulary = Vocabulary(
        df.select(F.explode("indicators").alias("feature")).distinct()
    )
    matrix = FeatureTable(df, [], vocabulary).wide_matrix()
    assert matrix.width == 99 * n_rows + 8 > MAX_NAMED_FEATURES

    model, _, block_sizes = fit_screened(Lasso(0.01), checkpoint(matrix.rows))
    weights = dict(zip(matrix.names_at(model.positions), model.weights, strict=True))
    check_kkt_conditions(
        [
            (label, dict.fromkeys(names, 1.0))
            for label, names in zip(labels, indicators)
        ],
        weights,
        model.intercept,
    )
    assert 30 < len(weights) < max(block_sizes) < 1000


def check_kkt_conditions(
    rows: list[tuple[float, dict]], weights: dict, intercept: float, alpha: float = 0.01
) -> None:
    neg_gradient = defaultdict(float)
    for label, features in rows:
        residual = (
            label
            - intercept
            - sum(weights.get(name, 0.0) * value for name, value in features.items())
        )
        for name, value in (features | {None: 1.0}).items():
            neg_gradient[name] += residual * value / len(rows)
    assert abs(neg_gradient.pop(None)) < 1e-8
    assert max(map(abs, neg_gradient.values())) <= alpha + 1e-7
    assert all(
        neg_gradient[name]
        == pytest.approx(math.copysign(alpha, weights[name]), abs=1e-7)
        for name in weights
    )


def test_all_zero_rows_are_retained_with_empty_vectors(spark):
    df = create_local_dataframe(
        spark,
        [(1, 0.0, []), (2, 0.5, ["z", "a"])],
        "id long, m double, indicators array<string>",
    )
    matrix = FeatureTable(df, ["m"], Vocabulary.of(spark, ["a", "z"])).wide_matrix()
    assert_same_rows(
        matrix.rows.select("id", *stored_entries("features")),
        [(1, [], []), (2, [0, 1, 2], [1, 0.5, 1])],
    )
