"""Tests for estimators, hyperparameter search and feature importance on small synthetic datasets."""

from __future__ import annotations

import random
import threading
import time
from dataclasses import dataclass, replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from reelcast.learning import moments, validation
from reelcast.learning.boosting import (
    FULL_SEARCH_SPACES,
    Booster,
    compute_staged_mse,
    get_used_features,
)
from reelcast.learning.linear import (
    LeastSquares,
    LinearModel,
    make_lasso_validator,
    solve_active_set,
)
from reelcast.learning.logistic import Logistic, LogisticFitter
from reelcast.learning.moments import compute_moments_by_group
from reelcast.learning.search import (
    HyperparamSearch,
    Trial,
    best_trial,
    grid_candidates,
    propose_candidate,
    random_candidates,
)
from reelcast.learning.validation import (
    cross_validate,
    map_fits,
    mean_squared_error,
    prepare_training_data,
)
from reelcast.operators.vectors import assemble
from reelcast.runtime import checkpoint, create_local_dataframe, map_concurrently
from reelcast.sources.workspace import Workspace
from tests import brute_force
from tests.compare import assert_same_rows, rows_of

N, FOLDS = 240, 3
_RNG = np.random.default_rng(0)
_FLAG = _RNG.random(N) < 0.4
# A strong feature, a weak sparse feature, two collinear indicators that sum to 1, and a constant.
X = np.column_stack(
    [
        _RNG.normal(size=N),
        _RNG.normal(size=N) * (_RNG.random(N) < 0.3),
        _FLAG,
        ~_FLAG,
        np.zeros(N),
    ]
)
Y = 5 + 3 * X[:, 0] - X[:, 1] + X[:, 2] + _RNG.normal(size=N)
IS_HIT = Y + _RNG.normal(scale=3, size=N) > 7


@pytest.fixture(scope="module")
def data(spark):
    rows = [
        (i, i * FOLDS // N, float(Y[i]), int(IS_HIT[i]), *X[i].tolist())
        for i in range(N)
    ]
    schema = "id bigint, fold int, label double, hit int, a double, b double, c double, d double, e double"
    return checkpoint(
        assemble(create_local_dataframe(spark, rows, schema), list("abcde"))
        .drop(*"abcde")
        .repartition(3)
    )


@pytest.mark.parametrize("block_columns", [1024, 1])
def test_moments_match_numpy(spark, monkeypatch, block_columns):
    monkeypatch.setattr(moments, "BLOCK_COLUMNS", block_columns)
    indicator_names = [f"rare{i}" for i in range(N // 2)]
    rows = [
        (i * FOLDS // N, float(Y[i]), float(X[i, 0]), 0.1, [indicator_names[i // 2]])
        for i in range(N)
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "fold int, label double, a double, b double, indicators array<string>",
    )
    fold_moments = compute_moments_by_group(
        assemble(df, ["a", "b"], indicator_names).repartition(3), "fold"
    )
    matrix = np.column_stack(
        [X[:, 0], np.full(N, 0.1), np.repeat(np.eye(N // 2), 2, axis=0), Y]
    )
    for fold, fold_matrix in enumerate(np.array_split(matrix, FOLDS)):
        mean, scatter = fold_moments[fold].mean_and_scatter()
        assert fold_moments[fold].n == len(fold_matrix) and not scatter[1].any()
        np.testing.assert_allclose(mean, fold_matrix.mean(axis=0), atol=1e-14)
        np.testing.assert_allclose(
            scatter, np.cov(fold_matrix.T, ddof=0) * len(fold_matrix), atol=1e-10
        )


def test_least_squares_returns_minimum_norm_solution(data):
    model, (weights, intercept) = LeastSquares().fit(
        data
    ), brute_force.fit_least_squares(X, Y)
    np.testing.assert_allclose(
        [*model.weights, model.intercept], [*weights, intercept], atol=1e-10
    )


@pytest.mark.parametrize("seed", range(40))
def test_active_set_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    x = (rng.random((rng.integers(5, 60), 25)) < rng.random(25)) * 10.0 ** rng.integers(
        -2, 3, 25
    )
    x = np.column_stack([x, x[:, :3], x[:, 0] + x[:, 1]])
    gram = x.T @ x
    xty = x.T @ rng.normal(size=len(x))
    positive = seed % 2 == 1
    penalties = np.full(len(xty), 10.0 ** rng.integers(-4, 1))
    weights = solve_active_set(gram, xty, penalties, positive)
    neg_gradient = xty - gram @ weights
    active = weights != 0
    tolerance = 1e-8 * np.abs(xty).max()
    np.testing.assert_allclose(
        neg_gradient[active], (penalties * np.sign(weights))[active], atol=tolerance
    )
    assert (
        (neg_gradient if positive else np.abs(neg_gradient)) <= penalties + tolerance
    ).all()
    assert not positive or weights.min() >= 0


def test_moment_based_and_generic_cross_validation_match_reference(data):
    expected = brute_force.cv_mse(X, Y, brute_force.lasso, FOLDS, alpha=0.1)
    assert np.mean(make_lasso_validator(data)({"alpha": 0.1})) == pytest.approx(
        expected
    )
    estimator = LinearRegression(
        regParam=0.1, elasticNetParam=1.0, standardization=False
    )
    assert np.mean(cross_validate(estimator, data, FOLDS)) == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_logistic_fit_with_held_out_fold(data, caplog, penalty):
    estimator = Logistic(penalty, 0.2, balanced=True, features=(0, 1, 2), left_out=0)
    classification_df = data.withColumn("label", data.hit)
    weights, intercept = brute_force.logistic(
        X[N // FOLDS :, :3], IS_HIT[N // FOLDS :], penalty, 0.2, balanced=True
    )
    model = estimator.fit(classification_df)
    np.testing.assert_allclose(
        [*model.weights, model.intercept], [*weights, 0, 0, intercept], atol=1e-6
    )
    assert (
        model.converged
        and not replace(estimator, max_passes=2).fit(classification_df).converged
    )
    assert caplog.text.count("has not converged") == 1


def test_logistic_achieves_high_auc_on_separable_classes(data):
    first_feature_is_positive = F.col("id").isin(np.flatnonzero(X[:, 0] > 0).tolist())
    fitter = LogisticFitter(
        data.withColumn("label", first_feature_is_positive.cast("int"))
    )
    assert min(fitter.held_out_auc(Logistic("l1", 1e5, fit_intercept=False))[0]) > 0.99


def test_staged_mse_matches_model_with_fewer_trees(data):
    larger_model = Booster(n_trees=3, max_depth=1).fit(data)
    smaller_model = Booster(n_trees=2, max_depth=1).fit(data)
    assert compute_staged_mse(larger_model, data)[1] == pytest.approx(
        mean_squared_error(smaller_model, data)
    )
    assert get_used_features(larger_model) == [0]


def test_subsampled_booster_is_deterministic_across_cluster_sizes(data, monkeypatch):
    monkeypatch.setattr(validation, "MIN_ROWS_PER_TASK", 20)
    predictions = []
    for cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = Booster(n_trees=2, max_depth=2, subsample=0.5).fit(
            prepare_training_data(data.repartition(min(cores, 5)))
        )
        predictions.append(rows_of(model.transform(data).select("id", "prediction")))
    assert_same_rows(*predictions)


def test_nested_and_parallel_fits_share_concurrency_limit(spark, data):
    active_threads, active_counts = set(), []

    def fit(item: int) -> int:
        active_threads.add(threading.get_ident())
        time.sleep(0.02)
        active_counts.append(len(active_threads))
        active_threads.remove(threading.get_ident())
        return item

    def run_nested_fits(_) -> list:
        return map_fits(data, lambda _: map_fits(data, fit, range(3)), range(3))

    assert map_concurrently(spark, run_nested_fits, range(3)) == [[[0, 1, 2]] * 3] * 3
    assert max(active_counts) == 2


def test_booster_settings():
    params = {
        "n_estimators": 7,
        "max_depth": -1,
        "num_leaves": 54,
        "min_child_samples": 4,
        "min_child_weight": 9,
    }
    assert Booster.from_settings(params | {"subsample": None}) == Booster(
        n_trees=7, max_depth=6, min_leaf_rows=9
    )
    with pytest.raises(ValueError, match="reg_lambda"):
        Booster.from_settings({"reg_lambda": 1.0})
    for space in FULL_SEARCH_SPACES.values():
        assert Booster.from_settings(random_candidates(space, 1)[0]).n_trees >= 50


def test_largest_min_gain_in_search_space_prunes_trees(data):
    gains = FULL_SEARCH_SPACES["boost_b"]["min_gain"]
    classification_df = data.withColumn("label", data.hit)
    baseline, pruned = (
        Booster(n_trees=2, min_gain=gain).fit(classification_df)
        for gain in (gains[0], gains[-1])
    )
    assert pruned.totalNumNodes < baseline.totalNumNodes


@dataclass(frozen=True)
class MeanLearner:
    """Stub estimator that predicts the mean label plus a seed-dependent offset."""

    shifts: tuple[float, ...] = (0.0,)
    seed: int = 0

    def fit(self, df) -> LinearModel:
        return LinearModel(
            np.zeros(1),
            df.agg(F.avg("label")).first()[0] + self.shifts[self.seed // 1000],
        )


@pytest.fixture
def five_rows(spark):
    rows = [(1, 0, 1.0), (2, 0, 3.0), (3, 1, 5.0), (4, 1, 7.0), (5, None, None)]
    return assemble(
        create_local_dataframe(spark, rows, "id bigint, fold int, label double"), []
    )


SEARCH_SPACE = {"x": list(range(10)), "y": list(range(10)), "z": list(range(10))}


def bowl(settings: dict) -> list[float]:
    return [float(sum((value - 3) ** 2 for value in settings.values()))]


def test_random_candidates_are_distinct_and_prefix_stable():
    assert (
        random_candidates(SEARCH_SPACE, 50)[:5]
        == random_candidates(SEARCH_SPACE, 5)
        != random_candidates(SEARCH_SPACE, 5, seed=1)
    )
    small_space = {"x": [1, 2], "y": [True, False]}
    assert sorted(map(str, random_candidates(small_space, 9))) == sorted(
        map(str, grid_candidates(small_space))
    )


def test_best_trial_ignores_failed_trials():
    trials = [
        Trial(i, {}, losses)
        for i, losses in enumerate([[], [np.nan], [-np.inf], [2.0, 4.0], [3.0]])
    ]
    assert best_trial(trials).number == 3


def test_proposed_candidates_outperform_random_search():
    history = [
        Trial(i, settings, bowl(settings))
        for i, settings in enumerate(random_candidates(SEARCH_SPACE, 40))
    ]
    evaluated = [trial.settings for trial in history]
    proposed = [
        propose_candidate(SEARCH_SPACE, history, evaluated, random.Random(seed))
        for seed in range(30)
    ]
    assert not any(settings in evaluated for settings in proposed)
    assert (
        np.mean([bowl(settings) for settings in proposed])
        < np.mean([trial.loss for trial in history]) / 2
    )


def test_interrupted_search_resumes_from_saved_trials(spark, tmp_path):
    expected_trials = HyperparamSearch(SEARCH_SPACE, bowl, Workspace(spark)).adaptive(
        7, 3
    )
    evaluated = []

    def score(settings: dict, stop: bool = False) -> list[float]:
        if stop and settings == expected_trials[5].settings:
            raise InterruptedError
        evaluated.append(settings)
        return bowl(settings)

    with pytest.raises(InterruptedError):
        HyperparamSearch(
            SEARCH_SPACE,
            lambda settings: score(settings, stop=True),
            Workspace(spark, tmp_path),
        ).adaptive(7, 3)
    assert (
        HyperparamSearch(SEARCH_SPACE, score, Workspace(spark, tmp_path)).adaptive(7, 3)
        == expected_trials
    )
    assert len(evaluated) == 7
    for overrides in ({"seed": 1}, {"terms": {"k": 3}}):
        with pytest.raises(ValueError, match="another space, seed or terms"):
            HyperparamSearch(
                SEARCH_SPACE, bowl, Workspace(spark, tmp_path), **overrides
            ).random(2)
