"""Tests comparing linear jobs with NumPy when genre features outnumber films and many are collinear."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelcast.learning.linear import Lasso
from reelcast.learning.moments import compute_moments
from reelcast.plans.films import filter_labelled
from reelcast.plans.linear import fit_baseline_encoder
from reelcast.sources.tables import FILM_FIELDS, read_table
from tests.brute_force import BaselineFeatures, fit_least_squares
from tests.compare import assert_same_rows, to_pandas
from tests.tables import format_name_list, write_tables


def make_synthetic_films(ids: range) -> list[dict]:
    rng, films = random.Random(ids.start), []
    for film_id in ids:
        genre_ids, budget = rng.sample(range(800), 4), rng.randrange(10**6)
        genres = format_name_list(
            *[f"genre {n}" for n in genre_ids],
            *[f"twin {n}" for n in genre_ids if n % 3],
        )
        films.append(
            {
                "id": film_id,
                "budget": budget,
                "genres": genres,
                "revenue": budget * rng.randrange(1, 50),
            }
        )
    return [dict.fromkeys(FILM_FIELDS) | film for film in films]


TRAIN = make_synthetic_films(range(400))
TEST = make_synthetic_films(range(400, 450))
BASELINE = BaselineFeatures(TRAIN)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    assert len(BASELINE.names) > 1100
    return write_tables(
        tmp_path_factory.mktemp("wide"), films_train=TRAIN, films_test=TEST
    )


@pytest.mark.job("least_squares_fit")
def test_least_squares_returns_minimum_norm_solution(result):
    weights, intercept = fit_least_squares(BASELINE.x, BASELINE.y)
    expected = zip([*BASELINE.names, "intercept"], [*weights, intercept], strict=True)
    assert_same_rows(result.select("feature", "weight"), expected, 1e-8)


@pytest.mark.job("score_with_saved_model")
def test_saved_model_scores_unseen_films(result):
    assert_same_rows(
        result, zip(range(400, 450), BASELINE.predict_revenue(TEST), strict=True), 1e-8
    )


@pytest.mark.job("permutation_importance_linear")
def test_computes_permutation_importance_for_every_feature(result):
    expected = (
        2
        * fit_least_squares(BASELINE.x, BASELINE.y)[0] ** 2
        * BASELINE.x.var(axis=0)
        / BASELINE.y.var()
    )
    actual = to_pandas(result).set_index("feature").loc[BASELINE.names]
    np.testing.assert_allclose(actual.expected, expected, atol=1e-9)
    assert actual.importance.sum() == pytest.approx(expected.sum(), rel=0.1)


def test_lasso_fits_satisfy_kkt_conditions(spark, data_dir):
    train_df = read_table(spark, data_dir, "films_train")
    moments = compute_moments(
        fit_baseline_encoder(train_df).transform(filter_labelled(train_df), "label")
    )
    feature_norms = BASELINE.x.std(axis=0) * len(TRAIN) ** 0.5
    for learner in (
        Lasso(0.002),
        Lasso(0.002, fit_intercept=False),
        Lasso(0.001, normalize=True),
    ):
        weights, intercept = learner.solve(moments)
        neg_gradient = (
            BASELINE.x.T @ (BASELINE.y - BASELINE.x @ weights - intercept) / len(TRAIN)
        )
        penalties = learner.alpha * (
            feature_norms if learner.normalize else np.ones_like(feature_norms)
        )
        assert (
            np.count_nonzero(weights) > 50
            and (np.abs(neg_gradient) <= penalties + 1e-8).all()
        )
        np.testing.assert_allclose(
            neg_gradient[weights != 0],
            (penalties * np.sign(weights))[weights != 0],
            atol=1e-8,
        )
