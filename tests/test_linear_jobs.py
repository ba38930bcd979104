"""Test the linear and logistic regression jobs against NumPy reference fits on the full matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelcast.plans import scores
from tests import brute_force
from tests.brute_force import BaselineFeatures, cv_mse, lasso, fit_least_squares
from tests.compare import assert_same_rows, to_pandas, read_prediction_file


@pytest.fixture(scope="module")
def baseline(tables) -> BaselineFeatures:
    return BaselineFeatures(tables["films_train"])


def build_labelled_matrix(
    tables, recipe: str
) -> tuple[list[dict], list[str], np.ndarray, np.ndarray]:
    films, names, matrix = brute_force.build_feature_matrix(tables, recipe)
    labelled_idx = [i for i, film in enumerate(films) if brute_force.has_label(film)]
    return (
        [films[i] for i in labelled_idx],
        names,
        matrix[labelled_idx],
        np.log1p([films[i]["revenue"] for i in labelled_idx]),
    )


@pytest.mark.job("least_squares_fit")
def test_least_squares_fit(result, baseline):
    weights, intercept = fit_least_squares(baseline.x, baseline.y)
    mse = np.mean((baseline.x @ weights + intercept - baseline.y) ** 2)
    coefficients = zip(
        [*baseline.names, "intercept"], [*weights, intercept], strict=True
    )
    expected = [
        (*pair, len(baseline.y), math.sqrt(mse), 1 - mse / baseline.y.var())
        for pair in coefficients
    ]
    assert_same_rows(result, expected)


@pytest.mark.job("score_with_saved_model")
def test_saved_model_scores_test_films(result, workspace, tables, baseline):
    test_films = tables["films_test"]
    expected = list(
        zip(
            [film["id"] for film in test_films],
            baseline.predict_revenue(test_films),
            strict=True,
        )
    )
    assert_same_rows(result, expected)
    assert_same_rows(
        list(read_prediction_file(workspace).itertuples(index=False)), expected
    )


@pytest.mark.job("permutation_importance_linear")
def test_permutation_importance_matches_closed_form(result, baseline):
    actual = to_pandas(result).set_index("feature").loc[baseline.names]
    expected = (
        2
        * fit_least_squares(baseline.x, baseline.y)[0] ** 2
        * baseline.x.var(axis=0)
        / baseline.y.var()
    )
    np.testing.assert_allclose(actual.expected, expected, atol=1e-10)
    tolerance = 3 * np.sqrt((expected**2 + 2 * expected) / len(baseline.y)) + 1e-9
    assert (abs(actual.importance - expected) <= tolerance).all()
    assert (actual.importance_std > 0).all()
    assert (
        actual.in_top == (actual.importance > actual.importance.nlargest(21).min())
    ).all()


@pytest.mark.job("out_of_fold_linear")
def test_out_of_fold_predictions_match_per_fold_models(result, workspace, tables):
    reference = BaselineFeatures(tables["films_train"], genres=False)
    rows_by_key = {(row.split, row.id): row for row in result.collect()}
    folds = np.array(
        [rows_by_key["train", film["id"]].fold for film in reference.films]
    )
    assert np.ptp(np.bincount(folds, minlength=5)) <= 1
    models = [
        fit_least_squares(reference.x[folds != fold], reference.y[folds != fold])
        for fold in range(5)
    ]
    films = brute_force.join_films_with_ratings(tables)
    assert len(rows_by_key) == len(films)
    for film, x in zip(films, reference.encode(films), strict=True):
        row, predictions = rows_by_key[film["split"], film["id"]], [
            x @ weights + intercept for weights, intercept in models
        ]
        assert (row.fold is not None) == brute_force.has_label(film)
        assert row.prediction == pytest.approx(
            np.mean(predictions) if row.fold is None else predictions[row.fold],
            rel=1e-9,
        )
    squared_errors = (reference.x @ models[0][0] + models[0][1] - reference.y) ** 2
    fold_report = workspace.load("reports/folds")[0]
    assert fold_report["train_rmse"] == pytest.approx(
        squared_errors[folds != 0].mean() ** 0.5
    )
    assert fold_report["validation_rmse"] == pytest.approx(
        squared_errors[folds == 0].mean() ** 0.5
    )


@pytest.mark.job("compare_label_scales")
def test_label_scales(result, tables):
    reference = BaselineFeatures(tables["films_train"], genres=False)
    x = reference.x[reference.revenue > 0]
    revenue = reference.revenue[reference.revenue > 0]
    expected = []
    for name, transform, inverse in [
        ("raw", np.copy, np.copy),
        ("ln", np.log, np.exp),
        ("ln1p", np.log1p, np.expm1),
    ]:
        predicted = np.zeros(len(revenue))
        for held_out in brute_force.contiguous_fold_masks(len(revenue), 10):
            weights, intercept = fit_least_squares(
                x[~held_out], transform(revenue[~held_out])
            )
            predicted[held_out] = inverse(x[held_out] @ weights + intercept)
        in_log_domain = predicted > -1
        rmsle = (
            np.mean(
                (np.log1p(predicted[in_log_domain]) - np.log1p(revenue[in_log_domain]))
                ** 2
            )
            ** 0.5
        )
        expected.append(
            (
                name,
                len(revenue),
                np.mean((predicted - revenue) ** 2) ** 0.5,
                rmsle,
                int((~in_log_domain).sum()),
            )
        )
    assert_same_rows(result, expected, 1e-8)


@pytest.mark.job("lasso_grid_search")
def test_lasso_grid(result, workspace, baseline):
    rows = result.collect()
    assert len({row[:3] for row in rows}) == len(rows) == 48
    for row in rows:
        assert row.alpha == pytest.approx(np.logspace(-2, 3, 12)[row.alpha_no])
        settings = {
            "alpha": row.alpha,
            "fit_intercept": row.fit_intercept,
            "normalize": row.normalize,
        }
        assert row.cv_mse == pytest.approx(
            cv_mse(baseline.x, baseline.y, lasso, **settings), rel=1e-7
        )
    search_workspace = workspace.child("lasso_grid")
    assert search_workspace.read("trials").count() == 48
    assert np.mean(search_workspace.load("best")["fold_losses"]) == pytest.approx(
        min(row.cv_mse for row in rows)
    )


@pytest.mark.job("lasso_fit", features="log_heavy")
def test_lasso_fit(result, workspace, tables):
    films, names, x, y = build_labelled_matrix(tables, "log_heavy")
    predictions = [
        x @ weights + intercept
        for weights, intercept in (lasso(x, y, 0.01), lasso(x, y, 0.01, normalize=True))
    ]
    expected = zip([film["id"] for film in films], *predictions, strict=True)
    assert_same_rows(result, expected, 1e-8)
    assert sorted(workspace.load("model_plain")["weights"]) == names


@pytest.mark.job("compare_feature_recipes", features="log_heavy")
def test_recipe_comparison(result, tables):
    rows = result.collect()
    assert sorted(row.recipe for row in rows) == [
        "basic",
        "counts",
        "log_heavy",
        "log_light",
    ]
    for row in rows:
        _, names, x, y = build_labelled_matrix(tables, row.recipe)
        weights, intercept = lasso(x, y, 0.01)
        assert row.n_features == len(names)
        assert row.train_mse == pytest.approx(
            np.mean((x @ weights + intercept - y) ** 2), rel=1e-8
        )
        # Rare indicator columns can be identical on the training folds, so the lasso solution is not unique.
        assert row.cv_mse == pytest.approx(cv_mse(x, y, lasso, alpha=0.01), rel=0.02)


@pytest.mark.job("lasso_select_tune_predict", features="basic")
def test_lasso_selection_predicts_with_selected_features(result, workspace, tables):
    actual = to_pandas(result).set_index(["split", "id"])
    films, names, matrix = brute_force.build_feature_matrix(tables, "basic")
    selected = workspace.load("kept_features")
    assert set(actual.n_kept) == {len(selected)}
    assert "budget" in selected
    predicted = actual.revenue.loc[
        [(film["split"], film["id"]) for film in films]
    ].to_numpy()
    x = matrix[:, [names.index(name) for name in selected]]
    weights, intercept = fit_least_squares(x, predicted)
    np.testing.assert_allclose(x @ weights + intercept, predicted, atol=1.0)
    labelled_idx = [i for i, film in enumerate(films) if brute_force.has_label(film)]
    revenue = np.array([films[i]["revenue"] for i in labelled_idx])
    assert np.mean((predicted[labelled_idx] - revenue) ** 2) < revenue.var()


@pytest.fixture(scope="module")
def stacked(tables) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(
        (row for row in tables["stacked_scores"] if row["split"] == "train"),
        key=lambda row: row["id"],
    )
    valid_rows = [
        row
        for row in rows
        if brute_force.has_label(row) and None not in base_predictions(row)
    ]
    return np.array([base_predictions(row) for row in valid_rows]), np.log1p(
        [row["revenue"] for row in valid_rows]
    )


@pytest.fixture(scope="module")
def meta_grid(spark, data_dir) -> list:
    return sorted(scores.meta_lasso_grid(spark, data_dir).collect())


def base_predictions(row: dict) -> list[float | None]:
    return [brute_force.number(row[f"pred_{model}"]) for model in "abc"]


def meta_learner_params(row) -> dict:
    return {
        name: row[name] for name in ("alpha", "fit_intercept", "normalize", "positive")
    }


def test_meta_grid(meta_grid, stacked):
    assert len({row[:4] for row in meta_grid}) == len(meta_grid) == 800
    for row in meta_grid:
        expected = cv_mse(*stacked, brute_force.small_lasso, **meta_learner_params(row))
        assert row.cv_mse == pytest.approx(expected, rel=1e-8)


@pytest.mark.job("meta_lasso_predict")
def test_meta_model_predicts_with_best_candidate(
    result, workspace, tables, stacked, meta_grid
):
    weights, intercept = brute_force.small_lasso(
        *stacked, **meta_learner_params(min(meta_grid, key=lambda row: row.cv_mse))
    )
    test_features = {
        row["id"]: base_predictions(row)
        for row in tables["stacked_scores"]
        if row["split"] == "test"
    }
    expected = [
        (film_id, None if None in x else math.expm1(x @ weights + intercept))
        for film_id, x in test_features.items()
    ]
    assert_same_rows(result, expected, 1e-7)
    assert len(read_prediction_file(workspace)) == len(test_features)
    mse = np.mean((stacked[0] @ weights + intercept - stacked[1]) ** 2)
    assert workspace.load("reports/training")["r2"] == pytest.approx(
        1 - mse / stacked[1].var()
    )
