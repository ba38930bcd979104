"""Tests for the behaviour, outputs and accuracy of the boosted tree and neural network jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelcast.learning.boosting import Booster
from reelcast.learning.search import random_candidates
from reelcast.operators.feature_table import FeatureTable
from reelcast.plans import boosting
from reelcast.plans.features import load_or_build_features
from reelcast.plans.films import FIXABLE_FIELDS
from reelcast.sources.tables import BOOSTER_PARAM_FIELDS
from reelcast.sources.workspace import Workspace
from tests import brute_force
from tests.compare import assert_same_rows, to_pandas, read_prediction_file, rows_of

BASE_PREDICTION_COLUMNS = ["pred_a", "pred_b", "pred_c"]


@pytest.fixture(scope="module")
def films(tables) -> pd.DataFrame:
    films_pdf = pd.DataFrame(brute_force.join_films_with_ratings(tables))
    return films_pdf.assign(actual=films_pdf.revenue.where(films_pdf.revenue >= 0))[
        ["split", "id", "popularity", "actual"]
    ]


def join_results_to_films(result_df, films_pdf: pd.DataFrame) -> pd.DataFrame:
    joined_pdf = to_pandas(result_df).merge(
        films_pdf, on=["split", "id"], how="outer", validate="1:1", indicator=True
    )
    assert (joined_pdf["_merge"] == "both").all()
    return joined_pdf


def rmse(actual: pd.Series, predicted: pd.Series) -> float:
    return ((actual - predicted) ** 2).mean() ** 0.5


def rank_correlation(x: pd.Series, y: pd.Series) -> float:
    return x.rank().corr(y.rank())


def check_accuracy(
    result_pdf: pd.DataFrame,
    predicted: pd.Series,
    label: pd.Series,
    max_rmse_to_std: float,
) -> None:
    assert np.isfinite(predicted).all()
    assert rmse(label, predicted) < max_rmse_to_std * label.std()
    is_test = result_pdf.split == "test"
    assert rank_correlation(predicted[is_test], result_pdf.popularity[is_test]) > 0.4


def check_prediction_file(
    workspace: Workspace, result_pdf: pd.DataFrame, column: str = "revenue"
) -> None:
    expected = result_pdf[result_pdf.split == "test"][["id", column]].itertuples(
        index=False
    )
    assert_same_rows(
        list(read_prediction_file(workspace).itertuples(index=False)), list(expected)
    )


def check_stacked_predictions(result_pdf: pd.DataFrame) -> None:
    x = result_pdf[BASE_PREDICTION_COLUMNS].to_numpy()
    log_revenue = np.log1p(result_pdf.revenue)
    weights, intercept = brute_force.fit_least_squares(x, log_revenue)
    np.testing.assert_allclose(x @ weights + intercept, log_revenue, atol=1e-8)
    check_accuracy(result_pdf, log_revenue, np.log1p(result_pdf.actual), 1.0)


def check_out_of_fold(result_pdf: pd.DataFrame, column: str) -> None:
    has_label = result_pdf.actual.notna()
    assert (result_pdf.fold.notna() == has_label).all()
    assert sorted(result_pdf.fold[has_label].unique()) == [0, 1]
    assert np.ptp(result_pdf.fold.value_counts()) <= 1
    assert (
        rank_correlation(result_pdf[column][has_label], result_pdf.actual[has_label])
        > 0.4
    )
    check_accuracy(result_pdf, result_pdf[column], np.log1p(result_pdf.actual), 1.0)


def check_best_restart(result_pdf: pd.DataFrame) -> None:
    restart_rmses = result_pdf.restart_rmse[0]
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert len(set(restart_rmses)) == 5
    assert set(result_pdf.winner) == {np.argmin(restart_rmses)}
    assert (
        held_out_pdf.actual.count()
        == len(held_out_pdf)
        == -(-14 * result_pdf.actual.count() // 100)
    )
    assert rmse(
        np.log1p(held_out_pdf.actual), np.log1p(held_out_pdf.revenue)
    ) == pytest.approx(min(restart_rmses))
    check_accuracy(
        result_pdf, np.log1p(result_pdf.revenue), np.log1p(result_pdf.actual), 0.9
    )


def check_trials(trials: list, search_space: dict, n_folds: int) -> None:
    assert [trial.trial for trial in trials] == list(range(len(trials)))
    for trial in trials:
        assert all(trial[name] in search_space[name] for name in BOOSTER_PARAM_FIELDS)
        assert len(trial.fold_mse) == n_folds
        assert trial.loss == pytest.approx(np.mean(trial.fold_mse))
    assert [trial for trial in trials if trial.is_best] == [
        min(trials, key=lambda trial: trial.loss)
    ]


def get_search_space(tables, learner: str) -> dict:
    return next(row for row in tables["search_spaces"] if row["learner"] == learner)


def forbid_fitting(monkeypatch) -> None:
    monkeypatch.setattr(
        Booster, "fit", lambda *_: pytest.fail("a finished stage was run again")
    )


@pytest.mark.job("default_booster_predict", features="basic")
def test_default_booster(result, workspace, films):
    result_pdf = join_results_to_films(result, films)
    check_accuracy(result_pdf, result_pdf.revenue, result_pdf.actual, 0.9)
    np.testing.assert_allclose(
        result_pdf.train_rmse, rmse(result_pdf.actual, result_pdf.revenue)
    )
    check_prediction_file(workspace, result_pdf)


@pytest.mark.job("booster_random_search", features="log_heavy")
def test_random_search_resumes(
    spark, data_dir, result, workspace, tables, films, monkeypatch
):
    trials = result.collect()
    check_trials(trials, get_search_space(tables, "boost_b"), 8)
    assert min(trial.loss for trial in trials) < np.log1p(films.actual).var()
    forbid_fitting(monkeypatch)
    assert (
        boosting.booster_random_search(spark, data_dir, workspace.root).collect()
        == trials
    )


@pytest.mark.job("adaptive_booster_search", features="log_heavy")
def test_adaptive_search(result, tables):
    trials = result.collect()
    check_trials(trials, get_search_space(tables, "boost_a"), 3)
    assert [trial.proposed for trial in trials] == [False] * 2 + [True] * 4
    assert len({trial[1:7] for trial in trials}) == 6


@pytest.mark.job("tune_booster_predict", features="log_heavy", n_random=1)
def test_tuned_booster_and_saved_model(spark, data_dir, result, workspace, films):
    result_pdf = join_results_to_films(result, films)
    check_accuracy(
        result_pdf, np.log1p(result_pdf.revenue), np.log1p(result_pdf.actual), 1.0
    )
    check_prediction_file(workspace, result_pdf)
    assert set(result_pdf.cv_mse) == {
        min(row.loss for row in workspace.read("boost_a/search/trials").collect())
    }
    search_workspace = workspace.child("boost_a/search")
    candidates = random_candidates(search_workspace.load("space"), 2)
    assert [
        search_workspace.load(f"finished/{i}")["settings"] == candidates[i]
        for i in (0, 1)
    ] == [True, False]
    feature_table = load_or_build_features(spark, data_dir, "log_heavy", workspace)
    rescored_df = workspace.load_model("model").transform(feature_table.matrix().rows)
    assert_same_rows(
        rescored_df.selectExpr("split", "id", "expm1(prediction)"),
        rows_of(result.drop("cv_mse")),
    )


@pytest.mark.job("permutation_select_boosted", features="log_heavy")
def test_permutation_feature_selection_with_boosted_trees(result, workspace, tables):
    result_pdf = to_pandas(result).set_index("feature")
    assert (
        sorted(result_pdf.index)
        == brute_force.build_feature_matrix(tables, "log_heavy")[1]
    )
    assert result_pdf.importance.idxmax() in (
        "budget",
        "popularity",
        "popularity2",
        "total_votes",
    )
    assert (result_pdf[~result_pdf.used][["importance", "importance_std"]] == 0).all(
        axis=None
    )
    assert (result_pdf.kept == (result_pdf.importance > 0)).all()
    selected_features = FeatureTable.load(workspace.child("features_kept"))
    assert {row.feature for row in selected_features.entries().collect()} == set(
        result_pdf.index[result_pdf.kept]
    )


@pytest.mark.job("select_tune_predict", features="basic")
def test_select_tune_predict(result, workspace, films):
    result_pdf = join_results_to_films(result, films)
    positive_revenue = result_pdf.actual.where(result_pdf.actual > 0)
    check_accuracy(result_pdf, result_pdf.revenue_raw, positive_revenue, 1.0)
    check_accuracy(
        result_pdf, np.log(result_pdf.revenue_log), np.log(positive_revenue), 1.0
    )
    assert 0 < result_pdf.n_kept_log[0] <= result_pdf.n_kept_raw[0]
    for variant in ("raw", "log"):
        variant_workspace = workspace.child(variant)
        check_prediction_file(variant_workspace, result_pdf, f"revenue_{variant}")
        assert len(variant_workspace.child("search").load("best")["fold_losses"]) == 25


@pytest.mark.job("retrain_with_deliveries")
def test_retraining_uses_merged_and_corrected_films(spark, result, workspace, tables):
    merged_films = {
        (film["split"], film["id"]): (None, film)
        for film in brute_force.join_films_with_ratings(tables)
    }
    for file in sorted(tables["film_files"], key=lambda file: file["file_id"]):
        valid_records = [
            record
            for record in brute_force.parse_delivery_file(file)
            if isinstance(record, dict)
        ]
        merged_films |= {
            (film["split"], film["id"]): (file["file_id"], film)
            for film in valid_records
        }
    corrected_fields = {
        (fix["film_id"], fix["field_name"])
        for fix in tables["film_fixes"]
        if fix["new_value"] is not None
    }
    expected = [
        (
            *key,
            file_id,
            sum((key[1], name) in corrected_fields for name in FIXABLE_FIELDS),
        )
        + (float(np.log1p(film["revenue"])) if brute_force.has_label(film) else None,)
        for key, (file_id, film) in merged_films.items()
    ]
    assert_same_rows(result.drop("revenue"), expected)
    stored_films_df = spark.read.parquet(f"{workspace.root}/films").select(
        "split", "id", "popularity"
    )
    result_pdf = to_pandas(result).merge(to_pandas(stored_films_df))
    check_accuracy(result_pdf, np.log1p(result_pdf.revenue), result_pdf.label, 0.8)
    check_prediction_file(workspace, result_pdf)
    assert all(map(workspace.has, ["model", "quarantine/records", "quarantine/fixes"]))
