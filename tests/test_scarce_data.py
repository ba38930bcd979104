"""Test jobs on empty, very small and single-class tables."""

from __future__ import annotations

import pytest

from reelcast.jobs import all_jobs
from reelcast.sources.tables import TABLE_SCHEMAS
from tests.compare import parametrize_jobs
from tests.tables import write_tables

# These reports emit rows for every column or model even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_matrix_width": 7,
    "log_scale_metrics": 3,
    "null_profile": 24,
    "revenue_scale_metrics": 3,
    "roc_auc_by_model": 3,
    "skew_profile": 40,
    "stream_fit_statistics": 4,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture(scope="module")
def three_flops(tmp_path_factory) -> str:
    films = [{"id": i, "budget": i, "revenue": i * i} for i in (1, 2, 3)]
    scores = [
        film | {"split": "train", "pred_a": 1.0, "pred_b": 2.0, "pred_c": 3.0}
        for film in films
    ]
    return write_tables(
        tmp_path_factory.mktemp("flops"),
        films_train=films,
        films_test=[{"id": 4}],
        stacked_scores=[*scores, scores[0] | {"id": 4, "split": "test"}],
    )


@parametrize_jobs([*EMPTY_INPUT_ROW_COUNTS])
def test_handles_empty_input(name, result):
    rows = result.collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert all(
        value in (0, None)
        for row in rows
        for value in row
        if not isinstance(value, str)
    )


@pytest.mark.parametrize("name", ["compare_label_scales"])
def test_returns_empty_result_for_single_class_or_too_few_films(
    spark, three_flops, name
):
    assert all_jobs()[name](spark, three_flops).isEmpty()


@pytest.mark.parametrize(
    ("name", "size"),
    [("lasso_grid_search", 48), ("meta_lasso_grid", 800), ("meta_lasso_predict", 1)],
)
def test_returns_nulls_with_fewer_films_than_folds(spark, three_flops, name, size):
    assert [row[-1] for row in all_jobs()[name](spark, three_flops).collect()] == [
        None
    ] * size


def test_linear_jobs_handle_constant_label_and_null_features(spark, tmp_path):
    films = [{"id": i, "budget": i, "revenue": 7} for i in (1, 2, 3)]
    data_dir = write_tables(tmp_path, films_train=films, films_test=[{"id": 4}])
    jobs = all_jobs()
    assert {
        (row.rmse, row.r2)
        for row in jobs["least_squares_fit"](spark, data_dir).collect()
    } == {(0.0, None)}
    assert {
        row[1:]
        for row in jobs["permutation_importance_linear"](spark, data_dir).collect()
    } == {(0, 0, 0, True)}
    assert jobs["score_with_saved_model"](spark, data_dir).first() == pytest.approx(
        (4, 7)
    )


def test_fit_raises_without_labelled_rows(spark, data_dir):
    with pytest.raises(ValueError, match="no labelled rows"):
        all_jobs()["least_squares_fit"](spark, data_dir)
