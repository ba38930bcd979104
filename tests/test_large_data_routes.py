"""Test that jobs return the same results when size thresholds force the large-data code paths."""

from __future__ import annotations

import pytest

from reelcast.operators import joins, vocabulary
from tests import brute_force
from tests.compare import assert_same_rows, parametrize_jobs, run_sql


@pytest.fixture(scope="module", autouse=True)
def nothing_counts_as_small():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(joins, "ROWS_PER_SALT", 20)
        patch.setattr(vocabulary, "MAX_LISTED_NAMES", 0)
        yield


@parametrize_jobs(
    ["enrich_with_ratings", "apply_film_fixes", "one_hot_categories", "loss_by_setting"]
)
def test_salted_joins(name, result, data_dir):
    columns, rows = run_sql(data_dir, name)
    assert result.columns == columns
    assert_same_rows(result, rows)


@pytest.mark.job("features_fit_train_apply_test")
def test_recipe_with_a_vocabulary_table(result, tables):
    train = brute_force.join_films_with_ratings(tables, "train")
    test = brute_force.join_films_with_ratings(tables, "test")
    assert_same_rows(result, brute_force.entries("log_heavy", train, test, ["id"]))
