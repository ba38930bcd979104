"""Check that binned boosted trees for large tables, which avoid scanning every feature of every row, match MLlib."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import functions as F

from reelcast.learning import binned_trees, blocks
from reelcast.learning.boosting import Booster, compute_staged_mse, get_used_features
from reelcast.learning.validation import split_fold
from tests.tables import make_random_training_df


@pytest.fixture(scope="module")
def rows(spark):
    return make_random_training_df(spark, 16_000)


def fit_in_blocks(monkeypatch, booster, train_df):
    with monkeypatch.context() as patch:
        patch.setattr(blocks, "MIN_ROWS", 1)
        patch.setattr(blocks, "ROWS_PER_TASK", 6_000)
        patch.setattr(
            binned_trees, "TREES_PER_CHECKPOINT", binned_trees.TREES_PER_UPDATE
        )
        patch.setattr(
            GBTRegressor, "fit", lambda *_: pytest.fail("the rows went to MLlib")
        )
        return booster.fit(train_df)


def predictions(model, df):
    return (
        model.transform(df)
        .select("id", "prediction")
        .toArrow()
        .sort_by("id")["prediction"]
        .to_numpy()
    )


@pytest.mark.parametrize(
    "booster",
    [
        Booster(n_trees=5),
        Booster(
            n_trees=5,
            max_depth=5,
            subsample=0.7,
            colsample=0.6,
            min_leaf_rows=20,
            seed=7,
        ),
        Booster(n_trees=3, max_depth=4, min_gain=0.05),
    ],
)
def test_binned_trees_match_mllib(monkeypatch, rows, booster):
    train_df, validation_df = split_fold(rows, 1)
    mllib_model = booster.fit(train_df)
    binned_model = fit_in_blocks(monkeypatch, booster, train_df)
    np.testing.assert_allclose(
        predictions(binned_model, rows), predictions(mllib_model, rows), atol=1e-9
    )
    assert compute_staged_mse(binned_model, validation_df) == pytest.approx(
        compute_staged_mse(mllib_model, validation_df)
    )
    assert get_used_features(binned_model) == get_used_features(mllib_model)


def test_binned_trees_can_be_saved_and_loaded(monkeypatch, rows, tmp_path):
    model = fit_in_blocks(monkeypatch, Booster(n_trees=2), rows)
    model.save(str(tmp_path / "model"))
    assert (
        predictions(GBTRegressionModel.load(str(tmp_path / "model")), rows)
        == predictions(model, rows)
    ).all()


def test_constant_labels_produce_no_splits(monkeypatch, rows):
    model = fit_in_blocks(
        monkeypatch, Booster(n_trees=2), rows.withColumn("label", F.lit(2.5))
    )
    assert set(predictions(model, rows)) == {2.5}
    assert get_used_features(model) == []
