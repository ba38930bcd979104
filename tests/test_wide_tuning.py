"""Tests for screened versus dense Lasso cross-validation and for the moments of feature subsets."""

from __future__ import annotations

import math
import shutil

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.learning import linear
from reelcast.learning.linear import Lasso, make_lasso_validator
from reelcast.learning.moments import MAX_DENSE_FEATURES, compute_moments
from reelcast.operators.vectors import assemble
from reelcast.runtime import checkpoint, create_local_dataframe
from tests.test_wide_lasso import X, Y

FOLDS = np.arange(len(Y)) % 3


def make_df_with_folds(
    spark, x: np.ndarray, y: np.ndarray, folds: np.ndarray = FOLDS
) -> DataFrame:
    feature_names = [f"x{i}" for i in range(x.shape[1])]
    schema = ", ".join(f"{name} double" for name in [*feature_names, "label", "fold"])
    df = create_local_dataframe(spark, np.column_stack([x, y, folds]).tolist(), schema)
    return checkpoint(
        assemble(
            df.withColumn("fold", F.col("fold").cast("int")), feature_names
        ).repartition(2)
    )


@pytest.fixture(scope="module")
def data(spark) -> DataFrame:
    return make_df_with_folds(spark, X, Y)


def test_screened_validation_matches_dense_regardless_of_call_order(data, monkeypatch):
    dense_validator = make_lasso_validator(data)
    monkeypatch.setattr(linear, "MAX_DENSE_FEATURES", 10)
    screened_validator = make_lasso_validator(data)
    for params in [
        {"alpha": 0.01},
        {"alpha": 50.0},
        {"alpha": 0.1, "fit_intercept": False},
        {"alpha": 0.1},
    ]:
        assert screened_validator(params) == pytest.approx(dense_validator(params))


def test_feature_subset_moments_match_numpy(data):
    feature_indices = np.array([1, 4, 13])
    mean, scatter = (
        compute_moments(data).of_features(feature_indices).mean_and_scatter()
    )
    variables = np.column_stack([X[:, feature_indices], Y])
    np.testing.assert_allclose(mean, variables.mean(axis=0))
    np.testing.assert_allclose(
        scatter, np.cov(variables.T, bias=True) * len(Y), atol=1e-9
    )
