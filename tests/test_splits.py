"""Tests that holdouts and folds have exact sizes and depend only on the keys and seed."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelcast.operators import splits
from tests.compare import to_pandas


def collect_assignments(df, column) -> list:
    return [row[1] for row in sorted(df.select("id", column).collect())]


@pytest.mark.parametrize(
    ("n", "expected"), [(10, [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]), (2, [0, 1]), (0, [])]
)
def test_contiguous_fold_sizes(spark, n, expected):
    df = spark.range(n).selectExpr("id * id - 5 as id")
    assert collect_assignments(df, splits.contiguous_folds(df, 3)) == expected


@pytest.mark.parametrize(
    ("n", "share", "expected"), [(50, 0.14, 7), (11, 0.3, 4), (0, 0.3, 0)]
)
def test_holdout_size_is_rounded_up_exactly(spark, n, share, expected):
    assert (
        sum(collect_assignments(spark.range(n), splits.holdout(spark.range(n), share)))
        == expected
    )


def test_shuffled_folds_depend_on_seed_not_partitioning(spark):
    df = spark.range(200)
    repartitioned_df = spark.range(199, -1, -1).repartition(7)
    folds = collect_assignments(df, splits.shuffled_folds(df, 5))
    assert (
        collect_assignments(
            repartitioned_df, splits.shuffled_folds(repartitioned_df, 5)
        )
        == folds
    )
    assert collect_assignments(df, splits.shuffled_folds(df, 5, seed=1)) != folds


@pytest.mark.job("holdout_split")
def test_holdout_job(result, tables):
    actual = to_pandas(result)
    assert sorted(actual.id) == sorted(film["id"] for film in tables["films_train"])
    assert actual.held_out.sum() == -(-3 * len(actual) // 10)
    assert abs(actual.id.rank().corr(actual.held_out)) < 0.15


@pytest.mark.job("shuffled_folds")
def test_shuffled_folds_job(result, tables):
    actual = to_pandas(result)
    assert np.bincount(actual.fold).tolist() == [
        len(fold) for fold in np.array_split(tables["films_train"], 5)
    ]
    assert abs(actual.id.rank().corr(actual.fold)) < 0.15


@pytest.mark.job("stratified_folds")
def test_stratified_folds_job(result, tables):
    ranked = sorted(
        (film["revenue"], film["id"])
        for film in tables["films_train"]
        if film["revenue"] is not None
    )
    actual = to_pandas(result).set_index("id")
    assert actual.stratum.to_dict() == {
        film_id: 10 * rank // len(ranked) for rank, (_, film_id) in enumerate(ranked)
    }
    counts = pd.crosstab(actual.stratum, actual.fold).reindex(
        columns=range(25), fill_value=0
    )
    assert np.ptp(counts, axis=1).max() <= 1
    assert np.ptp(counts.sum()) <= 1
