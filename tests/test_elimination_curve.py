"""Test per-fold recursive feature elimination against a NumPy reference, and feature selection based on it."""

from __future__ import annotations

import numpy as np
import pytest

from reelcast.learning.elimination import (
    CurvePoint,
    compute_elimination_curve,
    feature_count_schedule,
    select_simplest_point,
)
from reelcast.learning.logistic import Logistic, LogisticFitter
from reelcast.operators.vectors import assemble
from reelcast.runtime import checkpoint, create_local_dataframe
from tests import brute_force

FEATURE_NAMES = list("abcdefgh")
_RNG = np.random.default_rng(1)
X = _RNG.normal(size=(150, len(FEATURE_NAMES)))
IS_HIT = 2 * X[:, 2] - X[:, 5] + _RNG.normal(size=150) > 0.5
FOLDS = np.arange(150) % 3


def plain_path(fold: int | None) -> list[tuple[tuple[int, ...], float | None]]:
    """Return the selected feature indices and validation AUC at 8, 4 and 2 features, holding out `fold`."""
    path = []
    selected = np.arange(len(FEATURE_NAMES))
    is_train = FOLDS != fold
    for _ in range(3):
        weights, _ = brute_force.logistic(X[is_train][:, selected], IS_HIT[is_train])
        scores = X[:, selected] @ weights
        concordant = scores[~is_train & IS_HIT][:, None] > scores[~is_train & ~IS_HIT]
        path.append(
            (tuple(selected.tolist()), concordant.mean() if concordant.size else None)
        )
        selected = np.sort(selected[np.argsort(-np.abs(weights))[: len(selected) // 2]])
    return path


def test_eliminates_features_independently_per_fold(spark):
    rows = zip(FOLDS.tolist(), IS_HIT.astype(int).tolist(), *X.T.tolist(), strict=True)
    df = create_local_dataframe(
        spark,
        rows,
        "fold int, label int, " + ", ".join(f"{name} double" for name in FEATURE_NAMES),
    )
    fitter = LogisticFitter(checkpoint(assemble(df, FEATURE_NAMES).coalesce(1)))
    curve = compute_elimination_curve(fitter, Logistic(), FEATURE_NAMES, fewest=2)
    full_data_path, *fold_paths = map(plain_path, [None, 0, 1, 2])
    assert [point.kept for point in curve] == [
        selected for selected, _ in full_data_path
    ]
    for point, fold_results in zip(curve, zip(*fold_paths, strict=True), strict=True):
        aucs = [auc for _, auc in fold_results]
        assert point.fold_kept == [selected for selected, _ in fold_results]
        assert point.areas == pytest.approx(aucs)
        assert point.auc_error == pytest.approx(np.std(aucs, ddof=1) / 3**0.5)
    assert curve[1].stability < 1
    assert (curve[2].kept, curve[2].stability) == ((2, 5), 1)


def test_schedule_drops_a_fraction_of_features_and_at_least_one():
    assert feature_count_schedule(21, 0.5, 2) == [21, 11, 6, 3, 2]
    assert feature_count_schedule(4, 0) == [4, 3, 2, 1]
    assert feature_count_schedule(3, 0.9, 5) == [3]
    with pytest.raises(ValueError, match="drop_share"):
        feature_count_schedule(3, 1)


def test_selects_simplest_point_within_one_standard_error():
    aucs_by_count = {8: [0.80, 0.90], 4: [0.84, 0.92], 2: [0.85, 0.85], 1: [0.83, 0.83]}
    curve = [
        CurvePoint(tuple(range(count)), None, [], [], aucs)
        for count, aucs in aucs_by_count.items()
    ]
    assert [
        len(select_simplest_point(curve, n_std_errors).kept)
        for n_std_errors in (0, 1, 2)
    ] == [4, 2, 1]
