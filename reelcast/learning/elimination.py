"""Select the number of features by recursive feature elimination with cross-validation (RFECV).

Eliminating on the full dataset before cross-validating inflates the scores, because validation labels
leak into feature selection. Here each fold runs elimination on its own training rows, and one more
path runs on the full dataset. The paths advance in lockstep, so their fits run concurrently and share one
aggregation for the convergence check. A single pass then scores every validation row at every feature count.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Sequence
from dataclasses import dataclass, replace

from reelcast.learning.logistic import (
    Logistic,
    LogisticFitter,
    LogisticModel,
    least_important_features,
)


@dataclass(frozen=True)
class CurvePoint:
    """Selected feature indices and fitted models for the full dataset and each fold, with per-fold validation AUCs."""

    kept: tuple[int, ...]
    model: LogisticModel
    fold_kept: list[tuple[int, ...]]
    fold_models: list[LogisticModel]
    areas: list[float]

    @property
    def auc(self) -> float:
        """Mean ROC AUC across folds."""
        return statistics.fmean(self.areas)

    @property
    def auc_error(self) -> float:
        """Standard error of the mean AUC; 0 for a single fold."""
        return (
            statistics.stdev(self.areas) / math.sqrt(len(self.areas))
            if len(self.areas) > 1
            else 0.0
        )

    @property
    def stability(self) -> float:
        """Fraction of the selected features that a fold also selects, averaged over folds."""
        return statistics.fmean(
            len(set(fold_features) & set(self.kept)) for fold_features in self.fold_kept
        ) / len(self.kept)


def feature_count_schedule(
    n_features: int, drop_fraction: float, fewest: int = 1
) -> list[int]:
    """Return counts from `n_features` down to `fewest`, dropping `drop_fraction` of the rest (at least one) per step."""
    if not 0 <= drop_fraction < 1 or fewest < 1:
        raise ValueError(
            "drop_share must be at least 0 and below 1, and fewest at least 1"
        )
    counts = [n_features]
    while counts[-1] > fewest:
        counts.append(max(fewest, counts[-1] - max(1, int(counts[-1] * drop_fraction))))
    return counts


def compute_elimination_curve(
    fitter: LogisticFitter,
    estimator: Logistic,
    feature_names: Sequence[str],
    drop_fraction: float = 0.5,
    fewest: int = 1,
) -> list[CurvePoint]:
    """Return one point per count in `feature_count_schedule`, largest count first.

    Folds with a single-class training or validation set are skipped. If no folds remain, the curve is empty.
    """
    counts = feature_count_schedule(len(feature_names), drop_fraction, fewest)
    folds = fitter.usable_folds()
    if not folds:
        return []

    def prune_features(path: Logistic, model: LogisticModel, count: int) -> Logistic:
        dropped = set(
            least_important_features(
                model, path.features, feature_names, len(path.features) - count
            )
        )
        return replace(
            path, features=tuple(i for i in path.features if i not in dropped)
        )

    initial_paths = [
        replace(estimator, features=tuple(range(len(feature_names))), left_out=fold)
        for fold in [None, *folds]
    ]
    steps = [(initial_paths, fitter.fit(initial_paths))]
    for count in counts[1:]:
        paths = [
            prune_features(path, model, count)
            for path, model in zip(*steps[-1], strict=True)
        ]
        steps.append((paths, fitter.fit(paths)))

    aucs = iter(
        fitter.areas(
            folds * len(steps), [model for _, models in steps for model in models[1:]]
        )
    )
    return [
        CurvePoint(
            full_path.features,
            model,
            [path.features for path in fold_paths],
            fold_models,
            [next(aucs) for _ in folds],
        )
        for (full_path, *fold_paths), (model, *fold_models) in steps
    ]


def select_simplest_point(
    curve: Sequence[CurvePoint], n_std_errors: float = 1.0
) -> CurvePoint:
    """Return the point with the fewest features whose AUC is within `n_std_errors` standard errors of the best."""
    best = max(curve, key=lambda point: (point.auc, -len(point.kept)))
    candidates = [
        point
        for point in curve
        if point.auc >= best.auc - n_std_errors * best.auc_error
    ]
    return min(candidates, key=lambda point: len(point.kept))
