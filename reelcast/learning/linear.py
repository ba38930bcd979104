"""Ordinary least squares and Lasso regression.

Both are solved exactly from `Moments`, which enables two features MLlib lacks: non-negative weights
and minimum-norm solutions. The Lasso only needs the moments of a screened subset of features.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from reelcast.learning.moments import (
    MAX_DENSE_FEATURES,
    Moments,
    leave_one_fold_out,
    compute_moments,
    compute_moments_by_group,
)
from reelcast.learning.screened_folds import ScreenedFolds
from reelcast.learning.screening import fit_screened
from reelcast.operators.vectors import dot, get_vector_size
from reelcast.runtime import checkpoint

# Log-spaced regularisation strengths: 12 from 1e-2 to 1e3 for base models, 100 from 1e-3 to 1e5 for meta-models.
LASSO_SEARCH_SPACE = {
    "alpha": [10 ** (-2 + 5 * step / 11) for step in range(12)],
    "fit_intercept": [False, True],
    "normalize": [False, True],
}
META_LASSO_SEARCH_SPACE = {
    "alpha": [10 ** (-3 + 8 * step / 99) for step in range(100)],
    "fit_intercept": [False, True],
    "normalize": [False, True],
    "positive": [False, True],
}

_EPSILON = 1e-11


class LinearModel(NamedTuple):
    """A fitted linear model: `prediction = intercept + features . weights`."""

    weights: np.ndarray
    intercept: float

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column."""
        return df.withColumn(
            "prediction", dot("features", self.weights, self.intercept)
        )

    def to_document(self, names: Sequence[str]) -> dict:
        """Serialise the model to a dict with weights keyed by feature name."""
        return {
            "intercept": self.intercept,
            "weights": dict(zip(names, self.weights.tolist(), strict=False)),
        }

    @classmethod
    def from_document(cls, document: dict, names: Sequence[str]) -> LinearModel:
        """Deserialise a model for feature vectors in the order of `names`."""
        return cls(
            np.array([document["weights"][name] for name in names]),
            document["intercept"],
        )


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares with an intercept."""

    def fit(self, df: DataFrame) -> LinearModel:
        """Fit on all rows."""
        return self.solve(compute_moments(df))

    def solve(self, rows: Moments) -> LinearModel:
        """Return the minimum-norm least squares solution from precomputed moments."""
        mean, scatter = rows.mean_and_scatter()
        scale = np.sqrt(np.diag(scatter)[:-1])
        scale[scale == 0] = 1.0
        # Determine rank from the correlation matrix so that a rare indicator isn't mistaken for noise.
        eigenvalues, eigenvectors = np.linalg.eigh(
            scatter[:-1, :-1] / np.outer(scale, scale)
        )
        basis = eigenvectors / scale[:, None]
        is_nonzero = eigenvalues > _EPSILON
        retained_basis = basis[:, is_nonzero]
        null_basis = basis[:, ~is_nonzero]
        weights = retained_basis @ (
            retained_basis.T @ scatter[:-1, -1] / eigenvalues[is_nonzero]
        )
        weights -= null_basis @ np.linalg.lstsq(null_basis, weights)[0]
        return LinearModel(weights, float(mean[-1] - weights @ mean[:-1]))


@dataclass(frozen=True)
class Lasso:
    """Lasso regression, minimising half the MSE plus `alpha` times the L1 norm of the weights.

    `normalize` scales each weight's penalty by the L2 norm of its centred feature, and has no
    effect without an intercept. `positive` constrains the weights to be non-negative.
    """

    alpha: float = 1.0
    fit_intercept: bool = True
    normalize: bool = False
    positive: bool = False

    def fit(self, df: DataFrame) -> LinearModel:
        """Fit on all rows of a materialised DataFrame with `fit_screened`, and expand the weights to a dense vector."""
        model = fit_screened(self, df).model
        weights = np.zeros(get_vector_size(df))
        weights[model.positions] = model.weights
        return LinearModel(weights, model.intercept)

    def solve(self, rows: Moments, start: np.ndarray | None = None) -> LinearModel:
        """Fit from precomputed moments. Pass the weights of a similar fit as `start` to warm-start the solver."""
        mean, scatter = rows.mean_and_scatter()
        gram = (
            scatter / rows.n
            if self.fit_intercept
            else scatter / rows.n + np.outer(mean, mean)
        )
        norms = np.sqrt(np.diag(scatter)[:-1])
        penalties = self.alpha * (
            norms if self.normalize and self.fit_intercept else np.ones_like(norms)
        )
        weights = solve_active_set(
            gram[:-1, :-1], gram[:-1, -1], penalties, self.positive, start
        )
        return LinearModel(
            weights,
            float(mean[-1] - weights @ mean[:-1]) if self.fit_intercept else 0.0,
        )


def make_lasso_scorer(
    splits: Sequence[tuple[Moments, Moments]],
) -> Callable[[Mapping[str, Any]], list[float]]:
    """Return a function mapping Lasso parameters to the validation MSE of each `(train, validation)` split."""

    @cache
    def compute_losses(lasso: Lasso) -> list[float]:
        losses, weights = [], None
        for train_moments, validation_moments in splits:
            weights, intercept = lasso.solve(train_moments, start=weights)
            losses.append(validation_moments.mse(weights, intercept))
        return losses

    def score(params: Mapping[str, Any]) -> list[float]:
        lasso = Lasso(**params)
        return compute_losses(
            replace(lasso, normalize=lasso.normalize and lasso.fit_intercept)
        )

    return score


def make_lasso_validator(df: DataFrame) -> Callable[[Mapping[str, Any]], list[float]]:
    """Return a function mapping Lasso parameters to their validation MSEs over the `fold` column.

    If all features fit in the dense solver, one pass covers every candidate. Otherwise features are screened,
    which solves the same problem with a few passes per candidate.
    """
    if get_vector_size(df) <= MAX_DENSE_FEATURES:
        return make_lasso_scorer(
            leave_one_fold_out(compute_moments_by_group(df, "fold"))
        )
    folds = ScreenedFolds(checkpoint(df.select("features", "label", "fold")))
    return lambda params: folds.fit(Lasso(**params)).losses


def solve_active_set(
    gram: np.ndarray,
    xty: np.ndarray,
    penalties: np.ndarray,
    positive: bool = False,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise `w.gram.w / 2 - xty.w + penalties.|w|` using the Lawson-Hanson active set method.

    With their signs fixed, the nonzero weights solve a linear system. Weights that would change
    sign leave the active set, and the zero weights whose gradient most exceeds their penalty enter it.
    """
    scale = np.sqrt(np.diag(gram))
    is_usable = scale > 0
    scale = np.where(is_usable, scale, 1.0)
    gram = gram / np.outer(scale, scale)
    xty = xty / scale
    penalties = penalties / scale
    weights = np.zeros(len(xty)) if start is None else start * scale * is_usable
    signs = np.sign(weights)
    tolerance = _EPSILON * np.abs(xty).max(initial=0.0)
    is_sign_constrained = (penalties > 0) | positive
    for _ in range(100 * (len(xty) + 1)):
        active = np.flatnonzero(signs)
        neg_gradient = (
            xty[active] - gram[active] @ weights - penalties[active] * signs[active]
        )
        # A small ridge term keeps the system nonsingular when indicator features sum to a constant.
        direction = np.linalg.solve(
            gram[np.ix_(active, active)] + 1e-12 * np.eye(len(active)), neg_gradient
        )
        sign_flips = np.flatnonzero(
            is_sign_constrained[active]
            & ((weights[active] + direction) * signs[active] < 0)
        )
        if len(sign_flips):
            step_sizes = -weights[active[sign_flips]] / direction[sign_flips]
            weights[active] += step_sizes.min() * direction
            leaving = active[sign_flips[step_sizes <= step_sizes.min()]]
            weights[leaving] = signs[leaving] = 0.0
            continue
        weights[active] += direction
        neg_gradient = xty - gram @ weights
        violations = (neg_gradient if positive else np.abs(neg_gradient)) - penalties
        entering = np.flatnonzero(is_usable & (signs == 0) & (violations > tolerance))
        if not len(entering):
            return weights / scale
        entering = entering[
            np.argsort(-violations[entering], kind="stable")[: 8 + len(active) // 8]
        ]
        signs[entering] = np.sign(neg_gradient[entering])
    raise ArithmeticError("the penalised fit did not converge")
