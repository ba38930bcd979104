"""High-dimensional Lasso fitting with strong-rule screening (Tibshirani et al., 2012).

Nearly all weights of a high-dimensional Lasso are zero, and a zero weight only needs a KKT check. The
problem is therefore solved exactly on a small block of features (the working set), from their
`Moments`. One aggregation then computes the loss gradient for every feature. If no gradient outside
the block exceeds the penalty, the fit is optimal for the whole matrix; otherwise the strong rule
selects the next block.

Only the block is collected to the driver. The gradients, one row per feature, stay in Spark.
"""

from __future__ import annotations

from typing import TYPE_CHECKING, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.numeric import collection_literal
from reelcast.learning.moments import MAX_DENSE_FEATURES, compute_moments
from reelcast.operators.vectors import dot, explode_vector, slice_features

if TYPE_CHECKING:
    from reelcast.learning.linear import Lasso

# Maximum number of features added to the block per round, raised to the active set size if that is larger.
JOINING_AT_ONCE = 512
# Rounding tolerance for a gradient exceeding the penalty, as a fraction of the label's standard deviation.
KKT_TOLERANCE = 1e-9
MAX_SCREENING_ROUNDS = 200


class SparseModel(NamedTuple):
    """A linear model stored as its nonzero `weights` and their ascending `positions` in the feature vector."""

    positions: np.ndarray
    weights: np.ndarray
    intercept: float

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column."""
        return self.explain(df).drop("used")

    def explain(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column and a `used` vector of the features with nonzero weights."""
        return slice_features(df, self.positions, "used").withColumn(
            "prediction", dot("used", self.weights, self.intercept)
        )


class ScreenedFit(NamedTuple):
    """A fitted model with its convergence diagnostics.

    `residual` is the amount by which the largest gradient of an inactive feature exceeds the penalty,
    and `block_sizes` lists the number of features in each solve.
    """

    model: SparseModel
    residual: float
    block_sizes: list[int]


def fit_screened(
    lasso: Lasso, data: DataFrame, start: SparseModel | None = None
) -> ScreenedFit:
    """Fit a Lasso on materialized data, which is scanned twice per block.

    Passing the model for a similar penalty as `start` warm-starts the fit and saves rounds. Any number
    of features is supported, but at most `MAX_DENSE_FEATURES` can have a nonzero weight.
    """
    n_rows, label_mean, label_stddev = data.agg(
        F.count("*"), F.avg("label"), F.stddev_pop("label")
    ).first()
    if not n_rows:
        raise ValueError("there are no labelled rows to fit on")
    model = start or SparseModel(
        np.zeros(0, int), np.zeros(0), label_mean if lasso.fit_intercept else 0.0
    )
    tolerance = KKT_TOLERANCE * (label_stddev or abs(label_mean))
    block = np.zeros(0, int)
    block_sizes = []
    for _ in range(MAX_SCREENING_ROUNDS):
        max_candidates = min(
            max(JOINING_AT_ONCE, len(model.positions)),
            max(MAX_DENSE_FEATURES - len(model.positions), 1),
        )
        positions, gradients = _top_inactive_gradients(
            lasso, model, data, n_rows, max_candidates
        )
        current_alpha = max(gradients.max(initial=0.0), lasso.alpha)
        is_solved = start is None or bool(block_sizes)
        if (
            is_solved
            and np.isin(positions[gradients > lasso.alpha + tolerance], block).all()
        ):
            return ScreenedFit(model, float(current_alpha - lasso.alpha), block_sizes)
        # Strong rule: a gradient rarely grows by more than the drop in penalty from `current_alpha` to alpha.
        block = np.union1d(
            model.positions, positions[gradients >= 2 * lasso.alpha - current_alpha]
        )
        model = _solve_block(lasso, data, block, model) if len(block) else model
        block_sizes.append(len(block))
    raise ArithmeticError(
        f"the Lasso is not optimal after {MAX_SCREENING_ROUNDS} screenings"
    )


def _solve_block(
    lasso: Lasso, data: DataFrame, block: np.ndarray, previous_model: SparseModel
) -> SparseModel:
    start = np.zeros(len(block))
    start[np.searchsorted(block, previous_model.positions)] = previous_model.weights
    moments = compute_moments(
        slice_features(data, block, "block").select(
            F.col("block").alias("features"), "label"
        )
    )
    weights, intercept = lasso.solve(moments, start)
    return SparseModel(block[weights != 0], weights[weights != 0], intercept)


def _top_inactive_gradients(
    lasso: Lasso, model: SparseModel, data: DataFrame, n_rows: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and gradients, in units of alpha, of the top `count` inactive features by gradient.

    Features that are identical in every row, such as people who appear only in the same film, are
    deduplicated. Only the first is returned, or none if one of them is already active.
    """
    residuals_df = model.transform(data).select(
        "features",
        F.expr("label - prediction as error"),
        F.monotonically_increasing_id().alias("row"),
    )
    gradient = feature_entry_alpha(lasso, F.col("error"), F.col("value"), n_rows)
    by_feature = (
        explode_vector(residuals_df, "error", "row")
        .where("value != 0")
        .groupBy("position")
    )
    gradients_df = by_feature.agg(
        gradient.alias("pull"), F.bit_xor(F.xxhash64("row", "value")).alias("twins")
    )
    is_active = F.array_contains(
        collection_literal(model.positions.tolist(), "array<int>"), F.col("position")
    )
    deduplicated_df = gradients_df.groupBy("twins").agg(
        F.min("position").alias("position"),
        F.max("pull").alias("pull"),
        F.bool_or(is_active).alias("has_weight"),
    )
    candidates_df = (
        deduplicated_df.where("not has_weight and pull is not null")
        .orderBy(F.desc("pull"), "position")
        .limit(count)
    )
    top_gradients = candidates_df.select("position", "pull").toArrow()
    return top_gradients["position"].to_numpy(), top_gradients["pull"].to_numpy()


def feature_entry_alpha(
    lasso: Lasso, error: Column, value: Column, n_rows: int
) -> Column:
    """Aggregate a feature's nonzero values among `n_rows` rows into the `alpha` below which it becomes active."""
    gradient = F.sum(error * value) / n_rows
    return F.try_divide(
        gradient if lasso.positive else F.abs(gradient),
        _penalty_factor(lasso, value, n_rows),
    )


def _penalty_factor(lasso: Lasso, value: Column, n_rows: int) -> Column:
    """Aggregate a feature's nonzero values into its penalty multiplier."""
    if not (lasso.normalize and lasso.fit_intercept):
        return F.lit(1.0)
    count, mean = F.count(value), F.avg(value)
    return F.sqrt(count * (F.var_pop(value) + mean * mean * (1 - count / n_rows)))
