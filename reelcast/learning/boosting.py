"""MLlib gradient-boosted trees with squared-error loss, using the search spaces' hyperparameter names."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.numeric import seeded_hash
from reelcast.learning import binned_trees, blocks
from reelcast.learning.validation import split_fold, reserve_light_fit, map_fits
from reelcast.runtime import SEED, get_shared_folder

# Full hyperparameter search spaces: leaf-limited trees, deep subsampled trees, and large unsampled ensembles.
FULL_SEARCH_SPACES = {
    "boost_a": {
        "learning_rate": [step / 100 for step in range(1, 41)],
        "n_trees": list(range(60, 201, 20)),
        "max_depth": [3, 4, 5, 6, 8],
        "subsample": [0.8, 0.9, 1.0],
        "colsample": [0.8, 0.9, 1.0],
        "min_leaf_rows": [16, 18, 20, 22, 24],
    },
    "boost_b": {
        "learning_rate": [step / 100 for step in range(1, 31)],
        "n_trees": list(range(50, 301, 10)),
        "max_depth": [3, 5, 7, 9, 12, 15, 17, 25],
        "subsample": [0.6, 0.7, 0.8, 0.9, 1.0],
        "colsample": [0.6, 0.7, 0.8, 0.9, 1.0],
        "min_leaf_rows": [1, 3, 5, 7, 9],
        # MLlib measures split gain as variance reduction per row, so useful values are small.
        "min_gain": [0.0, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1],
    },
    "boost_c": {
        "learning_rate": [step / 100 for step in range(1, 31)],
        "n_trees": [800, 1000, 1200],
        "max_depth": [3, 4, 6, 9, 11],
    },
}

# Maps parameter names from single-node boosting libraries to `Booster` fields.
PARAM_ALIASES = {
    "n_estimators": "n_trees",
    "iterations": "n_trees",
    "depth": "max_depth",
    "colsample_bytree": "colsample",
    "min_child_samples": "min_leaf_rows",
    "min_child_weight": "min_leaf_rows",
    "gamma": "min_gain",
    "random_state": "seed",
}

EARLY_STOPPING_MODULUS = 5


@dataclass(frozen=True)
class Booster:
    """Gradient-boosted regression trees. The defaults are the untuned baseline."""

    learning_rate: float = 0.3
    n_trees: int = 10
    max_depth: int = 3
    subsample: float = 1.0  # Fraction of rows sampled per tree.
    colsample: float = 1.0  # Fraction of features sampled per split.
    min_leaf_rows: int = 5
    min_gain: float = 0.0
    seed: int = SEED
    stop_early: bool = (
        False  # Hold out a random 20% of the rows and stop when validation loss stops improving.
    )

    @classmethod
    def from_settings(cls, params: Mapping[str, Any]) -> Booster:
        """Build a booster from parameters keyed by field name or `PARAM_ALIASES`; None means the default.

        If a parameter is given more than once, the largest value is used. An unlimited (negative) depth
        is replaced by the depth needed for `num_leaves`. Leaf regularisation is unsupported and raises ValueError.
        """
        resolved: dict[str, Any] = {}
        for key, value in params.items():
            name = PARAM_ALIASES.get(key, key)
            if value is not None:
                resolved[name] = max(value, resolved.get(name, value))
        num_leaves = resolved.pop("num_leaves", 31)
        if resolved.get("max_depth", 0) < 0:
            resolved["max_depth"] = math.ceil(math.log2(num_leaves))
        if unknown := resolved.keys() - {field.name for field in fields(cls)}:
            raise ValueError(
                f"boosted trees have no setting {', '.join(sorted(unknown))}"
            )
        return cls(**resolved)

    def fit(self, df: DataFrame) -> GBTRegressionModel:
        """Fit on `df`. Early stopping requires an `id` column. Large tables use `binned_trees` where supported."""
        # With a checkpoint directory set, MLlib truncates the residuals' lineage every ten trees.
        get_shared_folder(df.sparkSession)
        estimator = GBTRegressor(
            # MLlib fits each tree to twice the residual.
            stepSize=self.learning_rate / 2,
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(self.colsample) if self.colsample < 1 else "all",
            minInstancesPerNode=self.min_leaf_rows,
            minInfoGain=self.min_gain,
            seed=self.seed,
        )
        if self.stop_early:
            df = df.withColumn("set_aside", set_aside(self.seed))
            estimator.setParams(validationIndicatorCol="set_aside", validationTol=0.001)
        elif (
            n_rows := df.count()
        ) >= blocks.MIN_ROWS and binned_trees.supports_binned_fit(estimator, df):
            with reserve_light_fit(df, blocks.max_task_count(n_rows)):
                return binned_trees.fit_binned(estimator, df, n_rows)
        return estimator.fit(df)


# A fast baseline and untuned defaults for the three booster variants.
PRESETS = {
    "baseline": Booster(),
    "boost_a": Booster(learning_rate=0.1, n_trees=100, max_depth=5, min_leaf_rows=20),
    "boost_b": Booster(learning_rate=0.1, n_trees=100, max_depth=3, min_leaf_rows=1),
    "boost_c": Booster(learning_rate=0.03, n_trees=1000, max_depth=6, min_leaf_rows=1),
}


def set_aside(seed: int) -> Column:
    """Return a boolean column marking the validation rows used for early stopping."""
    return (
        F.pmod(seeded_hash("id", "stopping", seed), F.lit(EARLY_STOPPING_MODULUS)) == 0
    )


def get_used_features(model: GBTRegressionModel) -> list[int]:
    """Return the indices of the features used in at least one split."""
    return model.featureImportances.toArray().nonzero()[0].tolist()


def compute_staged_mse(model: GBTRegressionModel, df: DataFrame) -> list[float]:
    """Return the MSE on `df` after each boosting iteration, so smaller ensembles need no separate fit."""
    return list(model.evaluateEachIteration(df, "squared"))


def cross_validate_stages(
    booster: Booster, df: DataFrame, k: int, tree_counts: Sequence[int]
) -> list[list[float]]:
    """Return the `cross_validate` result for each tree count (at most `booster.n_trees`), fitting once per fold."""

    def evaluate_fold(fold: int) -> list[float]:
        train_df, validation_df = split_fold(df, fold)
        return (
            []
            if validation_df.isEmpty()
            else compute_staged_mse(booster.fit(train_df), validation_df)
        )

    fold_errors = [errors for errors in map_fits(df, evaluate_fold, range(k)) if errors]
    return [[errors[n_trees - 1] for errors in fold_errors] for n_trees in tree_counts]
