"""Regularised logistic regression and recursive feature elimination on MLlib, for binary (0/1) labels."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.numeric import collection_literal
from reelcast.learning.optimality import INTERCEPT, optimality_residual
from reelcast.learning.sparse_rows import SparseRows
from reelcast.learning.validation import map_fits
from reelcast.operators.ranking import roc_auc
from reelcast.operators.vectors import (
    dot,
    dot_by_model,
    stored_entries,
    get_vector_size,
)
from reelcast.runtime import cached, ship_package_to_workers, create_local_dataframe

# 1 to 300 features, and 100 log-spaced inverse regularisation strengths from 1e-3 to 1e5.
ELIMINATION_SEARCH_SPACE = {
    "n_features": list(range(1, 301)),
    "penalty": ["l1", "l2"],
    "c": [10 ** (-3 + 8 * step / 99) for step in range(100)],
    "fit_intercept": [False, True],
    "balanced": [False, True],
}

WEIGHT_TOLERANCE = 1e-6
MIN_TOLERANCE = 1e-12
# Scheduling overhead dominates a pass over sparse rows, so low fit concurrency would leave cores idle.
TASKS_PER_CORE = 8

log = logging.getLogger("reelcast")


@dataclass(frozen=True)
class Logistic:
    """Minimises `c` times the total log loss plus the weights' L1 norm ('l1') or half their squared L2 norm ('l2').

    MLlib stops when the relative decrease in the objective is below `tolerance`, which is a weak
    convergence test. `max_residual` is a direct one: see `LogisticFitter.residuals`. If it is set, each
    fit is checked, and any that exceeds it is retried with a tenth of the tolerance, down to `MIN_TOLERANCE`.
    """

    penalty: str = "l2"
    c: float = 1.0
    fit_intercept: bool = True
    balanced: bool = False  # Weight rows so that both classes contribute equally.
    features: tuple[int, ...] | None = None  # Train on these feature indices only.
    left_out: int | None = None  # Fold to exclude from training.
    tolerance: float = MIN_TOLERANCE
    max_residual: float | None = None
    max_passes: int = 1000

    def __post_init__(self):
        if self.penalty not in ("l1", "l2"):
            raise ValueError(f"unknown penalty {self.penalty!r}")

    def fit(self, df: DataFrame) -> LogisticModel:
        """Fit a single model; use a `LogisticFitter` to fit several on the same DataFrame."""
        return LogisticFitter(df).fit([self])[0]


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic model with weights for the full feature vector; unused features have weight 0.

    `converged` is False, and a warning is logged, if the fit reached `max_passes` or its `residual`
    stayed above `max_residual`. The residual is only computed when the estimator sets `max_residual`.
    """

    weights: np.ndarray
    intercept: float
    passes: int
    converged: bool
    residual: float | None = None

    def probability(self) -> Column:
        """Return the predicted probability of class 1."""
        return _sigmoid(dot("features", self.weights, self.intercept))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the probability of class 1 as `prediction`."""
        return df.withColumn("prediction", self.probability())


def summarise_convergence(models: Sequence[LogisticModel]) -> dict:
    """Return the number of fits, whether all converged, and the maximum iteration count and residual."""
    return {
        "n_fits": len(models),
        "converged": all(model.converged for model in models),
        "most_passes": max((model.passes for model in models), default=0),
        "largest_residual": max(
            (model.residual for model in models if model.residual is not None),
            default=None,
        ),
    }


def least_important_features(
    model: LogisticModel,
    candidates: Sequence[int],
    feature_names: Sequence[str],
    count: int,
) -> list[int]:
    """Return the `count` indices with the smallest absolute weights, smallest first. Break near ties by descending name."""
    remaining = list(candidates)
    magnitudes = np.abs(model.weights)
    ranked = []
    for _ in range(count):
        smallest = magnitudes[remaining].min()
        ranked.append(
            max(
                (i for i in remaining if magnitudes[i] <= smallest + WEIGHT_TOLERANCE),
                key=feature_names.__getitem__,
            )
        )
        remaining.remove(ranked[-1])
    return ranked


class LogisticFitter:
    """Fits multiple models on one DataFrame, which the caller should have prepared for repeated scans."""

    def __init__(self, df: DataFrame):
        self.data = df if "fold" in df.columns else df.withColumn("fold", F.lit(0))
        self.width = get_vector_size(df)
        self._class_counts = self.data.groupBy("fold", "label").count().collect()

    def class_sizes(self, excluded_fold: int | None = None) -> np.ndarray:
        """Return the row counts of class 0 and class 1, optionally excluding one fold."""
        counts = np.zeros(2)
        for fold, label, count in self._class_counts:
            counts[int(label)] += count * (fold != excluded_fold)
        return counts

    def fit(self, estimators: Sequence[Logistic]) -> list[LogisticModel]:
        """Fit the estimators concurrently."""
        models = self._fit_within_residuals(estimators)
        for estimator, model in zip(estimators, models, strict=True):
            if not model.converged:
                log.warning(
                    "%s has not converged after %d passes",
                    replace(estimator, features=None),
                    model.passes,
                )
        return models

    def residuals(
        self, estimators: Sequence[Logistic], models: Sequence[LogisticModel]
    ) -> list[float]:
        """Compute the optimality residual of every model in a single aggregation over the rows.

        The residual is the largest rate at which changing one weight, or the intercept, would still
        decrease the per-row objective. It is 0 exactly at the optimum. For a binary feature it is the error
        in the predicted number of positives among rows with that feature, as a fraction of all rows.
        """
        gradients_df = self._slopes(estimators, models)
        terms_df = self._terms(estimators, models).join(
            gradients_df, ["fit", "position"], "left"
        )
        residual = optimality_residual(
            F.zeroifnull("slope"), terms_df.weight, terms_df.l1, terms_df.l2
        )
        residual_by_model = dict(terms_df.groupBy("fit").agg(F.max(residual)).collect())
        return [residual_by_model[model_idx] for model_idx in range(len(models))]

    def eliminate(
        self,
        estimator: Logistic,
        feature_names: Sequence[str],
        n_to_keep: int,
        step: int = 1,
    ) -> tuple[dict[str, int], list[LogisticModel]]:
        """Refit and drop the `step` features with the smallest absolute weights until `n_to_keep` remain.

        In a near tie, the name that sorts last is dropped. Returns a mapping from each dropped
        feature to its 1-based elimination round, and the model fitted in each round.
        """
        remaining = list(range(len(feature_names)))
        elimination_rounds = {}
        models = []
        while len(remaining) > n_to_keep:
            models += self.fit([replace(estimator, features=tuple(remaining))])
            for feature_idx in least_important_features(
                models[-1],
                remaining,
                feature_names,
                min(step, len(remaining) - n_to_keep),
            ):
                remaining.remove(feature_idx)
                elimination_rounds[feature_names[feature_idx]] = len(models)
        return elimination_rounds, models

    def held_out_auc(
        self, estimator: Logistic
    ) -> tuple[list[float], list[LogisticModel]]:
        """Cross-validate over the `usable_folds` and return the per-fold AUCs and models."""
        folds = self.usable_folds()
        if not folds:
            return [], []
        models = self.fit([replace(estimator, left_out=fold) for fold in folds])
        return self.areas(folds, models), models

    def usable_folds(self) -> list[int]:
        """Return the `fold` values whose training and validation sets each contain both classes."""
        folds = sorted({row.fold for row in self._class_counts})
        return [
            f
            for f in folds
            if self.class_sizes(f).all()
            and (self.class_sizes() - self.class_sizes(f)).all()
        ]

    def areas(
        self, folds: Sequence[int], models: Sequence[LogisticModel]
    ) -> list[float]:
        """Compute each model's ROC AUC on its validation fold, scoring all models in a single pass."""
        model_folds = F.posexplode(collection_literal(list(folds), "array<int>")).alias(
            "fit", "tested_on"
        )
        validation_df = self.data.select(
            "features", "label", "fold", model_folds
        ).where("fold = tested_on")
        margin = dot_by_model(
            "features", "fit", [(model.weights, model.intercept) for model in models]
        )
        auc_rows = roc_auc(
            validation_df.withColumn("score", margin),
            "fit",
            F.col("label") == 1,
            "score",
        ).collect()
        return [row.auc for row in sorted(auc_rows)]

    def _fit_within_residuals(
        self, estimators: Sequence[Logistic]
    ) -> list[LogisticModel]:
        models, retries = self._fit_each(estimators), {}
        if indices_to_check := [
            i
            for i, estimator in enumerate(estimators)
            if estimator.max_residual is not None
        ]:
            residuals = self.residuals(
                [estimators[i] for i in indices_to_check],
                [models[i] for i in indices_to_check],
            )
            for i, residual in zip(indices_to_check, residuals, strict=True):
                estimator, is_within_limit = (
                    estimators[i],
                    residual <= estimators[i].max_residual,
                )
                if (
                    not is_within_limit
                    and models[i].converged
                    and estimator.tolerance > MIN_TOLERANCE
                ):
                    retries[i] = replace(
                        estimator,
                        tolerance=max(estimator.tolerance / 10, MIN_TOLERANCE),
                    )
                models[i] = replace(
                    models[i],
                    residual=residual,
                    converged=models[i].converged and is_within_limit,
                )
        refitted = (
            dict(zip(retries, self._fit_within_residuals(list(retries.values()))))
            if retries
            else {}
        )
        return [refitted.get(i, model) for i, model in enumerate(models)]

    def _fit_each(self, estimators: Sequence[Logistic]) -> list[LogisticModel]:
        if len(estimators) < 2 or any(
            estimator.features != estimators[0].features for estimator in estimators
        ):
            return map_fits(
                self.data,
                lambda est: self._fit(self._chosen(est), est),
                estimators,
                TASKS_PER_CORE,
            )
        # MLlib scans its input twice, so fits on the same features (e.g. across folds) share one cached projection.
        with cached(self._chosen(estimators[0])) as sliced_df:
            return map_fits(
                self.data, partial(self._fit, sliced_df), estimators, TASKS_PER_CORE
            )

    def _chosen(self, estimator: Logistic) -> DataFrame:
        slicer = VectorSlicer(
            inputCol="features", outputCol="chosen", indices=self._positions(estimator)
        )
        return slicer.transform(self.data).select("chosen", "label", "fold")

    def _fit(self, sliced_df: DataFrame, estimator: Logistic) -> LogisticModel:
        sample_weight = F.get(
            F.lit(self._class_weights(estimator).tolist()), _class_label()
        )
        train_df = sliced_df.where(
            ~F.col("fold").eqNullSafe(estimator.left_out)
        ).withColumn("weight", sample_weight)
        mllib_model = LogisticRegression(
            featuresCol="chosen",
            weightCol="weight",
            regParam=self._strength(estimator),
            elasticNetParam=float(estimator.penalty == "l1"),
            fitIntercept=estimator.fit_intercept,
            standardization=False,
            tol=estimator.tolerance,
            maxIter=estimator.max_passes,
        ).fit(train_df)
        weights = np.zeros(self.width)
        n_iterations = mllib_model.summary.totalIterations
        weights[self._positions(estimator)] = mllib_model.coefficients.toArray()
        return LogisticModel(
            weights,
            mllib_model.intercept,
            n_iterations,
            converged=n_iterations < estimator.max_passes,
        )

    def _slopes(
        self, estimators: Sequence[Logistic], models: Sequence[LogisticModel]
    ) -> DataFrame:
        """Compute the mean loss gradient (`slope`) by `fit` and `position`, scanning each partition once for all models."""
        n_features = self.width
        coefficients = [(model.weights, model.intercept) for model in models]
        loss_weights = [
            self._class_weights(est) / self.class_sizes(est.left_out).sum()
            for est in estimators
        ]
        is_train_cols = [
            ~F.col("fold").eqNullSafe(estimator.left_out) for estimator in estimators
        ]

        def sum_gradients(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gradients = np.zeros((len(coefficients), n_features + 1))
            for batch in batches:
                rows = SparseRows.of(batch["positions"], batch["values"])
                labels = batch["class"].to_numpy()
                train_mask = (
                    batch["is_fitted"]
                    .flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(-1, len(coefficients))
                )
                for model_idx, (weights, intercept) in enumerate(coefficients):
                    probabilities = np.exp(
                        -np.logaddexp(0, -rows.times(weights) - intercept)
                    )
                    errors = (
                        loss_weights[model_idx][labels]
                        * (probabilities - labels)
                        * train_mask[:, model_idx]
                    )
                    rows.add_to(gradients[model_idx], errors)
                    gradients[model_idx, n_features] += errors.sum()
            model_indices, coef_indices = np.nonzero(gradients)
            positions = np.where(coef_indices == n_features, INTERCEPT, coef_indices)
            yield pa.record_batch(
                {
                    "fit": model_indices,
                    "position": positions,
                    "slope": gradients[model_indices, coef_indices],
                }
            )

        ship_package_to_workers(self.data.sparkSession)
        projected_df = self.data.select(
            *stored_entries("features"), _class_label(), F.array(*is_train_cols)
        )
        input_df = projected_df.toDF("positions", "values", "class", "is_fitted")
        partial_sums_df = input_df.mapInArrow(
            sum_gradients, "fit bigint, position bigint, slope double"
        )
        return partial_sums_df.groupBy("fit", "position").agg(
            F.sum("slope").alias("slope")
        )

    def _terms(
        self, estimators: Sequence[Logistic], models: Sequence[LogisticModel]
    ) -> DataFrame:
        """Return one row per trainable coefficient of each model, with its L1 and L2 regularisation strengths."""
        rows = []
        for model_idx, (estimator, model) in enumerate(
            zip(estimators, models, strict=True)
        ):
            reg_param = self._strength(estimator)
            penalties = (
                (reg_param, 0.0) if estimator.penalty == "l1" else (0.0, reg_param)
            )
            rows += [
                (model_idx, i, model.weights[i], *penalties)
                for i in self._positions(estimator)
            ]
            rows += [
                (model_idx, INTERCEPT, model.intercept, 0.0, 0.0)
            ] * estimator.fit_intercept
        return create_local_dataframe(
            self.data.sparkSession,
            rows,
            "fit int, position int, weight double, l1 double, l2 double",
        )

    def _positions(self, estimator: Logistic) -> list[int]:
        return list(
            range(self.width) if estimator.features is None else estimator.features
        )

    def _strength(self, estimator: Logistic) -> float:
        return 1 / (estimator.c * self.class_sizes(estimator.left_out).sum())

    def _class_weights(self, estimator: Logistic) -> np.ndarray:
        counts = self.class_sizes(estimator.left_out)
        if not counts.all():
            raise ValueError("logistic regression needs rows of both classes")
        return counts.sum() / (2 * counts) if estimator.balanced else np.ones(2)


def _class_label() -> Column:
    return F.col("label").cast("int")


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
