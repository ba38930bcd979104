"""Cross-validation for any learner, using a zero-based `fold` column."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.metrics import mse
from reelcast.runtime import checkpoint, map_concurrently

MIN_ROWS_PER_TASK = 8_000
MAX_ROWS_PER_TASK = 250_000
MAX_CONCURRENT_FITS = 16
LIGHT_TASKS_PER_CORE = 3


class FittedModel(Protocol):
    """A fitted model, such as any of MLlib's regression models."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column computed from `features`."""


class Learner(Protocol):
    """An object with a `fit` method, such as any of MLlib's regression estimators."""

    def fit(self, data: DataFrame) -> FittedModel:
        """Fit a model that predicts `label` from `features`."""


def prepare_training_data(data: DataFrame) -> DataFrame:
    """Check that the labelled data is non-empty, then repartition and checkpoint it for repeated passes."""
    n_rows = data.count()
    if not n_rows:
        raise ValueError("there are no labelled rows to fit on")
    return repartition_for_training(data, n_rows)


def repartition_for_training(data: DataFrame, n_rows: int) -> DataFrame:
    """Checkpoint the data in partitions large enough to amortize task overhead and small enough to fit in memory.

    Partition count and size both grow with the square root of the row count, up to the maximum size.
    The layout therefore depends only on the ids, and a seeded learner produces the same model on any
    cluster, however the input was stored. The checkpoint truncates the feature lineage for every fit.
    """
    n_partitions = max(
        1,
        math.ceil(math.sqrt(n_rows / MIN_ROWS_PER_TASK)),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )
    return checkpoint(data.repartition(n_partitions, "id").sortWithinPartitions("id"))


class _FitLimiter:
    """A weighted semaphore from which each thread holds a share of cluster capacity while fitting."""

    def __init__(self):
        self._shares: dict[int, float] = {}
        self._changed = threading.Condition()

    @contextmanager
    def holding(self, share: float) -> Iterator[None]:
        previous_share = self._switch_to(share)
        try:
            yield
        finally:
            self._switch_to(previous_share)

    def _switch_to(self, share: float) -> float:
        with self._changed:
            previous_share = self._shares.pop(threading.get_ident(), 0.0)
            self._changed.notify_all()
            if share:
                self._changed.wait_for(
                    lambda: sum(self._shares.values()) + share <= 1 + 1e-9
                )
                self._shares[threading.get_ident()] = share
        return previous_share


_FIT_LIMITER = _FitLimiter()


def map_fits(
    data: DataFrame, fit: Callable, items: Iterable, tasks_per_core: int = 2
) -> list:
    """Run one fit on `data` per item, with enough concurrency to keep the cores busy.

    Every MLlib fit caches its own copy of the rows, so fits run sequentially when the table alone
    saturates the cluster. The concurrency limit is shared by all calls, including nested ones.
    Learners whose passes are dominated by Spark overhead need a higher `tasks_per_core`.
    """
    spark = data.sparkSession
    capacity = (
        tasks_per_core
        * spark.sparkContext.defaultParallelism
        // max(1, data.rdd.getNumPartitions())
    )
    concurrency = min(max(capacity, 1), MAX_CONCURRENT_FITS)
    failures = []

    def run_throttled_fit(item):
        with _FIT_LIMITER.holding(1 / concurrency):
            if failures:
                raise failures[0]
            try:
                return fit(item)
            except BaseException as exc:
                failures.append(exc)
                raise

    # Release the caller's share while it waits, so that nested fits can use it.
    with _FIT_LIMITER.holding(0.0):
        return map_concurrently(spark, run_throttled_fit, items, MAX_CONCURRENT_FITS)


def reserve_light_fit(data: DataFrame, n_tasks: int) -> AbstractContextManager[None]:
    """Reserve just enough capacity for a fit that caches little and runs `n_tasks` per pass, so that others can start."""
    share = n_tasks / (
        LIGHT_TASKS_PER_CORE * data.sparkSession.sparkContext.defaultParallelism
    )
    return _FIT_LIMITER.holding(min(max(share, 1 / MAX_CONCURRENT_FITS), 1 / 2))


def with_predictions(df: DataFrame, models: Mapping[str, FittedModel]) -> DataFrame:
    """Add one named prediction column per model. This is a projection with no join or shuffle."""
    for name, model in models.items():
        df = model.transform(df).withColumnRenamed("prediction", name)
    return df


def mean_squared_error(model: FittedModel, data: DataFrame) -> float | None:
    """Return the model's MSE on `data`, or None if `data` is empty."""
    return model.transform(data).agg(mse("label", "prediction")).first()[0]


def split_fold(data: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for `fold`."""
    return data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)


def fit_folds(learner: Learner, data: DataFrame, k: int) -> list[FittedModel]:
    """Fit one model per fold, each trained on the other folds."""
    return map_fits(data, lambda fold: learner.fit(split_fold(data, fold)[0]), range(k))


def cross_validate(learner: Learner, data: DataFrame, k: int) -> list[float]:
    """Return the validation MSE of each non-empty fold, in fold order."""

    def evaluate_fold(fold: int) -> float | None:
        train_df, validation_df = split_fold(data, fold)
        return mean_squared_error(learner.fit(train_df), validation_df)

    return [
        loss for loss in map_fits(data, evaluate_fold, range(k)) if loss is not None
    ]
