"""Reproducible holdout splits and cross-validation folds of the training films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.jobs import job
from reelcast.operators import splits
from reelcast.plans.films import filter_labelled, with_label
from reelcast.runtime import SEED
from reelcast.sources.tables import read_table

REVENUE_STRATA = 10


def with_shuffled_folds(films: DataFrame, k: int, scale: str = "ln1p") -> DataFrame:
    """Add `label` and assign a random `fold` to each labelled film."""
    fold = splits.shuffled_folds(filter_labelled(films, scale), k)
    return with_label(films, scale).withColumn(
        "fold", F.when(F.isnotnull("label"), fold)
    )


def with_stratified_folds(films: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Add `stratum` (the revenue decile) and a random `fold`, balanced within each stratum."""
    stratified = films.withColumn(
        "stratum", splits.quantile_strata(films, "revenue", REVENUE_STRATA)
    )
    return stratified.withColumn(
        "fold", splits.stratified_folds(stratified, "stratum", k, seed)
    )


@job
def holdout_split(
    spark: SparkSession, data_dir: str, *, share: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Hold out a random fraction of the training films for validation (30 percent by default)."""
    films = read_table(spark, data_dir, "films_train")
    return films.select("id", splits.holdout(films, share, seed).alias("held_out"))


@job
def contiguous_folds(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Split the training films, in id order, into `k` folds of equal size."""
    films = read_table(spark, data_dir, "films_train")
    return films.select("id", splits.contiguous_folds(films, k).alias("fold"))


@job
def shuffled_folds(
    spark: SparkSession, data_dir: str, *, k: int = 5, seed: int = SEED
) -> DataFrame:
    """Split the training films into `k` random folds of equal size, shared by all base models."""
    films = read_table(spark, data_dir, "films_train")
    return films.select("id", splits.shuffled_folds(films, k, seed).alias("fold"))


@job
def stratified_folds(
    spark: SparkSession, data_dir: str, *, k: int = 25, seed: int = SEED
) -> DataFrame:
    """Split the films with non-null revenue into `k` random folds, stratified by revenue decile."""
    films = read_table(spark, data_dir, "films_train").dropna(subset=["revenue"])
    return with_stratified_folds(films, k, seed).select("id", "stratum", "fold")
