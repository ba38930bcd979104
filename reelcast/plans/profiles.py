"""Distribution profiles of numeric columns and revenue, for choosing transforms and features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from reelcast.functions.numeric import finite
from reelcast.functions.text import char_count
from reelcast.jobs import job
from reelcast.operators import profiling
from reelcast.operators.distributions import estimate_densities, compute_histograms
from reelcast.operators.lists import melt_lists, explode_items
from reelcast.operators.table import melt, append_null_row
from reelcast.plans.films import (
    KEYS,
    LISTS,
    MEASURES,
    TEXT_COLUMNS,
    filter_labelled,
    read_films,
)
from reelcast.runtime import ensure_parallelism
from reelcast.sources.tables import read_table

QUARTILES_AND_DECILES = (10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90)


@job
def skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of numeric measures, text lengths and revenue, raw and under four log transforms."""
    numeric_cols = _measures_and_lengths() | {"revenue": finite("revenue")}
    numeric_df = append_null_row(
        read_films(spark, data_dir).withColumns(numeric_cols).select(*numeric_cols)
    )
    return profiling.skew_profile(numeric_df.unpivot([], None, "column_name", "value"))


@job
def least_skew_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the transform that minimizes skewness to each numeric measure and text length."""
    long_df = melt(read_films(spark, data_dir), _measures_and_lengths(), KEYS)
    return profiling.reduce_skew(long_df).select(
        *KEYS, "column_name", "transform", "value"
    )


@job
def mean_revenue_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean revenue for each distinct budget and each distinct runtime."""
    films = read_table(spark, data_dir, "films_train").dropna(subset=["revenue"])
    long_df = melt(
        films, {name: finite(name) for name in ("budget", "runtime")}, ["revenue"]
    )
    return profiling.target_means(
        long_df, ["column_name", "value"], ["revenue"]
    ).withColumnRenamed("n", "n_films")


@job
def mean_revenue_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean revenue and log revenue per genre, country, language, company, keyword and person."""
    films = filter_labelled(
        ensure_parallelism(read_table(spark, data_dir, "films_train"))
    ).withColumnRenamed("label", "log_revenue")
    targets = ["revenue", "log_revenue"]
    items = explode_items(melt_lists(films, LISTS, targets), once_per_cell=True)
    return profiling.target_means(
        items, ["column_name", "item"], targets
    ).withColumnRenamed("n", "n_films")


@job
def revenue_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue histograms with Freedman-Diaconis bins, raw and under four log transforms."""
    return compute_histograms(
        read_table(spark, data_dir, "films_train"), "revenue"
    ).withColumnRenamed("n", "n_films")


@job
def revenue_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of revenue at 100 points, raw and under four log transforms."""
    return estimate_densities(read_table(spark, data_dir, "films_train"), "revenue")


@job
def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and deciles of numeric measures and revenue in one pass, without sorting."""
    long_df = melt(
        read_films(spark, data_dir),
        {name: finite(name) for name in (*MEASURES, "revenue")},
    )
    return profiling.approximate_quantiles(long_df, QUARTILES_AND_DECILES)


def _measures_and_lengths() -> dict[str, Column]:
    lengths = {f"len_{name}": char_count(name).cast("double") for name in TEXT_COLUMNS}
    return {name: finite(name) for name in MEASURES} | lengths
