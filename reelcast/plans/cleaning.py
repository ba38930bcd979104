"""Jobs for profiling and imputing missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.dates import month_first_date
from reelcast.functions.numeric import finite
from reelcast.jobs import job
from reelcast.operators import profiling
from reelcast.operators.imputation import (
    column_means,
    column_modes,
    fill_nulls,
    finite_or_null,
)
from reelcast.operators.lists import extract_list_items
from reelcast.operators.table import feature_columns, rows_with_nulls
from reelcast.plans.films import (
    KEYS,
    LIST_NAMES,
    LISTS,
    MEASURES,
    RATING_MEASURES,
    Ratings,
    read_films,
    read_ratings,
)
from reelcast.runtime import ensure_parallelism

MODE_IMPUTED_COLUMNS = (
    "original_language",
    "release_date",
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
    "keywords",
    "cast_list",
    "crew_list",
)


def profile_missing_values(films_df: DataFrame, ratings: Ratings | None) -> DataFrame:
    """Profile nulls in films and their ratings separately, so that only narrow rows go through the join."""
    film_profile_df = profiling.null_profile(
        films_df, feature_columns(films_df, KEYS, "revenue")
    )
    return (
        film_profile_df.unionByName(
            profiling.null_profile(ratings.join_to(films_df), RATING_MEASURES)
        )
        if ratings
        else film_profile_df
    )


@job
def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and non-finite values in each column of all films and their ratings."""
    return profile_missing_values(
        read_films(spark, data_dir), read_ratings(spark, data_dir)
    )


@job
def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing film and rating measures with the column mean over all films.

    Zero and negative values are not treated as missing.
    """
    columns = (*MEASURES, *RATING_MEASURES)
    films_df = finite_or_null(
        read_ratings(spark, data_dir).join_to(read_films(spark, data_dir)), columns
    )
    return fill_nulls(
        films_df, column_means(films_df, columns), count_as="n_filled"
    ).select(*KEYS, *columns, "n_filled")


@job
def impute_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing languages, dates and whole lists with the column's most frequent raw string."""
    films_df = read_films(spark, data_dir).select(*KEYS, *MODE_IMPUTED_COLUMNS)
    return fill_nulls(
        films_df, column_modes(films_df, MODE_IMPUTED_COLUMNS), count_as="n_filled"
    )


@job
def films_still_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List films with nulls after imputation due to a malformed list, an invalid date or an undefined logarithm."""
    films_df = read_films(spark, data_dir)
    imputed_df = fill_nulls(
        ensure_parallelism(films_df),
        column_modes(films_df, ["release_date", *LIST_NAMES]),
    )
    # Missing measures will be imputed with the mean, so only values outside the logarithm's domain are invalid.
    cleaned_exprs = {
        name: F.log1p(F.coalesce(finite(name), F.lit(0.0)))
        for name in ("budget", "popularity")
    }
    cleaned_exprs["release_date"] = month_first_date("release_date")
    return rows_with_nulls(
        extract_list_items(imputed_df, LISTS).withColumns(cleaned_exprs),
        KEYS,
        [*cleaned_exprs, *LIST_NAMES],
    )
