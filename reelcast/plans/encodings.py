"""Standalone encoding jobs for date, text, categorical and numeric columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.functions.dates import (
    date_layout,
    extract_date_parts,
    mixed_date,
    month_first_date,
)
from reelcast.functions.text import char_count, word_count
from reelcast.jobs import job
from reelcast.operators import encoding
from reelcast.operators.imputation import column_modes, fill_nulls, finite_or_null
from reelcast.operators.table import filter_split
from reelcast.plans.films import (
    KEYS,
    MEASURES,
    PRESENCE_COLUMNS,
    TEXT_COLUMNS,
    read_films,
)
from reelcast.sources.workspace import Workspace


@job
def release_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse month-first release dates and derive year, weekday, month, ISO week, day and quarter."""
    parsed = read_films(spark, data_dir).select(
        *KEYS, month_first_date("release_date").alias("released_on")
    )
    return parsed.withColumns(extract_date_parts("released_on", "release_date"))


@job
def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse spreadsheet release dates in mixed month-first and year-first formats, and report each format."""
    return read_films(spark, data_dir).select(
        *KEYS,
        date_layout("release_date").alias("layout"),
        mixed_date("release_date").alias("released_on"),
    )


@job
def calendar_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the release year (as written) and month, imputing missing dates with the mode."""
    films = read_films(spark, data_dir).select(*KEYS, "release_date")
    imputed = fill_nulls(films, column_modes(films, ["release_date"]))
    return encoding.calendar_one_hot(imputed, "release_date").drop("release_date")


@job
def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters and words in each film's titles, tagline and overview."""
    length_columns = [
        count_fn(name).alias(f"{prefix}_{name}")
        for name in TEXT_COLUMNS
        for prefix, count_fn in (("len", char_count), ("words", word_count))
    ]
    return read_films(spark, data_dir).select(*KEYS, *length_columns)


@job
def one_hot_categories(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """One-hot encode categories and presence flags, fitting on the training split; numeric columns pass through.

    Writes `features`, which maps feature indices to names.
    """
    string_columns = ("original_language", "status")
    films = fill_nulls(
        read_films(spark, data_dir), dict.fromkeys(string_columns, "null")
    )
    films = encoding.add_presence_flags(films, PRESENCE_COLUMNS)
    categories = (*string_columns, *PRESENCE_COLUMNS)
    fitted = encoding.fit_one_hot_features(
        filter_split(films, "train"), categories, MEASURES
    )
    return encoding.one_hot_encode(
        films,
        Workspace(spark, out).write("features", fitted),
        KEYS,
        categories,
        MEASURES,
    )


@job
def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the numeric columns using the training range; test values may fall outside [0, 1]."""
    films = finite_or_null(read_films(spark, data_dir), MEASURES).select(
        *KEYS, *MEASURES
    )
    return encoding.min_max_scale(
        films, encoding.column_ranges(filter_split(films, "train"), MEASURES)
    )
