"""Indicator encodings and scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.dates import month_first_date, extract_raw_year
from reelcast.functions.numeric import collection_literal, finite, min_max_scaled
from reelcast.functions.text import indicator_name, presence
from reelcast.operators.joins import lookup
from reelcast.operators.ordering import number_rows
from reelcast.runtime import create_local_dataframe

Ranges = dict[str, tuple[float | None, float | None]]


def add_presence_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column's values with the string 'null' or 'not null'."""
    return df.withColumns({name: presence(name) for name in columns})


def multi_hot_encode(
    melted_df: DataFrame, vocabularies: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Multi-hot encode `melt_lists` output as `hot`, with a 0/1 entry per vocabulary item, and add `n_records`."""
    vocabulary = F.try_element_at(
        collection_literal(dict(vocabularies), "map<string,array<string>>"),
        F.col("column_name"),
    )
    multi_hot = F.transform(
        F.coalesce(vocabulary, F.array()),
        lambda item: _flag(F.array_contains("entries", item)),
    )
    return melted_df.withColumns(
        {"hot": multi_hot, "n_records": F.zeroifnull(F.array_size("entries"))}
    ).drop("entries")


def calendar_one_hot(df: DataFrame, column: str) -> DataFrame:
    """Add `year_text`, `year_hot` (one category per raw year string) and `month_hot` for month-first dates.

    Years have two or four digits, which bounds their cardinality.
    """
    dates_df = df.withColumn("_month", F.month(month_first_date(column)))
    dates_df = dates_df.withColumn(
        "year_text", F.when(F.isnotnull("_month"), extract_raw_year(column))
    )
    years = sorted(
        row.year_text
        for row in dates_df.select("year_text").distinct().collect()
        if row.year_text
    )
    year_hot = F.transform(
        collection_literal(years, "array<string>"),
        lambda year: _flag(year == F.col("year_text")),
    )
    month_hot = F.transform(
        F.sequence(F.lit(1), F.lit(12)), lambda month: _flag(month == F.col("_month"))
    )
    return dates_df.withColumns({"year_hot": year_hot, "month_hot": month_hot}).drop(
        "_month"
    )


def fit_one_hot_features(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Build a sorted, 1-based `(feature, feature_no)` index of observed `column=value` pairs and numeric columns."""
    categorical_df = df.select(
        F.explode(
            F.array(*[indicator_name(name, name) for name in categorical_cols])
        ).alias("feature")
    )
    numeric_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in numeric_cols], "feature string"
    )
    numbered = number_rows(
        categorical_df.dropna().distinct().unionByName(numeric_df), ["feature"]
    )
    return numbered.rows.selectExpr("feature", "int(position + 1) as feature_no")


def one_hot_encode(
    df: DataFrame,
    features_df: DataFrame,
    keys: Sequence[str],
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Return one row per nonzero feature, using the `fit_one_hot_features` index. Unseen categories are dropped."""
    names = F.array(
        *[indicator_name(name, name) for name in categorical_cols],
        *map(F.lit, numeric_cols),
    )
    values = F.array(*[F.lit(1.0)] * len(categorical_cols), *map(finite, numeric_cols))
    entries_df = df.select(
        *keys, F.inline(F.arrays_zip(names, values)).alias("feature", "value")
    ).where("value != 0")
    matched_df = lookup(
        entries_df, features_df, ["feature"], spread_by=keys, how="inner"
    )
    return matched_df.select(*keys, "feature", "feature_no", "value")


def column_ranges(df: DataFrame, columns: Sequence[str]) -> Ranges:
    """Compute each column's minimum and maximum in one pass; both are None if it has no non-null values."""
    if not columns:
        return {}
    min_values, max_values = df.agg(
        F.array(*map(F.min, columns)), F.array(*map(F.max, columns))
    ).first()
    return dict(zip(columns, zip(min_values, max_values, strict=True), strict=True))


def min_max_scale(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Scale each column from its fitted range to [0, 1]. Out-of-range values are not clipped."""
    return df.withColumns(
        {name: min_max_scaled(name, low, high) for name, (low, high) in ranges.items()}
    )


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
