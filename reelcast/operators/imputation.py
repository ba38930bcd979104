"""Compute fill values and impute missing data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.numeric import collection_literal, finite

SORT_KEY_LENGTH = 80


def finite_or_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double, replacing non-finite values with null."""
    return df.withColumns({name: finite(name) for name in columns})


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the mean of each column's finite values in one pass."""
    if not columns:
        return {}
    # Clamp to [min, max]: rounding error could shift a constant column's mean, so imputing would add variance.
    means = [
        F.least(F.greatest(F.avg(name), F.min(name)), F.max(name)) for name in columns
    ]
    return dict(
        zip(columns, finite_or_null(df, columns).agg(*means).first(), strict=True)
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each column's most frequent value as a string; ties resolve to the lowest in code point order.

    To avoid shuffling long strings, values are counted by a 128-bit hash of the full string plus a
    short prefix used as the sort key. A column is rescanned only if its mode may have been
    truncated, to count the full strings that share that prefix.
    """
    if not columns:
        return {}
    sort_key = F.substring("text", 1, SORT_KEY_LENGTH)
    grouped_by_hash = _unpivot_text_columns(df, columns).groupBy(
        "column_name", sort_key.alias("text"), *_digest("text")
    )
    modes = _select_modes(grouped_by_hash.count())
    truncated_modes = {
        name: prefix for name, prefix in modes.items() if len(prefix) == SORT_KEY_LENGTH
    }
    if truncated_modes:
        mode_prefix = collection_literal(truncated_modes, "map<string,string>")[
            F.col("column_name")
        ]
        candidates_df = _unpivot_text_columns(df, list(truncated_modes)).where(
            sort_key == mode_prefix
        )
        modes |= _select_modes(candidates_df.groupBy("column_name", "text").count())
    return {name: modes.get(name) for name in columns}


def fill_nulls(
    df: DataFrame, values: Mapping[str, Any], count_as: str | None = None
) -> DataFrame:
    """Fill nulls with a constant per column; `count_as` names an optional column counting replacements per row."""
    fill_values = {name: value for name, value in values.items() if value is not None}
    column_exprs = {
        name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()
    }
    if count_as:
        column_exprs[count_as] = sum(
            (F.isnull(name).cast("int") for name in fill_values), F.lit(0)
        )
    return df.withColumns(column_exprs)


def _unpivot_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    text_df = df.selectExpr(*[f"string(`{name}`) as `{name}`" for name in columns])
    return text_df.unpivot([], None, "column_name", "text").dropna()


def _digest(column: str) -> list[Column]:
    return [F.xxhash64(column), F.xxhash64(F.lit(1), column)]


def _select_modes(counts_df: DataFrame) -> dict[str, str]:
    mode = F.min(F.struct(F.negate("count"), "text"))["text"]
    return dict(counts_df.groupBy("column_name").agg(mode).collect())
