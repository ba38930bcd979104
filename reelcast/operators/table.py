"""DataFrame helpers for combining splits, unpivoting, selecting feature columns and renaming columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_splits(**splits: DataFrame) -> DataFrame:
    """Union DataFrames by column name, tagging each row with its `split`. Missing columns are null."""
    tagged_dfs = [
        df.select(F.lit(name).alias("split"), "*") for name, df in splits.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Filter a combined table to one split. On stored tables this prunes partitions."""
    return df.where(F.col("split") == split)


def melt(
    df: DataFrame,
    values: Mapping[str, Column],
    id_cols: Sequence[str] = (),
    variable_col: str = "column_name",
) -> DataFrame:
    """Unpivot to one row per input row and named expression, with the result in `value`."""
    wide_df = df.select(*id_cols, *[expr.alias(name) for name, expr in values.items()])
    return wide_df.unpivot(list(id_cols), list(values), variable_col, "value")


def explode_counted(
    df: DataFrame, values: Column | str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Explode an array to one row per distinct non-null element with its `count`, without a shuffle."""
    sorted_arrays_df = df.select(*id_cols, F.sort_array(values).alias("ordered"))
    # A run starts wherever an element differs from the previous one; the last start marks the end of the array.
    run_starts_sql = "filter(sequence(0, array_size(ordered)), at -> not get(ordered, at) <=> get(ordered, at - 1))"
    runs_df = sorted_arrays_df.withColumn("starts", F.expr(run_starts_sql)).selectExpr(
        "*", "posexplode_outer(starts) as (run, start)"
    )
    counts_df = runs_df.selectExpr(
        *id_cols,
        f"get(ordered, start) as `{output_col}`",
        "get(starts, run + 1) - start as count",
    )
    return counts_df.dropna(subset=[output_col])


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that reports on unpivoted columns list every column even for empty input."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def join_feature_blocks(
    df: DataFrame, blocks: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Left join feature blocks to `df`. Each block must have one row per join key."""
    return reduce(
        lambda acc, block: acc.join(block, list(join_keys), "left"), blocks, df
    )


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names of the failure conditions that are true for each row."""
    return F.array_compact(
        F.array(*[F.when(checks[name], name) for name in sorted(checks)]).cast(
            "array<string>"
        )
    )


def rows_with_nulls(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys of rows with a null in any of `columns`, listing the null columns in `bad_columns`."""
    null_cols = failed_checks({name: F.isnull(name) for name in columns})
    # A plain filter would be pushed down and evaluate the potentially expensive columns a second time.
    return df.select(
        *keys,
        F.explode(F.filter(F.array(null_cols), lambda names: F.size(names) > 0)).alias(
            "bad_columns"
        ),
    )


def feature_columns(
    df: DataFrame, keys: Sequence[str], label: str, excluded_cols: Sequence[str] = ()
) -> list[str]:
    """Return the model input columns: all except the keys, the label and `excluded_cols`."""
    return [name for name in df.columns if name not in {*keys, label, *excluded_cols}]


def rename_positional(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Rename `columns` to 1..n for tools that reject special characters. Also return a new -> old name mapping."""
    rename_map = {name: str(position) for position, name in enumerate(columns, 1)}
    renamed_df = df.toDF(*[rename_map.get(name, name) for name in df.columns])
    return renamed_df, {new_name: old_name for old_name, new_name in rename_map.items()}
