"""Column profiling for data cleaning. Most functions take the long-format `(column_name, value)` output of `melt`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelcast.functions.numeric import (
    TRANSFORMS,
    collection_literal,
    apply_all_transforms,
    finite,
    sample_skewness,
)

SKEW_TIE_TOLERANCE = 1e-9
# KLL sketches of this size keep the rank error within 0.0002 with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384
QUANTILE_SKETCH_SHARDS = 1_024


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count and fraction of null or non-finite values per column in one pass."""
    present_counts = [F.count_if(~_is_missing(df, name)) for name in columns]
    counts_by_column = F.map_from_arrays(
        collection_literal(list(columns), "array<string>"), F.array(*present_counts)
    )
    totals_df = df.agg(F.count("*").alias("n_rows"), counts_by_column.alias("counts"))
    return totals_df.select(
        "n_rows", F.explode("counts").alias("column_name", "n_present")
    ).selectExpr(
        "column_name",
        "n_rows",
        "n_rows - n_present as n_missing",
        "try_divide(n_rows - n_present, n_rows) as missing_share",
    )


class NullCounter:
    """Counts null or non-finite values per column with an `Observation`, avoiding an extra scan.

    Call `mark` on the raw rows and `observe` just before writing them. Marking adds one flag per column,
    so wide columns can be dropped early. Observing in the final stage ensures that Spark counts each
    task once, even if executor loss causes earlier stages to be recomputed.
    """

    def __init__(self, columns: Sequence[str]):
        self._flags = {name: f"_missing_{i}" for i, name in enumerate(columns)}
        self._observation = Observation()

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a missing-value flag for each tracked column in `df` that does not have one yet."""
        unflagged_cols = [
            name
            for name, flag in self._flags.items()
            if name in df.columns and flag not in df.columns
        ]
        return df.withColumns(
            {self._flags[name]: _is_missing(df, name) for name in unflagged_cols}
        )

    def observe(self, flagged_df: DataFrame, *output_cols: Column | str) -> DataFrame:
        """Select `output_cols`. The first action on the result computes the counts and must read every row."""
        counts = [F.count_if(flag).alias(flag) for flag in self._flags.values()]
        projected_df = flagged_df.select(*output_cols, *self._flags.values())
        return (
            projected_df.observe(self._observation, *counts).drop(*self._flags.values())
            if counts
            else projected_df
        )

    def counts(self) -> dict[str, int]:
        """Return the missing-value count per column once the observed action has completed."""
        return {name: self._observation.get[flag] for name, flag in self._flags.items()}


def summary_statistics(melted_df: DataFrame) -> DataFrame:
    """Compute counts, mean, range and skewness per column. Streaming state is one row per column."""
    return melted_df.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.count_if(F.isnull("value")).alias("n_missing"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        sample_skewness("value").alias("skewness"),
    )


def skew_profile(
    melted_df: DataFrame, transforms: Sequence[str] = tuple(TRANSFORMS)
) -> DataFrame:
    """Compute skewness per column and transform, counting values inside (`n`) and outside (`n_outside`) its domain."""
    wide_df = melted_df.select(
        "column_name",
        "value",
        *[TRANSFORMS[name]("value").alias(name) for name in transforms],
    )
    transformed_df = wide_df.unpivot(
        ["column_name", "value"], list(transforms), "transform", "result"
    )
    return transformed_df.groupBy("column_name", "transform").agg(
        F.count("result").alias("n"),
        (F.count("value") - F.count("result")).alias("n_outside"),
        sample_skewness("result").alias("skewness"),
    )


def select_skew_transforms(
    melted_df: DataFrame, threshold: float = 0.0
) -> dict[str, str]:
    """Select the transform that minimizes each column's absolute skewness and is defined for all its values.

    Candidates are 'identity', 'ln' and 'ln1p'; near ties resolve in that order. Columns whose
    absolute skewness is at most `threshold` use 'identity'.
    """
    candidates = ("identity", "ln", "ln1p")
    skews_by_column: dict[str, dict[str, float]] = {}
    for row in skew_profile(melted_df, candidates).where("n_outside = 0").collect():
        skews_by_column.setdefault(row.column_name, {})[row.transform] = abs(
            row.skewness or 0.0
        )

    def select_transform(skews: dict[str, float]) -> str:
        if skews["identity"] <= threshold:
            return "identity"
        best_candidates = (
            name
            for name in candidates
            if name in skews and skews[name] - min(skews.values()) < SKEW_TIE_TOLERANCE
        )
        return next(best_candidates, "identity")

    return {
        column: select_transform(skews) for column, skews in skews_by_column.items()
    }


def reduce_skew(melted_df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Apply the transform chosen by `select_skew_transforms` to `value` and record its name in `transform`."""
    transform_name = collection_literal(
        select_skew_transforms(melted_df, threshold), "map<string,string>"
    )[F.col("column_name")]
    return melted_df.withColumn("transform", transform_name).withColumn(
        "value", apply_all_transforms("value")[F.col("transform")]
    )


def target_means(
    df: DataFrame, keys: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Compute the row count `n` and `mean_<target>` for each combination of non-null keys."""
    means = [F.avg(name).alias(f"mean_{name}") for name in targets]
    return (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("n"), *means)
    )


def approximate_quantiles(
    melted_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per column with KLL sketches. Each estimate is an observed value, and `n` is exact.

    Partial sketches are merged per shard first, so no task has to merge all of a column's sketches.
    """
    shard = (F.spark_partition_id() % QUANTILE_SKETCH_SHARDS).alias("lane")
    non_null_df = melted_df.dropna(subset=["value"]).select(
        "column_name", shard, F.col("value").cast("double")
    )
    sketch = F.kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE)
    partial_sketches_df = non_null_df.groupBy("column_name", "lane").agg(
        sketch.alias("kll")
    )
    merged_df = partial_sketches_df.groupBy("column_name").agg(
        F.kll_merge_agg_double("kll", QUANTILE_SKETCH_SIZE).alias("kll")
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "kll", F.lit([percentile / 100 for percentile in percentiles])
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    ).alias("percent", "value")
    quantiles_df = merged_df.select(
        "column_name", F.kll_sketch_get_n_double("kll").alias("n"), exploded_quantiles
    )
    return quantiles_df.select("column_name", "percent", "n", "value")


def _is_missing(df: DataFrame, name: str) -> Column:
    return F.isnull(
        finite(name) if dict(df.dtypes)[name] in ("float", "double") else name
    )
