"""Histograms and density estimates of a numeric column, for raw values and each log transform."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelcast.functions.numeric import collection_literal, apply_all_transforms, finite
from reelcast.operators.ordering import add_exclusive_prefix_sum
from reelcast.runtime import create_local_dataframe

MAX_BINS = 50
NEGLIGIBLE_DENSITY = 1e-20


def compute_histograms(
    df: DataFrame, column: str, max_bins: int = MAX_BINS
) -> DataFrame:
    """Compute equal-width Freedman-Diaconis bins per transform from exact quartiles, including empty bins."""
    counts = add_exclusive_prefix_sum(_value_counts(df, column), "count", ["value"])
    values = _apply_transforms(counts)
    extents = _compute_extents(values).collect()
    iqrs = _interquartile_ranges(values, extents)
    bin_specs = [
        (
            row.transform,
            row.low,
            row.high,
            _bin_count(row, iqrs[row.transform], max_bins),
        )
        for row in extents
    ]
    bin_specs_df = create_local_dataframe(
        df.sparkSession,
        bin_specs,
        "transform string, low double, high double, bins int",
    )

    bin_index = F.expr(
        "int(least(bins - 1, floor(try_divide((x - low) * bins, high - low))))"
    )
    binned = values.join(F.broadcast(bin_specs_df), "transform").select(
        *bin_specs_df.columns, bin_index.alias("bin"), "count"
    )
    empty_bins = bin_specs_df.selectExpr(
        "*", "explode(sequence(0, bins - 1)) as bin", "0L as count"
    )
    totals = (
        binned.unionByName(empty_bins)
        .groupBy(*bin_specs_df.columns, "bin")
        .agg(F.sum("count").alias("n"))
    )
    return totals.selectExpr(
        "transform",
        "bin",
        "low + (high - low) * bin / bins as lower_edge",
        "if(bin + 1 = bins, high, low + (high - low) * (bin + 1) / bins) as upper_edge",
        "n",
    )


def estimate_densities(df: DataFrame, column: str, n_points: int = 100) -> DataFrame:
    """Estimate the Gaussian kernel density per transform at `n_points` evenly spaced points, using Scott's rule.

    The grid extends three bandwidths beyond the data range. A constant column produces no rows.
    """
    values = _apply_transforms(df.select(finite(column).alias("value")))
    summaries = (
        values.groupBy("transform")
        .agg(F.count("*"), F.min("x"), F.max("x"), F.stddev_samp("x"))
        .collect()
    )
    grid_specs = []
    for transform, n, low, high, stddev in summaries:
        if low < high:
            bandwidth = stddev * n**-0.2
            grid_specs.append(
                (
                    transform,
                    n,
                    bandwidth,
                    low - 3 * bandwidth,
                    (high - low + 6 * bandwidth) / (n_points - 1),
                )
            )
    schema = "transform string, n bigint, bandwidth double, start double, step double"
    grid_specs_df = create_local_dataframe(df.sparkSession, grid_specs, schema)

    grid_df = (
        _apply_transforms(_value_counts(df, column))
        .join(F.broadcast(grid_specs_df), "transform")
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .withColumn("position", F.expr("start + step * point"))
    )
    density = F.expr(
        "sum(count / n * exp(-pow((position - x) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi()))"
    )
    return grid_df.groupBy("transform", "point", "position", "bandwidth").agg(
        F.when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density).alias("density")
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.select(finite(column).alias("value")).dropna().groupBy("value").count()


def _apply_transforms(values: DataFrame) -> DataFrame:
    return values.select(
        "*", F.explode(apply_all_transforms("value")).alias("transform", "x")
    ).dropna(subset=["x"])


def _compute_extents(values: DataFrame) -> DataFrame:
    return values.groupBy("transform").agg(
        F.sum("count").alias("n"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        F.min("before").alias("first"),
    )


def _interquartile_ranges(values: DataFrame, extents: list[Row]) -> dict[str, float]:
    """Return the exact interquartile range for each transform.

    All transforms are monotonically increasing, so the raw values only need to be sorted once.
    """
    positions = {
        row.transform: [row.first + q * (row.n - 1) for q in (0.25, 0.75)]
        for row in extents
    }
    ranks = {
        name: [
            round_fn(position)
            for position in pair
            for round_fn in (math.floor, math.ceil)
        ]
        for name, pair in positions.items()
    }
    target_rank = F.explode(
        collection_literal(ranks, "map<string,array<bigint>>")[F.col("transform")]
    )
    matched = values.withColumn("rank", target_rank).where(
        "rank >= before and rank < before + count"
    )
    values_by_rank = {(row.transform, row.rank): row.x for row in matched.collect()}

    def interpolate_quantile(name: str, position: float) -> float:
        lower_value = values_by_rank[name, math.floor(position)]
        upper_value = values_by_rank[name, math.ceil(position)]
        return lower_value + (upper_value - lower_value) * (position % 1)

    return {
        name: interpolate_quantile(name, upper) - interpolate_quantile(name, lower)
        for name, (lower, upper) in positions.items()
    }


def _bin_count(extent: Row, interquartile_range: float, max_bins: int) -> int:
    if extent.low == extent.high:
        return 1
    width = 2 * interquartile_range / extent.n ** (1 / 3)
    return min(
        max_bins,
        (
            math.ceil((extent.high - extent.low) / width)
            if width
            else math.isqrt(extent.n)
        ),
    )
