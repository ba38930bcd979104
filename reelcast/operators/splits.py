"""Holdout sets and cross-validation folds with exact sizes.

Each function sorts only the key column, collects the few boundary keys between splits, and returns
a per-row expression. Splitting therefore never shuffles or joins a wide table, and the result
depends only on the keys and the seed. Keys must be unique integers.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.numeric import collection_literal, seeded_hash
from reelcast.operators.ordering import number_rows
from reelcast.runtime import SEED


def holdout(
    df: DataFrame, fraction: float, seed: int = SEED, key: str = "id"
) -> Column:
    """Return a boolean column that is true for a random `fraction` of the rows of `df`, rounded up."""
    key_hash = seeded_hash(key, "holdout", seed)
    ordered = number_rows(df.select(key_hash.alias("value")), ["value"])
    size = math.ceil(Fraction(str(fraction)) * ordered.count)
    return key_hash <= ordered.at([size - 1])[size - 1].value if size else F.lit(False)


def contiguous_folds(df: DataFrame, k: int, key: str = "id") -> Column:
    """Assign folds 0 to k-1 as contiguous key ranges. The first `n mod k` folds get one extra row."""
    return _assign_quantile_buckets(df, F.col(key), k)


def shuffled_folds(df: DataFrame, k: int, seed: int = SEED, key: str = "id") -> Column:
    """Assign random folds 0 to k-1. The first `n mod k` folds get one extra row."""
    return _assign_quantile_buckets(df, seeded_hash(key, "folds", seed), k)


def quantile_strata(
    df: DataFrame, column: str, n_strata: int, key: str = "id"
) -> Column:
    """Assign equal-sized strata 0 to n_strata-1 by ascending `column`, breaking ties by key."""
    pairs_df = df.select(column, key)
    ordered = number_rows(pairs_df, [column, key])
    starts = [-(-stratum * ordered.count // n_strata) for stratum in range(1, n_strata)]
    boundary_rows = ordered.at(starts)
    boundaries = [
        {name: boundary_rows[start][name] for name in (column, key)}
        for start in starts
        if start in boundary_rows
    ]
    return _bucketize(
        collection_literal(boundaries, f"array<{pairs_df.schema.simpleString()}>"),
        F.struct(column, key),
    )


def stratified_folds(
    df: DataFrame, stratum_col: str, k: int, seed: int = SEED, key: str = "id"
) -> Column:
    """Assign random folds whose sizes differ by at most 1, overall and per stratum. Assumes few strata."""
    key_hash = seeded_hash(key, "folds", seed)
    stratum = F.col(stratum_col).cast("string")
    ordered = number_rows(
        df.select(stratum.alias("stratum"), key_hash.alias("value")),
        ["value"],
        within="stratum",
    )
    sizes = dict(sorted(ordered.sizes.items()))
    starts = collection_literal(
        {group: _compute_bucket_starts(n, k) for group, n in sizes.items()},
        "map<string,array<bigint>>",
    )
    boundaries: dict[str, list[int]] = {group: [] for group in sizes}
    for row in ordered.rows.where(
        F.array_contains(starts[F.col("stratum")], F.col("position"))
    ).collect():
        boundaries[row.stratum].append(row.value)
    # Distribute remainder rows round-robin, continuing from where the previous stratum stopped.
    fold_offsets = dict(
        zip(
            sizes,
            (row_offset % k for row_offset in accumulate(sizes.values(), initial=0)),
            strict=False,
        )
    )
    bucket = _bucketize(
        collection_literal(boundaries, "map<string,array<bigint>>")[stratum], key_hash
    )
    return (bucket + collection_literal(fold_offsets, "map<string,int>")[stratum]) % k


def _assign_quantile_buckets(df: DataFrame, value: Column, k: int) -> Column:
    ordered = number_rows(df.select(value.alias("value")), ["value"])
    boundaries = [
        row.value
        for row in ordered.at(_compute_bucket_starts(ordered.count, k)).values()
    ]
    return _bucketize(collection_literal(boundaries, "array<bigint>"), value)


def _compute_bucket_starts(n: int, k: int) -> list[int]:
    return [bucket * (n // k) + min(bucket, n % k) for bucket in range(1, k)]


def _bucketize(boundaries: Column, value: Column) -> Column:
    return F.array_size(F.filter(boundaries, lambda boundary: boundary <= value))
