"""Numeric helpers: missing values, logarithms, skewness and deterministic pseudorandom values."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a `Column`; return an existing `Column` unchanged."""
    return F.col(value) if isinstance(value, str) else value


# Each logarithm is null outside its domain.
TRANSFORMS = {
    "identity": as_column,
    "ln": F.ln,
    "ln1p": F.log1p,
    "log2": F.log2,
    "log10": F.log10,
}
INVERSE_TRANSFORMS = {"identity": as_column, "ln": F.exp, "ln1p": F.expm1}


def finite(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def collection_literal(value: Any, ddl: str) -> Column:
    """Build an array or map literal, passing it to Spark in a single call regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def apply_all_transforms(value: Column | str) -> Column:
    """Return a map from each transform name to the transformed value."""
    return F.map_from_arrays(
        F.lit(list(TRANSFORMS)), F.array(*[fn(value) for fn in TRANSFORMS.values()])
    )


def min_max_scaled(
    value: Column | str, low: float | None, high: float | None
) -> Column:
    """Compute `(value - low) / (high - low)` without clipping. Return 0 for a zero range, null for an unknown one."""
    if low is None:
        return F.lit(None).cast("double")
    if low == high:
        return F.when(F.isnotnull(value), 0.0)
    return (as_column(value) - low) / (high - low)


def weighted_sum(weights: Mapping[str, float], each=as_column) -> Column:
    """Sum `weight * each(column)`. Weights are not renormalized, so any null term makes the sum null."""
    return reduce(add, [each(name) * weight for name, weight in weights.items()])


def sample_skewness(value: Column | str) -> Column:
    """Aggregate to the bias-corrected sample skewness: null for fewer than 3 values, 0 if constant."""
    n = F.count(value).cast("double")
    corrected = F.skewness(value) * F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    return F.when(
        n >= 3, F.when(F.min(value) == F.max(value), 0.0).otherwise(corrected)
    )


def seeded_hash(key: Column | str, *seed: int | str | Column) -> Column:
    """Hash the key and seed to a pseudorandom 64-bit value that is stable across retries and partitioning."""
    return F.xxhash64(*[F.lit(part) for part in seed], key)
