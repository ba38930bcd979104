"""Optimality (KKT) conditions for regularised linear models, checked on the full dataset in Spark.

A fit is optimal when no weight change can decrease the objective: the loss gradient for each weight is
cancelled by its penalty. Gradients are sums over the stored vector entries, so they take one
aggregation with a row per feature and never need to be collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel feature index for the intercept, which is treated as a constant feature of 1.
INTERCEPT = -1


def optimality_residual(
    gradient: Column, weight: Column, l1: Column, l2: Column
) -> Column:
    """Return the minimum absolute subgradient of `loss + l1 * |weight| + l2 * weight^2 / 2`, given the loss `gradient`."""
    smooth_gradient = gradient + l2 * weight
    residual_at_zero = F.greatest(F.abs(smooth_gradient) - l1, F.lit(0.0))
    return F.when(weight == 0, residual_at_zero).otherwise(
        F.abs(smooth_gradient + l1 * F.signum(weight))
    )
