"""Regression metrics as aggregate expressions. Rows with a null actual or predicted value are ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcast.functions.numeric import TRANSFORMS, as_column


def mse(actual: Column | str, predicted: Column | str) -> Column:
    """Compute the mean squared error."""
    return F.avg(F.pow(as_column(predicted) - as_column(actual), 2))


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(mse(actual, predicted))


def msle(actual: Column | str, predicted: Column | str, log: str = "ln1p") -> Column:
    """Compute the mean squared logarithmic error ('ln1p' or 'ln') over rows where both logarithms are defined."""
    return mse(TRANSFORMS[log](actual), TRANSFORMS[log](predicted))


def rmsle(actual: Column | str, predicted: Column | str, log: str = "ln1p") -> Column:
    """Compute the square root of `msle`."""
    return F.sqrt(msle(actual, predicted, log))


def count_outside_log_domain(
    actual: Column | str, predicted: Column | str, log: str = "ln1p"
) -> Column:
    """Count rows included in `mse` but excluded from `msle` because a logarithm is undefined."""
    return F.regr_count(actual, predicted) - F.regr_count(
        TRANSFORMS[log](actual), TRANSFORMS[log](predicted)
    )


def r2(actual: Column | str, predicted: Column | str) -> Column:
    """Compute R-squared: negative when worse than predicting the mean, null for a constant target."""
    scored_actual = F.when(F.isnotnull(predicted), as_column(actual))
    return F.when(
        F.min(scored_actual) < F.max(scored_actual),
        1 - F.try_divide(mse(actual, predicted), F.var_pop(scored_actual)),
    )
