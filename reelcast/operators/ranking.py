"""Ranking metrics for binary classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.operators.ordering import add_exclusive_prefix_sum


def roc_auc(
    df: DataFrame, group_col: str, is_positive: Column, score_col: str
) -> DataFrame:
    """Compute the exact ROC AUC per group of a low-cardinality column; null if either class is empty.

    Rows are pre-aggregated by score, so ties add no extra work, and each tied pair counts as 0.5.
    Rows with a null score or label are ignored, but their group still appears in the output.
    """
    has_score = F.isnotnull(score_col)
    counts_df = df.groupBy(group_col, score_col).agg(
        F.count_if(has_score & is_positive).alias("positives"),
        F.count_if(has_score & ~is_positive).alias("negatives"),
    )
    totals_df = (
        add_exclusive_prefix_sum(counts_df, "negatives", [score_col], within=group_col)
        .groupBy(group_col)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.expr("sum(positives * (before + negatives / 2))").alias("wins"),
        )
    )
    return totals_df.withColumn(
        "auc", F.expr("try_divide(wins, double(n_positive) * n_negative)")
    ).drop("wins")
