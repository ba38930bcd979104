"""Evaluating, blending and stacking the stored log-revenue predictions of three base models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions import metrics
from reelcast.functions.numeric import weighted_sum
from reelcast.jobs import job
from reelcast.learning.ensembles import tune_meta_model
from reelcast.learning.linear import META_LASSO_SEARCH_SPACE, make_lasso_scorer
from reelcast.learning.moments import (
    Moments,
    leave_one_fold_out,
    compute_moments_by_group,
)
from reelcast.learning.search import Hyperparams, Trial, grid_candidates
from reelcast.operators.imputation import finite_or_null
from reelcast.operators.ranking import roc_auc
from reelcast.operators.splits import contiguous_folds
from reelcast.operators.table import melt, filter_split, append_null_row
from reelcast.operators.vectors import assemble
from reelcast.plans.films import (
    HIT_REVENUE,
    compute_error_metrics,
    filter_labelled,
    write_predictions,
)
from reelcast.plans.linear import lasso_grid_table
from reelcast.runtime import run_concurrently, create_local_dataframe
from reelcast.sources.tables import read_table
from reelcast.sources.workspace import Workspace

PREDICTIONS = ("pred_a", "pred_b", "pred_c")
META_FOLDS = 10

# Weights of the three base models, in the order of PREDICTIONS.
WEIGHTINGS = {
    "a": (1.0, 0.0, 0.0),
    "b": (0.0, 1.0, 0.0),
    "c": (0.0, 0.0, 1.0),
    "blend_60": (0.6, 0.2, 0.2),
    "blend_80": (0.8, 0.1, 0.1),
}
BLEND_WEIGHTS = WEIGHTINGS["blend_80"]


def blend_weights(weights: Sequence[float]) -> dict[str, float]:
    """Map each base model's prediction column to its weight."""
    return dict(zip(PREDICTIONS, map(float, weights), strict=True))


def compute_meta_fold_moments(
    train_df: DataFrame, prediction_cols: Sequence[str] = PREDICTIONS
) -> dict[int, Moments]:
    """Compute the moments of the base predictions and label for each of ten contiguous folds."""
    return compute_moments_by_group(
        assemble(train_df, prediction_cols), contiguous_folds(train_df, META_FOLDS)
    )


def save_meta_model(
    fold_moments: dict[int, Moments],
    candidates: list[Hyperparams],
    workspace: Workspace,
    prediction_cols: Sequence[str] = PREDICTIONS,
) -> None:
    """Tune the Lasso on base predictions and save it as `meta_model`, with its search history in `meta_search`."""
    model, best_params = tune_meta_model(
        fold_moments, candidates, workspace.child("meta_search")
    )
    workspace.save(
        "meta_model", model.to_document(prediction_cols) | {"settings": best_params}
    )


def load_meta_prediction(workspace: Workspace) -> Column:
    """Return the saved meta-model's log-revenue prediction, which is null if any base prediction is null."""
    model = workspace.load("meta_model")
    return weighted_sum(model["weights"]) + model["intercept"]


@job
def log_scale_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE and R squared on log revenue for each model's stored predictions."""
    by_model = _read_scores_by_model(spark, data_dir).groupBy("model")
    return by_model.agg(
        F.count("value").alias("n"),
        metrics.mse("label", "value").alias("mse"),
        metrics.rmse("label", "value").alias("rmse"),
        metrics.r2("label", "value").alias("r2"),
    )


@job
def revenue_scale_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each model's stored predictions to the revenue scale and compute RMSE and logarithmic errors."""
    by_model = _read_scores_by_model(spark, data_dir).groupBy("model")
    predicted_revenue = F.expm1("value")
    return by_model.agg(
        F.count("value").alias("n"),
        metrics.rmse("revenue", predicted_revenue).alias("rmse"),
        # The stored value is already ln(1 + predicted_revenue); a round trip would only lose precision.
        metrics.mse("label", "value").alias("msle"),
        metrics.rmse("label", "value").alias("rmsle"),
        metrics.rmsle("revenue", predicted_revenue, log="ln").alias("rmsle_plain"),
        metrics.count_outside_log_domain("revenue", predicted_revenue, log="ln").alias(
            "n_outside"
        ),
    )


@job
def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC, with hits (revenue of 100 million or more) as the positive class."""
    return roc_auc(
        _read_scores_by_model(spark, data_dir),
        "model",
        F.col("revenue") >= HIT_REVENUE,
        "value",
    )


@job
def compare_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank two blends and the three base models by RMSLE on films that have all three predictions."""
    blends = {
        name: weighted_sum(blend_weights(weights))
        for name, weights in WEIGHTINGS.items()
    }
    by_candidate = melt(
        _read_complete_scores(spark, data_dir),
        blends,
        ["revenue", "label"],
        "candidate",
    ).groupBy("candidate")
    errors = by_candidate.agg(
        F.count("*"),
        metrics.rmse("label", "value").alias("rmsle"),
        metrics.rmse("revenue", F.expm1("value")),
    )
    ranked = sorted(errors.collect(), key=lambda row: (row.rmsle, row.candidate))
    rows = [(*row, rank) for rank, row in enumerate(ranked, 1)]
    return create_local_dataframe(
        spark, rows, "candidate string, n bigint, rmsle double, rmse double, place int"
    )


@job
def blend_stored_scores(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    weights: Sequence[float] = BLEND_WEIGHTS,
) -> DataFrame:
    """Blend the stored test predictions by `weights`, on the log and revenue scales, and write both files."""
    workspace = Workspace(spark, out)
    blends = filter_split(_read_scores(spark, data_dir), "test").select(
        "id",
        F.expm1(weighted_sum(blend_weights(weights))).alias("revenue_log_blend"),
        weighted_sum(blend_weights(weights), each=F.expm1).alias("revenue_plain_blend"),
    )
    run_concurrently(
        spark,
        lambda: write_predictions(
            workspace.child("log_blend"), blends, "revenue_log_blend"
        ),
        lambda: write_predictions(
            workspace.child("plain_blend"), blends, "revenue_plain_blend"
        ),
    )
    return blends


@job
def meta_lasso_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate all 800 Lasso candidates for the meta-model, in one pass over the stored predictions."""
    fold_moments = compute_meta_fold_moments(_read_complete_scores(spark, data_dir))
    scorer = make_lasso_scorer(
        leave_one_fold_out(fold_moments) if len(fold_moments) == META_FOLDS else []
    )
    trials = [
        Trial(trial_id, params, scorer(params))
        for trial_id, params in enumerate(grid_candidates(META_LASSO_SEARCH_SPACE))
    ]
    return lasso_grid_table(spark, META_LASSO_SEARCH_SPACE, trials)


@job
def meta_lasso_predict(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Tune and save the Lasso meta-model using only stored predictions, then predict revenue with it.

    If there are fewer training films than folds, no model is fitted and all predictions are null.
    """
    workspace = Workspace(spark, out)
    train_df = _read_complete_scores(spark, data_dir)
    fold_moments, prediction = compute_meta_fold_moments(train_df), F.lit(None).cast(
        "double"
    )
    if len(fold_moments) == META_FOLDS:
        save_meta_model(
            fold_moments, grid_candidates(META_LASSO_SEARCH_SPACE), workspace
        )
        prediction = load_meta_prediction(workspace)
    predictions = filter_split(_read_scores(spark, data_dir), "test").select(
        "id", F.expm1(prediction).alias("revenue")
    )
    run_concurrently(
        spark,
        lambda: workspace.report(
            "training",
            compute_error_metrics(
                train_df.withColumn("prediction", prediction), "ln1p"
            ),
        ),
        lambda: write_predictions(workspace, predictions),
    )
    return predictions


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return finite_or_null(read_table(spark, data_dir, "stacked_scores"), PREDICTIONS)


def _read_training_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(filter_split(_read_scores(spark, data_dir), "train"))


def _read_complete_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_training_scores(spark, data_dir).dropna(subset=list(PREDICTIONS))


def _read_scores_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = {name.removeprefix("pred_"): F.col(name) for name in PREDICTIONS}
    return melt(
        append_null_row(_read_training_scores(spark, data_dir)),
        scores,
        ["revenue", "label"],
        "model",
    )
