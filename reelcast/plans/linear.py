"""Linear revenue models: interpretable baselines, Lasso, and label and feature comparisons."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions import metrics
from reelcast.functions.numeric import INVERSE_TRANSFORMS
from reelcast.jobs import job
from reelcast.learning.ensembles import out_of_fold
from reelcast.learning.importance import among_top, helpful_features, linear_importance
from reelcast.learning.linear import (
    LASSO_SEARCH_SPACE,
    Lasso,
    LeastSquares,
    LinearModel,
    make_lasso_scorer,
    make_lasso_validator,
)
from reelcast.learning.moments import (
    leave_one_fold_out,
    compute_moments,
    compute_moments_by_group,
    merge_moments,
)
from reelcast.learning.search import (
    HyperparamSearch,
    SearchSpace,
    Trial,
    best_trial,
    grid_candidates,
)
from reelcast.learning.sparse import weight_table
from reelcast.learning.validation import with_predictions
from reelcast.operators.compact import CompactEncoder
from reelcast.operators.splits import contiguous_folds
from reelcast.operators.table import melt
from reelcast.operators.vectors import dot_by_model, vector_to_map
from reelcast.plans.features import load_or_build_features, build_resume_params
from reelcast.plans.films import (
    GENRES,
    KEYS,
    MEASURES,
    compute_error_metrics,
    filter_labelled,
    publish_scores,
    read_films,
    with_label,
    write_predictions,
)
from reelcast.plans.splits import with_shuffled_folds
from reelcast.runtime import (
    checkpoint,
    run_concurrently,
    create_local_dataframe,
    map_concurrently,
)
from reelcast.sources.tables import read_table
from reelcast.sources.workspace import Workspace

BASELINE_FLAGS = ("belongs_to_collection", "homepage", "tagline")
CV_FOLDS = 10
LASSO_ALPHA = 0.01


def fit_baseline_encoder(train: DataFrame, genres: bool = True) -> CompactEncoder:
    """Fit the baseline encoder: log-transformed numeric columns, three presence flags and labelled films' genres."""
    return CompactEncoder.fit(
        train,
        filter_labelled(train),
        MEASURES,
        BASELINE_FLAGS,
        [GENRES] if genres else [],
    )


@dataclass(frozen=True)
class RevenueModel:
    """A least-squares model of log revenue, bundled with its encoder for standalone scoring."""

    encoder: CompactEncoder
    line: LinearModel

    @classmethod
    def fit(cls, train: DataFrame, encoder: CompactEncoder) -> RevenueModel:
        """Fit the model on the labelled films."""
        return cls(
            encoder,
            LeastSquares().fit(encoder.transform(filter_labelled(train), "label")),
        )

    def predict(self, films: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return `passthrough_columns` and the predicted `revenue`."""
        scored = self.line.transform(
            self.encoder.transform(films, *passthrough_columns)
        )
        return scored.select(
            *passthrough_columns, F.expm1("prediction").alias("revenue")
        )

    def save(self, workspace: Workspace) -> None:
        """Save the model and its encoder as the `model` document."""
        workspace.save(
            "model",
            {
                "encoder": asdict(self.encoder),
                **self.line.to_document(self.encoder.names),
            },
        )

    @classmethod
    def load(cls, workspace: Workspace) -> RevenueModel:
        """Load a model written by `save`."""
        saved = workspace.load("model")
        encoder = CompactEncoder.from_document(saved["encoder"])
        return cls(encoder, LinearModel.from_document(saved, encoder.names))


def lasso_grid_table(
    spark: SparkSession, space: SearchSpace, trials: Sequence[Trial]
) -> DataFrame:
    """Return one row per Lasso trial with its alpha index, boolean hyperparameters, `alpha` and `cv_mse`."""
    bool_params = [name for name in space if name != "alpha"]
    rows = [
        (
            space["alpha"].index(t.settings["alpha"]),
            *map(t.settings.get, bool_params),
            t.settings["alpha"],
            t.loss,
        )
        for t in trials
    ]
    columns = [
        "alpha_no int",
        *[f"{name} boolean" for name in bool_params],
        "alpha double",
        "cv_mse double",
    ]
    return create_local_dataframe(spark, rows, ", ".join(columns))


@job
def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model of log revenue on the baseline features, and report its weights and metrics."""
    train = read_table(spark, data_dir, "films_train")
    encoder = fit_baseline_encoder(train)
    moments = compute_moments(encoder.transform(filter_labelled(train), "label"))
    model = LeastSquares().solve(moments)
    weights = model.to_document(encoder.names)["weights"] | {
        "intercept": model.intercept
    }
    fit_stats = (moments.n, math.sqrt(moments.mse(*model)), moments.r2(*model))
    schema = "feature string, weight double, n bigint, rmse double, r2 double"
    return create_local_dataframe(
        spark, [(*weight, *fit_stats) for weight in weights.items()], schema
    )


@job
def score_with_saved_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the baseline model, reload it without the training data, and write the test predictions."""
    workspace = Workspace(spark, out)
    train = read_table(spark, data_dir, "films_train")
    RevenueModel.fit(train, fit_baseline_encoder(train)).save(workspace)
    predictions = checkpoint(
        RevenueModel.load(workspace).predict(
            read_table(spark, data_dir, "films_test"), "id"
        )
    )
    write_predictions(workspace, predictions)
    return predictions


@job
def permutation_importance_linear(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Rank the baseline model's features by permutation importance (the drop in R squared).

    `expected` is the theoretical drop, derived from the feature's weight and variance.
    """
    train = read_table(spark, data_dir, "films_train")
    encoder = fit_baseline_encoder(train)
    data = checkpoint(encoder.transform(filter_labelled(train), "id", "label"))
    moments = compute_moments(data)
    model = LeastSquares().solve(moments)
    sum_squares = np.diag(moments.mean_and_scatter()[1])
    expected = 2 * model.weights**2 * sum_squares[:-1] / (sum_squares[-1] or 1.0)
    rows = [
        (
            encoder.names[row.feature_no],
            expected[row.feature_no],
            row.importance,
            row.importance_std,
        )
        for row in _compute_feature_importance(model, data).collect()
    ]
    importance = create_local_dataframe(
        spark,
        rows,
        "feature string, expected double, importance double, importance_std double",
    )
    return importance.withColumn("in_top", among_top(importance, top))


@job
def out_of_fold_linear(
    spark: SparkSession, data_dir: str, out: str | None = None, *, k: int = 5
) -> DataFrame:
    """Compute out-of-fold linear predictions for labelled films, averaging the fold models for unlabelled films."""
    train = read_table(spark, data_dir, "films_train")
    films = read_films(spark, data_dir)
    encoder, films_with_folds = run_concurrently(
        spark,
        lambda: fit_baseline_encoder(train, genres=False),
        lambda: with_shuffled_folds(films, k),
    )
    encoded = encoder.transform(films_with_folds, *KEYS, "label", "fold")
    fold_moments = compute_moments_by_group(encoded.where("label is not null"), "fold")
    models = [
        LeastSquares().solve(
            merge_moments(
                moments for fold, moments in fold_moments.items() if fold != held_out
            )
        )
        for held_out in range(k)
    ]
    predictions, errors = out_of_fold(encoded, {"prediction": models})
    Workspace(spark, out).report("folds", errors)
    return predictions.drop("label")


@job
def compare_label_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw, log and log1p revenue as training labels using cross-validation."""
    scales = {"raw": "identity", "ln": "ln", "ln1p": "ln1p"}
    train = read_table(spark, data_dir, "films_train")
    labelled = train.where("revenue > 0")
    encoder, fold, n = run_concurrently(
        spark,
        lambda: fit_baseline_encoder(train, genres=False),
        lambda: contiguous_folds(labelled, CV_FOLDS),
        labelled.count,
    )
    if n < CV_FOLDS:
        return create_local_dataframe(
            spark,
            [],
            "label_scale string, n bigint, rmse double, rmsle double, n_outside bigint",
        )
    data = encoder.transform(labelled.withColumn("fold", fold), "revenue", "fold")

    def predict_out_of_fold(scale: str) -> Column:
        fold_moments = compute_moments_by_group(with_label(data, scale), "fold")
        models = [
            LeastSquares().solve(train_moments)
            for train_moments, _ in leave_one_fold_out(fold_moments)
        ]
        return INVERSE_TRANSFORMS[scale](dot_by_model("features", "fold", models))

    predictions = dict(
        zip(
            scales,
            map_concurrently(spark, predict_out_of_fold, scales.values()),
            strict=True,
        )
    )
    by_scale = melt(data, predictions, ["revenue"], "label_scale").groupBy(
        "label_scale"
    )
    return by_scale.agg(
        F.count("*").alias("n"),
        metrics.rmse("revenue", "value").alias("rmse"),
        metrics.rmsle("revenue", "value").alias("rmsle"),
        metrics.count_outside_log_domain("revenue", "value").alias("n_outside"),
    )


@job
def lasso_grid_search(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cross-validate all 48 Lasso candidates on the baseline features, and save the trials as `lasso_grid`."""
    train = read_table(spark, data_dir, "films_train")
    films = filter_labelled(train)
    encoder, fold, n = run_concurrently(
        spark,
        lambda: fit_baseline_encoder(train),
        lambda: contiguous_folds(films, CV_FOLDS),
        films.count,
    )
    data = encoder.transform(films.withColumn("fold", fold), "label", "fold")
    scorer = make_lasso_validator(data) if n >= CV_FOLDS else lambda params: []
    trials = HyperparamSearch(
        LASSO_SEARCH_SPACE, scorer, Workspace(spark, out).child("lasso_grid")
    ).sweep(grid_candidates(LASSO_SEARCH_SPACE))
    return lasso_grid_table(spark, LASSO_SEARCH_SPACE, trials)


@job
def lasso_fit(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    alpha: float = LASSO_ALPHA,
) -> DataFrame:
    """Fit Lasso on the main feature table with and without normalisation, and save both models' weights."""
    workspace = Workspace(spark, out)
    matrix = load_or_build_features(spark, data_dir, "log_heavy", workspace).matrix()
    data = checkpoint(filter_labelled(matrix.rows))

    def fit_and_save(name: str) -> LinearModel:
        model = Lasso(alpha, normalize=name == "normalized").fit(data)
        workspace.save(f"model_{name}", model.to_document(matrix.names))
        workspace.report(
            f"training_{name}", compute_error_metrics(model.transform(data), "ln1p")
        )
        return model

    plain, normalized = map_concurrently(spark, fit_and_save, ["plain", "normalized"])
    models = {"fitted_plain": plain, "fitted_normalized": normalized}
    return with_predictions(data, models).select("id", *models)


@job
def compare_feature_recipes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compare four feature recipes using the same Lasso hyperparameters and cross-validation folds."""
    workspace = Workspace(spark, out)
    fold = contiguous_folds(
        filter_labelled(read_table(spark, data_dir, "films_train")), CV_FOLDS
    )

    def evaluate_recipe(recipe: str) -> tuple:
        matrix = load_or_build_features(spark, data_dir, recipe, workspace).matrix()
        fold_moments = compute_moments_by_group(filter_labelled(matrix.rows), fold)
        moments = merge_moments(fold_moments.values())
        cv_losses = make_lasso_scorer(leave_one_fold_out(fold_moments))(
            {"alpha": LASSO_ALPHA}
        )
        return (
            recipe,
            len(matrix.names),
            moments.mse(*Lasso(LASSO_ALPHA).solve(moments)),
            fmean(cv_losses),
        )

    rows = map_concurrently(
        spark, evaluate_recipe, ["basic", "counts", "log_light", "log_heavy"]
    )
    return create_local_dataframe(
        spark, rows, "recipe string, n_features int, train_mse double, cv_mse double"
    )


@job
def lasso_select_tune_predict(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    n_trials: int = 2,
    k: int = 25,
) -> DataFrame:
    """Select basic features by importance in a raw-revenue Lasso model, then tune a Lasso on them and predict."""
    workspace = Workspace(spark, out)
    table = load_or_build_features(spark, data_dir, "basic", workspace)

    def select_features() -> list[str]:
        matrix = table.matrix()
        data = checkpoint(filter_labelled(matrix.rows, "identity"))
        return helpful_features(
            _compute_feature_importance(Lasso().fit(data), data), matrix.names
        )

    selected, fold = run_concurrently(
        spark, select_features, lambda: contiguous_folds(filter_labelled(table.rows), k)
    )
    workspace.save("kept_features", selected)
    films = table.keep(selected).matrix().rows
    data = filter_labelled(films, "identity").withColumn("fold", fold)
    resume_params = build_resume_params(workspace, "basic", k=k)
    search = HyperparamSearch(
        LASSO_SEARCH_SPACE,
        make_lasso_validator(data),
        workspace.child("lasso_search"),
        resume_params,
    )
    best_params = best_trial(search.random(n_trials)).settings
    scores = publish_scores(
        workspace,
        Lasso(**best_params).fit(data).transform(with_label(films, "identity")),
        "identity",
    )
    run_metadata = {"n_kept": len(selected), **best_params}
    return scores.select(
        *KEYS,
        "revenue",
        *[F.lit(value).alias(name) for name, value in run_metadata.items()],
    )


def _compute_feature_importance(model: LinearModel, data: DataFrame) -> DataFrame:
    scored = model.transform(data).withColumn("entries", vector_to_map("features"))
    return linear_importance(scored, weight_table(data.sparkSession, model.weights))
