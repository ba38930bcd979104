"""Saving self-contained stacking and blending ensembles, and scoring raw, unseen films from the saved artifacts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.jobs import job
from reelcast.learning.ensembles import tune_meta_model
from reelcast.learning.linear import META_LASSO_SEARCH_SPACE, LinearModel
from reelcast.learning.packaged import Ensemble
from reelcast.learning.search import random_candidates
from reelcast.learning.validation import prepare_training_data
from reelcast.operators.recipe import FeatureRecipe
from reelcast.plans.ensembles import fit_each, saved_boosters, store_stacked
from reelcast.plans.features import RECIPES
from reelcast.plans.films import (
    filter_labelled,
    read_films,
    read_ratings,
    write_predictions,
)
from reelcast.plans.scores import (
    BLEND_WEIGHTS,
    PREDICTIONS,
    blend_weights,
    compute_meta_fold_moments,
)
from reelcast.runtime import run_concurrently, map_concurrently
from reelcast.sources.tables import fingerprint_table_files
from reelcast.sources.workspace import Workspace

METHODS = ("blend", "stack")
TRAINING_TABLES = ("films_train", "ratings_train", "search_spaces", "search_trials")


@job
def score_with_saved_ensemble(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    ensembles: str | None = None,
    weights: Sequence[float] = BLEND_WEIGHTS,
    k: int = 2,
    n_meta_trials: int = 600,
    recipe: str = "log_heavy",
) -> DataFrame:
    """Save blending and stacking ensembles, reload them, and predict revenue for the raw test films.

    They are saved as `ensembles/blend` and `ensembles/stack`. Pass an existing `ensembles` directory
    to skip training; the input then needs only `films_test` and `ratings_test`.
    Each method's scores and prediction file are written to a directory named after the method.
    """
    workspace = Workspace(spark, out)
    options = {
        "weights": weights,
        "k": k,
        "n_meta_trials": n_meta_trials,
        "recipe": recipe,
    }
    model_store = (
        Workspace(spark, ensembles)
        if ensembles
        else load_or_fit_ensembles(workspace, data_dir, **options)
    )
    films = read_films(spark, data_dir, ["test"])
    ratings = read_ratings(spark, data_dir, ["test"])

    def score_with_ensemble(method: str) -> DataFrame:
        ensemble = Ensemble.load(spark, model_store.location(method))
        method_workspace = workspace.child(method)
        scored = ensemble.predict(films, ratings.join_to).select(
            F.lit(method).alias("method"),
            "id",
            *ensemble.bases,
            F.lit(ensemble.combiner.weights.tolist()).alias("weights"),
            F.lit(ensemble.combiner.intercept).alias("intercept"),
            F.col("value").alias("revenue"),
        )
        saved_scores = method_workspace.write("scores", scored)
        write_predictions(method_workspace, saved_scores)
        return saved_scores

    return reduce(
        DataFrame.union, map_concurrently(spark, score_with_ensemble, METHODS)
    )


def load_or_fit_ensembles(workspace: Workspace, data_dir: str, **options) -> Workspace:
    """Return the `ensembles` workspace, fitting and saving the models unless already saved for the same inputs."""
    model_store = workspace.child("ensembles")

    def fit_and_save() -> None:
        ensembles = fit_ensembles(workspace, data_dir, **options)
        map_concurrently(
            workspace.spark,
            lambda method: ensembles[method].save(model_store, method),
            METHODS,
        )

    inputs = options | {
        "files": fingerprint_table_files(workspace.spark, data_dir, TRAINING_TABLES)
    }
    workspace.once("ensembles", inputs, fit_and_save)
    return model_store


def fit_ensembles(
    workspace: Workspace,
    data_dir: str,
    weights: Sequence[float] = BLEND_WEIGHTS,
    k: int = 2,
    n_meta_trials: int = 600,
    recipe: str = "log_heavy",
) -> Mapping[str, Ensemble]:
    """Fit the recipe and three boosters with their best saved hyperparameters, using only the training tables.

    Blending fits each booster on all labelled films and combines them with fixed `weights`. Stacking
    holds out each of `k` random folds in turn and tunes a Lasso meta-model on the out-of-fold predictions.
    """
    spark = workspace.spark
    films = read_films(spark, data_dir, ["train"])
    ratings = read_ratings(spark, data_dir, ["train"])
    (fitted_recipe, feature_table), boosters = run_concurrently(
        spark,
        lambda: FeatureRecipe(RECIPES[recipe]).fit_encode(films, ratings.join_to),
        lambda: saved_boosters(workspace, data_dir),
    )
    matrix = feature_table.matrix()

    def fit_blend() -> Ensemble:
        models = fit_each(boosters, prepare_training_data(filter_labelled(matrix.rows)))
        combiner = LinearModel(np.array(list(blend_weights(weights).values())), 0.0)
        return Ensemble(
            fitted_recipe,
            matrix.names,
            {name: [model] for name, model in models.items()},
            combiner,
        )

    def fit_stack() -> Ensemble:
        fold_models = store_stacked(matrix.rows, boosters, k, workspace)
        fold_moments = compute_meta_fold_moments(
            filter_labelled(workspace.read("stacked")), PREDICTIONS
        )
        candidates = random_candidates(META_LASSO_SEARCH_SPACE, n_meta_trials)
        combiner, best_params = tune_meta_model(
            fold_moments, candidates, workspace.child("meta_search")
        )
        workspace.report(
            "meta_model", combiner.to_document(PREDICTIONS) | {"settings": best_params}
        )
        return Ensemble(fitted_recipe, matrix.names, fold_models, combiner)

    return dict(
        zip(METHODS, run_concurrently(spark, fit_blend, fit_stack), strict=True)
    )
