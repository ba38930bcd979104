"""Gradient-boosted tree jobs on the film features: baseline, hyperparameter tuning and feature selection.

Default trial counts are sized for a smoke test; each docstring gives the count for a full run. `recipe`
selects the feature table, and `full_spaces` uses the built-in full search spaces instead of `search_spaces`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.jobs import job
from reelcast.learning.boosting import Booster, cross_validate_stages, get_used_features
from reelcast.learning.importance import helpful_features, model_importance
from reelcast.learning.search import (
    HyperparamSearch,
    Hyperparams,
    SearchSpace,
    StagedParam,
    Trial,
    best_trial,
)
from reelcast.learning.validation import cross_validate, prepare_training_data
from reelcast.operators.feature_table import FeatureTable
from reelcast.operators.splits import contiguous_folds
from reelcast.plans.features import load_or_build_features, build_resume_params
from reelcast.plans.films import KEYS, filter_labelled, publish_scores, with_label
from reelcast.plans.searches import read_space
from reelcast.plans.splits import with_stratified_folds
from reelcast.runtime import run_concurrently, create_local_dataframe
from reelcast.sources.tables import BOOSTER_PARAM_FIELDS, to_ddl, read_table
from reelcast.sources.workspace import Workspace

# Cross-validation folds per learner.
TUNING_FOLDS = {"boost_a": 10, "boost_b": 8, "boost_c": 8}


def build_booster_search(
    train_df: DataFrame, space: SearchSpace, workspace: Workspace, resume_params: dict
) -> HyperparamSearch:
    """Build a search that scores boosted trees by MSE across the `resume_params["k"]` folds in the `fold` column.

    Candidates that differ only in tree count reuse the models fitted for the largest count.
    """

    def score(params: Hyperparams) -> list[float]:
        return cross_validate(
            Booster.from_settings(params), train_df, resume_params["k"]
        )

    def score_stages(
        max_trees_params: Hyperparams, tree_counts: list[int]
    ) -> list[list[float]]:
        return cross_validate_stages(
            Booster.from_settings(max_trees_params),
            train_df,
            resume_params["k"],
            tree_counts,
        )

    return HyperparamSearch(
        space,
        score,
        workspace,
        resume_params,
        stages=StagedParam("n_trees", score_stages),
    )


def assign_contiguous_folds(df: DataFrame, k: int) -> DataFrame:
    """Prepare training data with a `fold` column assigned in id order."""
    return prepare_training_data(df.withColumn("fold", contiguous_folds(df, k)))


@job
def default_booster_predict(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit untuned boosted trees on raw revenue and the basic features as a baseline."""
    workspace = Workspace(spark, out)
    films_df = load_or_build_features(spark, data_dir, "basic", workspace).matrix().rows
    model = Booster().fit(prepare_training_data(filter_labelled(films_df, "identity")))
    scores_df = publish_scores(
        workspace, model.transform(with_label(films_df, "identity")), "identity"
    )
    return scores_df.select(
        *KEYS,
        "revenue",
        F.lit(workspace.load("reports/training")["rmse"]).alias("train_rmse"),
    )


@job
def booster_random_search(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    learner: str = "boost_b",
    n_trials: int = 2,
    recipe: str = "log_heavy",
    full_spaces: bool = False,
) -> DataFrame:
    """Cross-validate random booster hyperparameters (400 trials in a full run), resuming from `random_search`."""
    tuning = _TuningContext(
        spark,
        data_dir,
        Workspace(spark, out),
        learner,
        TUNING_FOLDS[learner],
        recipe,
        full_spaces,
    )
    return _trial_table(spark, tuning.search("random_search").random(n_trials))


@job
def booster_tree_count_search(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    learner: str = "boost_b",
    n_draws: int = 2,
    k: int = 3,
    recipe: str = "log_heavy",
    full_spaces: bool = False,
) -> DataFrame:
    """Cross-validate random hyperparameters at every tree count in the search space, fitting only the largest.

    Each draw yields 26 trials in the default learner's full search space. Resumes from `tree_count_search`.
    """
    tuning = _TuningContext(
        spark, data_dir, Workspace(spark, out), learner, k, recipe, full_spaces
    )
    return _trial_table(
        spark, tuning.search("tree_count_search").at_every_stage(n_draws)
    )


@job
def adaptive_booster_search(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    learner: str = "boost_a",
    n_trials: int = 6,
    n_random: int = 2,
    k: int = 3,
    recipe: str = "log_heavy",
    full_spaces: bool = False,
) -> DataFrame:
    """Tune boosted trees with an adaptive search that proposes candidates based on earlier trial losses.

    The first `n_random` trials are random; the rest are flagged as `proposed`. A full run uses
    thousands of trials, `n_random=20` and `k=10`. Resumes from `adaptive_search`.
    """
    search = _TuningContext(
        spark, data_dir, Workspace(spark, out), learner, k, recipe, full_spaces
    ).search("adaptive_search")
    return _trial_table(spark, search.adaptive(n_trials, n_random)).withColumn(
        "proposed", F.col("trial") >= n_random
    )


@job
def tune_booster_predict(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    learner: str = "boost_a",
    n_trials: int = 2,
    n_random: int | None = None,
    recipe: str = "log_heavy",
    full_spaces: bool = False,
) -> DataFrame:
    """Tune boosted trees on log revenue (700 trials in a full run), refit the best model and predict.

    If `n_random` is set, only that many trials are random and the rest use adaptive search.
    Saves the learner's `search`, the refitted `model` and the prediction file.
    """
    workspace = Workspace(spark, out)
    tuning = _TuningContext(
        spark, data_dir, workspace, learner, TUNING_FOLDS[learner], recipe, full_spaces
    )
    best = best_trial(
        tuning.search(f"{learner}/search").adaptive(
            n_trials, n_trials if n_random is None else n_random
        )
    )
    model = Booster.from_settings(best.settings).fit(tuning.data)
    predictions_df = model.transform(with_label(tuning.films))
    scores_df, _ = run_concurrently(
        spark,
        lambda: publish_scores(workspace, predictions_df),
        lambda: workspace.save_model("model", model),
    )
    return scores_df.select(*KEYS, "revenue", F.lit(best.loss).alias("cv_mse"))


@job
def permutation_select_boosted(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Select features by boosted tree permutation importance and save the reduced table as `features_kept`."""
    workspace = Workspace(spark, out)
    features = load_or_build_features(spark, data_dir, "log_heavy", workspace)
    matrix = features.matrix()
    train_df = prepare_training_data(filter_labelled(matrix.rows))
    model = Booster().fit(train_df)
    used_indices = get_used_features(model)
    importances = {
        row.feature_no: row[1:]
        for row in model_importance(model, train_df, used_indices).collect()
    }
    rows = [
        (name, index in used_indices, *importances.get(index, (0.0, 0.0)))
        for index, name in enumerate(matrix.names)
    ]
    features.keep([name for name, _, importance, _ in rows if importance > 0]).save(
        workspace.child("features_kept")
    )
    report_df = create_local_dataframe(
        spark,
        rows,
        "feature string, used boolean, importance double, importance_std double",
    )
    return report_df.withColumn("kept", F.col("importance") > 0)


@job
def select_tune_predict(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    n_trials: int = 1,
    k: int = 25,
    full_spaces: bool = False,
) -> DataFrame:
    """Select features, tune boosted trees and predict, once on raw revenue and once on log revenue.

    The log pass starts from the features selected by the raw pass. Each saves its search (700 trials
    in a full run), report and prediction file, under `raw` or `log`.
    """
    workspace = Workspace(spark, out)
    space = read_space(spark, data_dir, "boost_b", full_spaces)
    basic_features = load_or_build_features(spark, data_dir, "basic", workspace)
    # log(0) is undefined, so treat zero revenue as null to train both passes on the same films.
    cleaned_features = replace(
        basic_features,
        rows=basic_features.rows.withColumn("revenue", F.nullifzero("revenue")),
    )
    selected_features = _select_features(cleaned_features, "identity")

    def tune_and_predict(name: str, features: FeatureTable, scale: str) -> DataFrame:
        run_workspace = workspace.child(name)
        matrix = features.matrix()
        run_workspace.save("kept_features", matrix.names)
        train_df = prepare_training_data(
            with_stratified_folds(filter_labelled(matrix.rows, scale), k)
        )
        search = build_booster_search(
            train_df,
            space,
            run_workspace.child("search"),
            build_resume_params(workspace, "basic", k=k),
        )
        best = best_trial(search.random(n_trials))
        predictions_df = (
            Booster.from_settings(best.settings)
            .fit(train_df)
            .transform(with_label(matrix.rows, scale))
        )
        n_selected = F.lit(len(matrix.names)).alias(f"n_kept_{name}")
        return publish_scores(run_workspace, predictions_df, scale).select(
            *KEYS, F.col("revenue").alias(f"revenue_{name}"), n_selected
        )

    raw_scores_df, log_scores_df = run_concurrently(
        spark,
        lambda: tune_and_predict("raw", selected_features, "identity"),
        lambda: tune_and_predict(
            "log", _select_features(selected_features, "ln"), "ln"
        ),
    )
    return raw_scores_df.join(log_scores_df, list(KEYS)).select(
        *KEYS, "revenue_raw", "revenue_log", "n_kept_raw", "n_kept_log"
    )


def _select_features(features: FeatureTable, scale: str) -> FeatureTable:
    matrix = features.matrix()
    train_df = prepare_training_data(filter_labelled(matrix.rows, scale))
    model = Booster().fit(train_df)
    return features.keep(
        helpful_features(
            model_importance(model, train_df, get_used_features(model)), matrix.names
        )
    )


class _TuningContext:
    """Tuning inputs: a learner's search space, a recipe's film features, and the labelled `data` in `k` folds."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        workspace: Workspace,
        learner: str,
        k: int,
        recipe: str,
        full_spaces: bool,
    ):
        # Folds depend only on the ids, so they can be computed while the features are built.
        self.films, fold, self._space = run_concurrently(
            spark,
            lambda: load_or_build_features(spark, data_dir, recipe, workspace)
            .matrix()
            .rows,
            lambda: contiguous_folds(
                filter_labelled(read_table(spark, data_dir, "films_train")), k
            ),
            lambda: read_space(spark, data_dir, learner, full_spaces),
        )
        self.data = prepare_training_data(
            filter_labelled(self.films).withColumn("fold", fold)
        )
        self._workspace = workspace
        self._terms = build_resume_params(workspace, recipe, k=k)

    def search(self, name: str) -> HyperparamSearch:
        """Build a search that saves its trial history under `name`."""
        return build_booster_search(
            self.data, self._space, self._workspace.child(name), self._terms
        )


def _trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    best = best_trial(trials)
    param_fields = BOOSTER_PARAM_FIELDS | {
        name: "double" for name in best.settings if name not in BOOSTER_PARAM_FIELDS
    }
    rows = [
        (t.number, *map(t.settings.get, param_fields), t.fold_losses, t.loss, t is best)
        for t in trials
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"trial int, {to_ddl(param_fields)}, fold_mse array<double>, loss double, is_best boolean",
    )
