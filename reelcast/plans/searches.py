"""Reading hyperparameter search spaces and saved trial histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.numeric import finite
from reelcast.jobs import job
from reelcast.learning.boosting import FULL_SEARCH_SPACES
from reelcast.learning.search import Hyperparams, SearchSpace
from reelcast.operators.table import melt
from reelcast.operators.trials import best_trials, decode_picks
from reelcast.runtime import run_concurrently
from reelcast.sources.tables import BOOSTER_PARAM_FIELDS, read_table
from reelcast.sources.workspace import Workspace


def read_space(
    spark: SparkSession, data_dir: str, learner: str, full_spaces: bool = False
) -> SearchSpace:
    """Return a learner's non-empty hyperparameter choices from `search_spaces`, or its built-in full search space."""
    if full_spaces:
        return FULL_SEARCH_SPACES[learner]
    row = (
        read_table(spark, data_dir, "search_spaces")
        .where(F.col("learner") == learner)
        .first()
    )
    if row is None:
        raise ValueError(f"search_spaces has no row for {learner}")
    choices = {
        name: [choice for choice in row[name] or [] if choice is not None]
        for name in BOOSTER_PARAM_FIELDS
    }
    return {name: values for name, values in choices.items() if values}


def load_best_settings(
    spark: SparkSession, data_dir: str, learners: Sequence[str]
) -> dict[str, Hyperparams]:
    """Load the hyperparameters that can be decoded from each learner's best saved trial."""
    trials = read_table(spark, data_dir, "search_trials").where(
        F.col("learner").isin(*learners)
    )
    decoded = decode_picks(
        best_trials(trials, ["learner"], ["picks"]),
        read_table(spark, data_dir, "search_spaces"),
    )
    params_by_learner = {
        row.learner: {name: row[name] for name in BOOSTER_PARAM_FIELDS}
        for row in decoded.collect()
    }
    return {learner: params_by_learner.get(learner, {}) for learner in learners}


@job
def best_trial_per_search(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decode the hyperparameters of each saved search's best trial.

    Writes `best_settings` along with the `trials` and `spaces` needed to interpret it.
    """
    workspace = Workspace(spark, out)
    trials, spaces = run_concurrently(
        spark,
        lambda: workspace.write(
            "trials", read_table(spark, data_dir, "search_trials").distinct()
        ),
        lambda: workspace.write("spaces", read_table(spark, data_dir, "search_spaces")),
    )
    best = decode_picks(
        best_trials(trials, ["search_id"], ["learner", "picks"]), spaces
    )
    columns = [
        "search_id",
        "n_trials",
        "n_failed",
        "trial_id",
        "learner",
        "loss",
        *BOOSTER_PARAM_FIELDS,
    ]
    return workspace.write("best_settings", best.select(*columns))


@job
def loss_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate saved trial losses by hyperparameter value, to show where a search space can be narrowed."""
    trials = read_table(spark, data_dir, "search_trials").where(
        F.isnotnull(finite("loss"))
    )
    distinct_trials = trials.select("trial_id", "learner", "picks", "loss").distinct()
    decoded = decode_picks(
        distinct_trials, read_table(spark, data_dir, "search_spaces")
    )
    param_cols = {name: F.col(name).cast("double") for name in BOOSTER_PARAM_FIELDS}
    long_df = melt(decoded, param_cols, ["learner", "loss"], "setting").where(
        "value is not null"
    )
    return long_df.groupBy("learner", "setting", "value").agg(
        F.count("*").alias("n_trials"),
        F.avg("loss").alias("mean_loss"),
        F.min("loss").alias("min_loss"),
    )
