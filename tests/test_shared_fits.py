"""Test that search candidates differing only in tree count reuse the same fitted models."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from reelcast.learning.boosting import Booster
from reelcast.learning.search import HyperparamSearch, StagedParam
from reelcast.learning.validation import prepare_training_data
from reelcast.operators.vectors import assemble
from reelcast.plans.boosting import build_booster_search
from reelcast.sources.workspace import Workspace
from tests.compare import to_pandas


def test_staged_search_gives_same_losses_with_fewer_fits(spark, monkeypatch):
    input_df = spark.range(300).selectExpr(
        "id", "int(id % 2) as fold", "sin(id) as a", "cos(3 * id) as b"
    )
    train_df = prepare_training_data(
        assemble(input_df.selectExpr("*", "a * b + a as label"), ["a", "b"])
    )
    space = {"n_trees": [1, 2, 4], "subsample": [0.7], "colsample": [0.5]}
    fitted_tree_counts = []
    original_fit = Booster.fit
    monkeypatch.setattr(
        Booster,
        "fit",
        lambda booster, df: fitted_tree_counts.append(booster.n_trees)
        or original_fit(booster, df),
    )

    search = build_booster_search(train_df, space, Workspace(spark), {"k": 3})
    staged = search.random(3)
    assert fitted_tree_counts == [4, 4]
    unstaged = replace(search, stages=None, workspace=Workspace(spark)).random(3)
    assert [trial.settings for trial in staged] == [
        trial.settings for trial in unstaged
    ]
    np.testing.assert_allclose(
        [trial.fold_losses for trial in staged],
        [trial.fold_losses for trial in unstaged],
    )


def test_extended_search_scores_only_new_candidates(spark):
    scored = []

    def score_stages(settings: dict, values: list[int]) -> list[list[float]]:
        assert settings["size"] == max(values)
        scored.extend((settings["kind"], value) for value in values)
        return [[10.0 * settings["kind"] + value] for value in values]

    space = {"size": [3, 1, 2], "kind": [1, 2]}
    search = HyperparamSearch(
        space,
        lambda settings: score_stages(settings, [settings["size"]])[0],
        Workspace(spark),
    )
    search = replace(search, stages=StagedParam("size", score_stages))
    initial_trials = search.random(3)
    extended_trials = search.random(6)
    assert (
        extended_trials[:3] == initial_trials and len(scored) == len(set(scored)) == 6
    )
    assert all(
        trial.loss == 10 * trial.settings["kind"] + trial.settings["size"]
        for trial in extended_trials
    )


@pytest.mark.job("booster_tree_count_search", features="log_heavy")
def test_each_candidate_is_scored_at_every_tree_count(result, tables):
    trials = to_pandas(result)
    (tree_counts,) = [
        sorted(set(row["n_trees"]))
        for row in tables["search_spaces"]
        if row["learner"] == "boost_b"
    ]
    assert trials.n_trees.tolist() == 2 * tree_counts and trials.trial.tolist() == list(
        range(len(trials))
    )
    assert (
        len(
            trials.drop_duplicates(
                [
                    "learning_rate",
                    "max_depth",
                    "subsample",
                    "colsample",
                    "min_leaf_rows",
                ]
            )
        )
        == 2
    )
    assert (
        trials.loss.is_unique
        and trials[trials.is_best].loss.item() == trials.loss.min()
    )
