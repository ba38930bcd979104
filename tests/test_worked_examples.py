"""Tests that run jobs on small synthetic tables and compare the output with hand-computed results."""

from __future__ import annotations

from datetime import date
from math import exp, inf, log, nan, pi, sqrt

import pytest

from reelcast.plans.encodings import text_lengths
from reelcast.sources.tables import BOOSTER_PARAM_FIELDS
from tests.brute_force import LIST_COLUMNS
from tests.compare import assert_same_rows, parametrize_jobs
from tests.tables import may_timestamp, format_name_list, write_tables

EMPTY_LISTS = dict.fromkeys(LIST_COLUMNS, "[]")
FILMS = [
    {
        "id": 1,
        "imdb_id": "a",
        "budget": 10,
        "revenue": 1,
        "release_date": "2/20/15",
        "keywords": format_name_list("x", "x", "y"),
    },
    {
        "id": 2,
        "imdb_id": "a",
        "budget": 10,
        "revenue": 3,
        "release_date": "2015/3/1",
        "keywords": format_name_list("y"),
    },
    {
        "id": 3,
        "imdb_id": "b",
        "budget": -2,
        "runtime": nan,
        "keywords": "[{'cut",
        "status": "Released",
    },
]
TRIALS = [(1, 1, 0, 4.0, 2), (3, 1, 0, 2.0, 1), (2, 1, 1, 2.0, 1), (4, 2, 0, inf, 1)]
TABLES = {
    "films_train": [EMPTY_LISTS | film for film in FILMS],
    "films_test": [
        EMPTY_LISTS
        | {
            "id": 4,
            "release_date": "12/1/2015",
            "keywords": format_name_list("Z", "y"),
            "status": "New",
        }
    ],
    "ratings_train": [
        {"imdb_id": imdb_id, "rating": rating}
        for imdb_id, rating in zip("aaabc", [nan, None, 5.0, 5.0, 5.0])
    ],
    "ratings_test": [{"imdb_id": None}],
    "search_spaces": [
        {
            "learner": "boost_a",
            "learning_rate": [0.1, 0.2],
            "n_trees": [5],
            "max_depth": [3],
        }
    ],
    "search_trials": [
        {
            "trial_id": trial_id,
            "search_id": search_id,
            "learner": "boost_a",
            "picks": dict.fromkeys(BOOSTER_PARAM_FIELDS)
            | {"learning_rate": choice_index, "n_trees": choice_index},
            "loss": loss,
            "finished_at": may_timestamp(day),
        }
        for trial_id, search_id, choice_index, loss, day in TRIALS * 2
    ],
    "stacked_scores": [
        {
            "id": 1,
            "split": "train",
            "revenue": 0,
            "pred_a": 1.0,
            "pred_b": -2.0,
            "pred_c": -1.0,
        },
        {
            "id": 2,
            "split": "train",
            "revenue": 0,
            "pred_a": 9.0,
            "pred_b": nan,
            "pred_c": 9.0,
        },
        {
            "id": 3,
            "split": "test",
            "pred_a": log(2),
            "pred_b": log(4),
            "pred_c": log(16),
        },
        {"id": 4, "split": "test", "pred_a": 1.0, "pred_b": 1.0},
    ],
}
EXPECTED_ROWS = {
    "ratings_key_audit": [("train", "a", 2, 3, 2, 4), ("train", "c", 0, 1, 1, 0)],
    "impute_means": [
        ("train", 1, 10.0, None, None, None, 5.0, None, 1),
        ("train", 2, 10.0, None, None, None, 5.0, None, 1),
        ("train", 3, -2.0, None, None, None, 5.0, None, 0),
        ("test", 4, 6.0, None, None, None, 5.0, None, 2),
    ],
    "impute_modes": [
        (
            "train",
            1,
            None,
            "2/20/15",
            *["[]"] * 4,
            format_name_list("x", "x", "y"),
            "[]",
            "[]",
            0,
        ),
        (
            "train",
            2,
            None,
            "2015/3/1",
            *["[]"] * 4,
            format_name_list("y"),
            "[]",
            "[]",
            0,
        ),
        ("train", 3, None, "12/1/2015", *["[]"] * 4, "[{'cut", "[]", "[]", 1),
        (
            "test",
            4,
            None,
            "12/1/2015",
            *["[]"] * 4,
            format_name_list("Z", "y"),
            "[]",
            "[]",
            0,
        ),
    ],
    "parse_mixed_dates": [
        ("train", 1, "month_first", date(2015, 2, 20)),
        ("train", 2, "year_first", date(2015, 3, 1)),
        ("train", 3, "null", None),
        ("test", 4, "month_first", date(2015, 12, 1)),
    ],
    "films_still_missing": [
        ("train", 2, ["release_date"]),
        ("train", 3, ["budget", "keywords"]),
    ],
    "list_vocabulary": [
        ("keywords", "Z", 1, 1, 1),
        ("keywords", "x", 2, 2, 1),
        ("keywords", "y", 3, 3, 3),
    ],
    "calendar_one_hot": [
        ("train", 1, "15", [1, 0], [0, 1] + [0] * 10),
        ("train", 2, None, [0, 0], [0] * 12),
        ("train", 3, "2015", [0, 1], [0] * 11 + [1]),
        ("test", 4, "2015", [0, 1], [0] * 11 + [1]),
    ],
    "mean_revenue_by_value": [("budget", 10.0, 2, 2.0)],
    "mean_revenue_by_item": [
        ("keywords", "x", 1, 1.0, log(2)),
        ("keywords", "y", 2, 2.0, 1.5 * log(2)),
    ],
    "best_trial_per_search": [
        (1, 3, 0, 2, "boost_a", 2.0, 0.2, *[None] * 5),
        (2, 1, 1, *[None] * 9),
    ],
    "loss_by_setting": [
        ("boost_a", "learning_rate", 0.1, 2, 3.0, 2.0),
        ("boost_a", "learning_rate", 0.2, 1, 2.0, 2.0),
        ("boost_a", "n_trees", 5.0, 2, 3.0, 2.0),
    ],
    "compare_blend_weights": [
        ("blend_60", 1, 0.0, 0.0, 1),
        ("blend_80", 1, 0.5, exp(0.5) - 1, 2),
        ("a", 1, 1.0, exp(1) - 1, 3),
        ("c", 1, 1.0, 1 - exp(-1), 4),
        ("b", 1, 2.0, 1 - exp(-2), 5),
    ],
    "blend_stored_scores": [(3, 2**1.4 - 1, 0.8 + 0.3 + 1.5), (4, None, None)],
    "stream_fit_statistics": [
        ("budget", 3, 0, 6.0, -2.0, 10.0, -sqrt(3)),
        ("popularity", 0, 3, *[None] * 4),
        ("runtime", 0, 3, *[None] * 4),
        ("revenue", 2, 1, 2.0, 1.0, 3.0, None),
    ],
    "stream_top_items": [("keywords", "x", 1, 2), ("keywords", "y", 2, 2)],
    "stream_search_progress": [
        (1, may_timestamp(1).date(), 2, 0, 2.0, 2, 2.0),
        (1, may_timestamp(2).date(), 1, 0, 4.0, 1, 2.0),
        (2, may_timestamp(1).date(), 1, 1, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@parametrize_jobs(EXPECTED_ROWS)
def test_job_returns_expected_rows(name, result):
    assert_same_rows(result, EXPECTED_ROWS[name])


@pytest.mark.job("blend_stored_scores", weights=[0, 0.5, 0.5])
def test_blend_with_custom_weights(result):
    assert_same_rows(result, [(3, 7.0, 9.0), (4, None, None)])


@pytest.mark.job("multi_hot_top_items")
def test_multi_hot_indicators_are_ordered_by_frequency_rank(result):
    actual_df = result.where("column_name = 'keywords'").select(
        "id", "hot", "n_records"
    )
    assert_same_rows(
        actual_df,
        [(1, [1, 1, 0], 3), (2, [1, 0, 0], 1), (3, [0, 0, 0], 0), (4, [1, 0, 1], 2)],
    )


@pytest.mark.job("one_hot_categories")
def test_one_hot_ignores_categories_unseen_in_training(result):
    common_features = {
        "belongs_to_collection=null": 1,
        "homepage=null": 3,
        "original_language=null": 5,
        "poster_path=null": 7,
    }
    expected = [
        (film_id, name, index, 1.0)
        for film_id in (3, 4)
        for name, index in common_features.items()
    ]
    expected += [
        (3, "budget", 2, -2.0),
        (3, "imdb_id=not null", 4, 1.0),
        (3, "status=Released", 9, 1.0),
    ]
    assert_same_rows(result.where("id >= 3").drop("split"), expected)


@pytest.mark.job("revenue_density")
def test_kernel_density_of_two_values_at_first_grid_point(result):
    bandwidth = sqrt(2) * 2**-0.2
    density = (exp(-(3**2) / 2) + exp(-((3 + 2 / bandwidth) ** 2) / 2)) / (
        2 * bandwidth * sqrt(2 * pi)
    )
    first_point_df = result.where("transform = 'identity' and point = 0")
    assert_same_rows(
        first_point_df, [("identity", 0, 1 - 3 * bandwidth, bandwidth, density)]
    )
    assert result.count() == 500


def test_text_lengths_count_code_points_and_split_on_single_spaces(spark, tmp_path):
    film = {
        "id": 1,
        "title": "a  b",
        "original_title": "\U0001f3ac e\u0301",
        "tagline": "",
    }
    data_dir = write_tables(tmp_path, films_train=[film], films_test=[])
    assert_same_rows(
        text_lengths(spark, data_dir), [("train", 1, 4, 3, 4, 2, 0, 0, 0, 0)]
    )
