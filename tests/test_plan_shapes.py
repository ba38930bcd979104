"""Test the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from reelcast.jobs import all_jobs


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job_name: str) -> str:
        all_jobs()[job_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    "name",
    ["top_list_items", "list_sizes", "films_still_missing", "mean_revenue_by_item"],
)
def test_lists_are_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert (
        plan.count("regexp_replace(cast_list")
        + plan.count("regexp_replace(coalesce(cast_list")
        == 1
    )
    assert "Python" not in plan
    assert "overview" not in get_scanned_columns(plan)


def test_top_items_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 40, Partial", plan_of("top_list_items"))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("contiguous_folds", {"id"}),
        ("stratified_folds", {"id", "revenue"}),
        ("release_date_parts", {"id", "release_date"}),
        ("min_max_scale", {"id", "budget", "popularity", "runtime"}),
    ],
)
def test_fitted_transforms_do_not_shuffle(plan_of, name, columns):
    plan = plan_of(name)
    assert "Exchange" not in plan
    assert get_scanned_columns(plan) == columns
