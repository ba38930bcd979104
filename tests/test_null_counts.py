"""Test null counts collected while writing a feature table."""

from __future__ import annotations

from math import inf, nan

import pytest

from reelcast.operators.profiling import NullCounter
from reelcast.runtime import create_local_dataframe
from reelcast.sources.workspace import Workspace
from tests.compare import run_sql


def test_counts_nulls_in_single_pass_without_adding_columns(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [(1, nan, ""), (2, inf, None), (3, None, "x"), (4, 0.0, "y")]
    df = create_local_dataframe(spark, rows, "id int, x double, t string")
    counter = NullCounter(["x", "t", "later"])
    filled_df = (
        counter.mark(df.mapInArrow(count_rows, df.schema))
        .fillna("filled")
        .selectExpr("*", "nullif(id, 2) as later")
    )
    assert Workspace(spark).write(
        "ids", counter.observe(counter.mark(filled_df), "id")
    ).columns == ["id"]
    assert counter.counts() == {"x": 3, "t": 1, "later": 1}
    assert rows_read.value == 4


@pytest.mark.job("features_log_light")
def test_feature_job_null_counts_match_null_profile(workspace, data_dir):
    columns, profile = run_sql(data_dir, "null_profile")
    expected = {row[0]: row[columns.index("n_missing")] for row in profile}
    assert workspace.load("features_log_light/reports/null_counts") == expected
