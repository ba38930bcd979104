"""Helpers for comparing job results with expected output."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from reelcast.sources.tables import TABLE_SCHEMAS
from reelcast.sql import load_job_statements


def parametrize_jobs(names):
    """Parametrize a test over jobs, passing each job name as `name`."""
    return pytest.mark.parametrize(
        "name", [pytest.param(name, marks=pytest.mark.job(name)) for name in names]
    )


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_sql(data_dir: str, job_name: str) -> tuple[list[str], list[tuple]]:
    """Run a job's SQL statement in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.from_arrow(pq.read_table(f"{data_dir}/{table}.parquet")).create(
                table
            )
        cursor = connection.execute(load_job_statements()[job_name])
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match as multisets, comparing floats within a relative or absolute `tolerance`."""
    actual = sorted(
        rows_of(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def read_prediction_file(workspace) -> pd.DataFrame:
    """Read a workspace's prediction CSV output with pandas, as a consumer without Spark would."""
    parts = [
        pd.read_csv(part)
        for part in sorted(Path(workspace.location("predictions")).glob("*.csv"))
    ]
    assert all(list(part.columns) == ["id", "revenue"] for part in parts)
    return pd.concat([part for part in parts if len(part)])


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]
