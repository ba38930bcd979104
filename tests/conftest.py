"""Shared fixtures for the Spark session, test tables and job results."""

from __future__ import annotations

import inspect
import os
import shutil
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from reelcast.jobs import all_jobs
from reelcast.plans.features import load_or_build_features
from reelcast.runtime import create_local_session
from reelcast.sources.tables import TABLE_SCHEMAS
from reelcast.sources.workspace import Workspace
from tests.tables import EDGE_CASE_ROWS, supplied_data_dir, read_rows, write_tables

MAX_CONCURRENT_JOBS = 5


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the jobs on this folder of tables instead of the usual ones",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        # AQE would otherwise coalesce small shuffles into one partition and hide partition-boundary bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = create_local_session(min(8, os.cpu_count()), "6g", **config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    """Return a directory of sf0.01 tables with edge-case rows added and tree counts and depths reduced."""
    if custom_dir := request.config.getoption("--tables"):
        return custom_dir
    source_dir = supplied_data_dir("sf0.01")
    rows = {
        name: read_rows(source_dir, name) + EDGE_CASE_ROWS.get(name, [])
        for name in TABLE_SCHEMAS
    }
    for space in rows["search_spaces"]:
        space["n_trees"] = [count // 4 for count in space["n_trees"]]
        space["max_depth"] = [min(depth, 3) for depth in space["max_depth"]]
    return write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture(scope="session")
def tables(data_dir) -> dict[str, list[dict]]:
    """Load the tables in `data_dir` as Python rows for the reference implementations."""
    return {name: read_rows(data_dir, name) for name in TABLE_SCHEMAS}


class JobResult(NamedTuple):
    """A job's output, materialised in memory, and the workspace it wrote to."""

    result: DataFrame
    workspace: Workspace


@pytest.fixture(scope="session")
def feature_store(spark, tmp_path_factory) -> Workspace:
    """Return a workspace shared by all model jobs, so each feature table is built only once."""
    return Workspace(spark, tmp_path_factory.mktemp("features"))


@pytest.fixture(scope="module")
def outcomes(
    request, spark, data_dir, feature_store, tmp_path_factory
) -> dict[str, Future]:
    """Run the jobs named in the markers of this module's selected tests, concurrently to save time."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    marks = {
        _case_key(mark): mark
        for item in module_items
        for mark in item.iter_markers("job")
    }
    jobs = all_jobs()

    def run_job(mark: pytest.Mark, out: Path) -> JobResult:
        job = jobs[mark.args[0]]
        options = dict(mark.kwargs)
        for recipe in options.pop("features", "").split():
            shutil.copytree(
                f"{feature_store.root}/features_{recipe}", out / f"features_{recipe}"
            )
        result = job(
            spark,
            data_dir,
            **options,
            **{"out": out} if "out" in inspect.signature(job).parameters else {},
        )
        return JobResult(
            spark.createDataFrame(result.toArrow(), result.schema),
            Workspace(spark, out),
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        recipes = {
            recipe
            for mark in marks.values()
            for recipe in mark.kwargs.get("features", "").split()
        }
        list(
            pool.map(
                lambda recipe: load_or_build_features(
                    spark, data_dir, recipe, feature_store
                ),
                recipes,
            )
        )
        return {
            case: pool.submit(run_job, mark, tmp_path_factory.mktemp(mark.args[0]))
            for case, mark in marks.items()
        }


def _case_key(mark: pytest.Mark) -> str:
    return f"{mark.args[0]} {mark.kwargs}"


@pytest.fixture
def result(request, outcomes) -> DataFrame:
    """Return the result of the job named in the test's `job` marker."""
    return outcomes[_case_key(request.node.get_closest_marker("job"))].result().result


@pytest.fixture
def workspace(request, outcomes) -> Workspace:
    """Return the workspace of the job named in the test's `job` marker."""
    return (
        outcomes[_case_key(request.node.get_closest_marker("job"))].result().workspace
    )
