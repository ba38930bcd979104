"""Spark session setup and shared execution helpers."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SEED = 42
CONCURRENT_JOBS = 8

_checkpoint_setup_lock = threading.Lock()
_worker_setup_lock = threading.Lock()
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def create_local_session(cores: int, memory: str = "8g", **config: str) -> SparkSession:
    """Start a local-mode session sized for `cores`; on a cluster, use spark-submit instead."""
    settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.maxConcurrentOutputFileWriters": "2",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Tuning runs thousands of tiny jobs; the settings below reduce per-job overhead.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.broadcast.blockSize": "256k",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        **config,
    }
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("reelcast")
        .config(map=settings)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="reelcast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def ship_package_to_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per application, so they don't need it installed."""
    sc = spark.sparkContext
    with _worker_setup_lock:
        if sc in _contexts_with_package:
            return
        zip_path = f"{get_shared_folder(spark)}/reelcast-{uuid.uuid4().hex}.zip"
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(zip_path)
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(_zip_package())
        finally:
            stream.close()
        sc.addPyFile(fs.makeQualified(hadoop_path).toString())
        _contexts_with_package.add(sc)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    folders = [(__package__, resources.files(__package__))]
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{name}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep `df` cached inside the block. Lost partitions are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def ensure_parallelism(
    df: DataFrame, partition_keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Repartition `df` so expensive row operations use every core. Skips the shuffle if it has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, *partition_keys)
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    max_workers: int = CONCURRENT_JOBS,
) -> list:
    """Apply a function that runs Spark actions to each item in a thread pool, returning results in input order."""
    inherit_properties = inheritable_thread_target(spark)
    pool = ThreadPoolExecutor(max_workers)
    try:
        return [
            future.result()
            for future in [
                pool.submit(inherit_properties(action), item) for item in items
            ]
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda task: task(), tasks)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data (fitted state, reports) without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising `ValueError` rather than truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows
