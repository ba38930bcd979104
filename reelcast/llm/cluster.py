"""Cluster utilities for the text operators: a shared scratch directory and shard sizing."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from reelcast.runtime import get_shared_folder

LOW_FOOTPRINT_CONF = {
    # Delete an action's shuffle files when it finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, since Spark and the Python worker each buffer several at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Work that would fill the disks runs in sequential waves. Each wave must be large enough to keep the
# cluster busy, and the number of waves is capped because each one launches additional jobs.
PIECES_PER_WAVE = 100
MAX_WAVES = 6

_lock = threading.Lock()


class ScratchDir:
    """A fresh folder below `spark.checkpoint.dir` for tables that must outlive any executor."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.root = self._files.makeQualified(self._path(self.root)).toString()
        self._tables: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a Parquet table, release its shuffle files, and return the table."""
        folder = f"{self.root}/table-{uuid.uuid4().hex}"
        with lean_actions(self.spark):
            df.write.parquet(folder, compression="zstd")
        return self._opened(folder, df)

    def store_apart(self, df: DataFrame, part: Column) -> dict[int, DataFrame]:
        """Like `store`, but partition by the integer `part` into tables that can be discarded independently."""
        folder = f"{self.root}/table-{uuid.uuid4().hex}"
        with lean_actions(self.spark):
            df.withColumn("_part", part).write.parquet(
                folder, partitionBy="_part", compression="zstd"
            )
        partition_dirs = [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(f"{folder}/_part=*"))
        ]
        return {
            int(name.removeprefix("_part=")): self._opened(f"{folder}/{name}", df)
            for name in partition_dirs
        }

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`, which must not be read again. Other tables are ignored."""
        for table, folder in self._tables:
            if any(table is target for target in tables):
                self._files.delete(self._path(folder), True)

    def _opened(self, folder: str, source_df: DataFrame) -> DataFrame:
        table = self.spark.read.schema(source_df.schema).parquet(folder)
        self._tables.append((table, folder))
        return table


@contextmanager
def lean_actions(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `LOW_FOOTPRINT_CONF`, without overriding keys already set on the session."""
    with _lock:
        unset_keys = [
            key for key in LOW_FOOTPRINT_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, LOW_FOOTPRINT_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shard_count(spark: SparkSession, amount: int, per_shard: int) -> int:
    """Return the shard count that keeps the average shard size within `per_shard`, with at least one per core."""
    return max(math.ceil(amount / per_shard), spark.sparkContext.defaultParallelism)


def wave_count(n_work_units: int) -> int:
    """Return the number of waves in which to process `n_work_units` shards or bundles."""
    return min(math.ceil(n_work_units / PIECES_PER_WAVE), MAX_WAVES)
