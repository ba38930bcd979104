"""Hash-bucketed tables for streaming upserts, where each micro-batch rewrites only the affected buckets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.runtime import checkpoint
from reelcast.sources.workspace import Workspace


@dataclass(frozen=True)
class BucketedTable:
    """A workspace table partitioned by a `bucket` column derived from the hash of `key`."""

    workspace: Workspace
    name: str
    key: str

    def create(self, df: DataFrame, n_buckets: int) -> None:
        """Create the table from `df`. The number of buckets is fixed at creation."""
        self.workspace.save(f"layouts/{self.name}", {"n_buckets": n_buckets})
        self.workspace.write(
            self.name, self._with_bucket(df).hint("rebalance", "bucket"), "bucket"
        )

    def read(self) -> DataFrame:
        """Read the table, first completing any merge that was interrupted by a crash."""
        self.workspace.finish_replacing(self.name)
        return self.workspace.read(self.name)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected buckets with `merge_fn(existing_df, updates_df)`. Other buckets aren't read.

        `merge_fn` must preserve every key and be idempotent when the same updates are replayed.
        """
        updates_df = checkpoint(updates_df)
        affected_buckets = [
            row.bucket
            for row in self._with_bucket(updates_df)
            .select("bucket")
            .distinct()
            .collect()
        ]
        if affected_buckets:
            merged_df = merge_fn(
                self.read()
                .where(F.col("bucket").isin(affected_buckets))
                .drop("bucket"),
                updates_df,
            )
            bucketed_df = self._with_bucket(merged_df).hint("rebalance", "bucket")
            self.workspace.replace_partitions(self.name, bucketed_df, "bucket")

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        n_buckets = self.workspace.load(f"layouts/{self.name}")["n_buckets"]
        return df.withColumn(
            "bucket", F.pmod(F.xxhash64(self.key), F.lit(n_buckets)).cast("int")
        )
