"""Bucketed storage for tables too large to broadcast, so they can be joined without being shuffled."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators.joins import SideTable, find_hot_keys, estimate_size_bytes
from reelcast.runtime import checkpoint
from reelcast.sources.workspace import Workspace

# Target bucket size. Each join task builds a hash table from one bucket.
BUCKET_BYTES = 64 << 20
# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000
RECORDS_PER_RUN = 1024

_RUN_KEYS = ["file_name", "_run"]


@dataclass(frozen=True)
class BucketedTable:
    """A persisted table with at most one row per join key, joined with one task per bucket.

    The table is bucketed by the join key and a `_salt` column, which is 0 in every stored row.
    """

    table: DataFrame
    on: list[str]

    @classmethod
    def write(
        cls, df: DataFrame, on: Sequence[str], workspace: Workspace, name: str
    ) -> BucketedTable:
        """Write `df` with one file per bucket and open the result. `df` is read twice.

        A join runs one task per bucket, so the bucket count is at least `spark.sql.shuffle.partitions`.
        """
        spark = df.sparkSession
        bucket_keys = [*on, "_salt"]
        salted = df.withColumn("_salt", F.lit(0).cast("long"))
        target_buckets = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            math.ceil(estimate_size_bytes(df) / BUCKET_BYTES),
        )
        n_buckets = min(target_buckets, MAX_BUCKETS)
        with workspace.bundle(name) as staging, _temporary_catalog_entry(
            spark
        ) as table_name:
            writer = salted.repartition(n_buckets, *bucket_keys).write.bucketBy(
                n_buckets, *bucket_keys
            )
            writer.saveAsTable(
                table_name,
                "parquet",
                path=_resolve_absolute_path(spark, f"{staging.root}/buckets"),
            )
            staging.save(
                "layout",
                {"columns": salted.dtypes, "on": list(on), "n_buckets": n_buckets},
            )
        return cls.open(workspace, name)

    @classmethod
    def open(cls, workspace: Workspace, name: str) -> BucketedTable:
        """Open a table saved by `write` in this or an earlier Spark session."""
        spark = workspace.spark
        store = Workspace(workspace.spark, workspace.location(name))
        layout = store.load("layout")
        columns = ", ".join(
            f"`{column}` {dtype}" for column, dtype in layout["columns"]
        )
        bucket_keys = ", ".join(f"`{key}`" for key in [*layout["on"], "_salt"])
        with _temporary_catalog_entry(spark) as table_name:
            ddl = f"({columns}) USING parquet CLUSTERED BY ({bucket_keys}) INTO {layout['n_buckets']} BUCKETS"
            folder = _resolve_absolute_path(spark, f"{store.root}/buckets")
            spark.sql(
                f"CREATE TABLE {table_name} {ddl} LOCATION {{folder}}", folder=folder
            )
            return cls(spark.table(table_name), layout["on"])

    def join_to(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Left-join the table to `rows`, shuffling only `rows`.

        To avoid skew, rows with a hot key (including null) are salted by `spread_by`. This distributes them evenly
        across all buckets, where they have no match; their values come from a separate lookup of the hot keys.
        """
        value_columns = [
            name for name in self.table.columns if name not in {*self.on, "_salt"}
        ]
        hot_keys = F.broadcast(find_hot_keys(rows.groupBy(*self.on).count(), self.on))
        key_hash = F.xxhash64(*self.on)
        hot_rows = self.table.withColumn("_key", key_hash).join(
            hot_keys, "_key", "semi"
        )
        hot_lookup = SideTable(
            checkpoint(
                hot_rows.select(*self.on, F.struct(*value_columns).alias("_hot"))
            ),
            self.on,
        )
        salt = F.when(F.isnull("_salts"), 0).otherwise(
            F.xxhash64(*spread_by).bitwiseOR(1)
        )
        salted = (
            rows.withColumn("_key", key_hash)
            .join(hot_keys, "_key", "left")
            .withColumn("_salt", salt)
        )
        joined = salted.join(
            self.table.hint("shuffle_hash"), [*self.on, "_salt"], "left"
        )
        coalesced = {
            name: F.coalesce(name, F.col("_hot")[name]) for name in value_columns
        }
        return (
            hot_lookup.join_to(joined.drop("_key", "_salts", "_salt"), spread_by)
            .withColumns(coalesced)
            .drop("_hot")
        )


@dataclass(frozen=True)
class BucketedRecords:
    """Wide `rows`, keyed by `file_name` and `record_no`, that can be enriched with columns without being shuffled.

    Rows are bucketed by runs of consecutive records, so a task reading one file split writes to only a few buckets.
    """

    rows: DataFrame
    n_buckets: int

    @classmethod
    def write(cls, df: DataFrame, n_bytes: int, folder: str) -> BucketedRecords:
        """Write records to a new folder, deriving the bucket count from `n_bytes`, the size of the source files."""
        spark = df.sparkSession
        with_run_ids = df.withColumn("_run", F.expr(f"record_no div {RECORDS_PER_RUN}"))
        n_buckets = min(
            max(
                spark.sparkContext.defaultParallelism, math.ceil(n_bytes / BUCKET_BYTES)
            ),
            MAX_BUCKETS,
        )
        with _temporary_catalog_entry(spark) as table_name:
            writer = with_run_ids.write.bucketBy(n_buckets, *_RUN_KEYS)
            writer.saveAsTable(
                table_name,
                "parquet",
                path=_resolve_absolute_path(spark, folder),
                compression="zstd",
            )
            return cls(spark.table(table_name), n_buckets)

    def extended(self, narrow_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Inner-join `columns` from `narrow_df`, which must derive from `rows` and have at most one row per record."""
        entries = narrow_df.select(
            *_RUN_KEYS, F.struct("record_no", F.struct(*columns)).alias("entry")
        )
        by_run = entries.repartition(self.n_buckets, *_RUN_KEYS).groupBy(*_RUN_KEYS)
        run_lookups = by_run.agg(
            F.map_from_entries(F.collect_list("entry")).alias("_added")
        )
        joined = self.rows.join(run_lookups.hint("shuffle_hash"), _RUN_KEYS)
        matched = joined.withColumn(
            "_added", F.try_element_at("_added", "record_no")
        ).where(F.isnotnull("_added"))
        return matched.select(*self.rows.columns, "_added.*")


@contextmanager
def _temporary_catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping an external table leaves its files in place.
    """
    table_name = f"reelcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _resolve_absolute_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths against the warehouse directory."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )
