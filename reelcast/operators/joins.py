"""Lookup joins to side tables that avoid row fan-out and hot-key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from reelcast.functions.numeric import finite
from reelcast.runtime import checkpoint

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 100_000


class SideTable:
    """A lookup table with at most one row per join key. Its size is estimated once to choose a join strategy.

    Small tables are broadcast to avoid shuffling the other side; large tables are joined with
    `salted_join`.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.table, self.on = table, list(on)
        self.is_small = estimate_size_bytes(table) <= BROADCAST_BYTES

    def join_to(
        self,
        rows: DataFrame,
        spread_by: Sequence[str],
        how: str = "left",
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join the table to `rows`; `how` is left, inner, semi or anti."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.on, how)
        return salted_join(rows, self.table, self.on, spread_by, how, key_counts)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `table` to `rows` as a single-use `SideTable`."""
    return SideTable(table, on).join_to(rows, spread_by, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys by a hash of `spread_by` to distribute their rows across tasks.

    Null keys can be salted too, although they never match. Only the most frequent keys are salted,
    which bounds the broadcast size; the rest each hold a tiny fraction of the rows and join as usual.
    Pass `key_counts` (the join keys with an approximate row `count`) to avoid an extra scan of `rows`.
    """
    counts_df = rows.groupBy(*on).count() if key_counts is None else key_counts
    hot_keys_df = F.broadcast(find_hot_keys(counts_df, on))
    n_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt) -> DataFrame:
        joined_df = df.withColumn("_key", F.xxhash64(*on)).join(
            hot_keys_df, "_key", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    lookup_df = table.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in on}
    )
    salted_df = with_salt(rows, F.pmod(F.xxhash64(*spread_by), n_salts))
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def find_hot_keys(key_counts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash (`_key`) and salt bucket count (`_salts`) of the top `MAX_SALTED_KEYS` keys that need salting."""
    return checkpoint(
        key_counts.groupBy(F.xxhash64(*on).alias("_key"))
        .agg(F.ceil(F.sum("count") / ROWS_PER_SALT).alias("_salts"))
        .where("_salts > 1")
        .orderBy(F.desc("_salts"), "_key")
        .limit(MAX_SALTED_KEYS)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size by scanning it."""
    row_size = F.lit(16 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_size += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return df.agg(F.sum(row_size)).first()[0] or 0


def count_row_versions(
    side: DataFrame, on: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Deduplicate a side table, counting each row's occurrences in `n_copies`. Non-finite measures become null."""
    cleaned_df = side.dropna(subset=list(on)).select(
        *on, *[finite(name).alias(name) for name in measures]
    )
    return cleaned_df.groupBy(*on, *measures).agg(F.count("*").alias("n_copies"))


def get_unambiguous_rows(
    versions_df: DataFrame, on: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row for each key that has a single version in the `count_row_versions` output."""
    per_key_df = versions_df.groupBy(*on).agg(
        F.count("*").alias("n_versions"),
        *[F.max(name).alias(name) for name in measures],
    )
    return per_key_df.where("n_versions = 1").drop("n_versions")


def get_conflicting_rows(
    versions_df: DataFrame, on: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the `count_row_versions` rows whose key has multiple versions."""
    conflicting_keys_df = (
        versions_df.groupBy(*on).count().where("count > 1").select(*on)
    )
    return lookup(versions_df, conflicting_keys_df, on, spread_by=measures, how="semi")


def audit_join_keys(
    rows: DataFrame, versions_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Report `n_rows`, `n_side_rows` and `n_versions` for each join key without a one-to-one match."""
    left_df = (
        rows.dropna(subset=list(on)).groupBy(*on).agg(F.count("*").alias("n_rows"))
    )
    right_df = versions_df.groupBy(*on).agg(
        F.sum("n_copies").alias("n_side_rows"), F.count("*").alias("n_versions")
    )
    counts_df = left_df.join(right_df, list(on), "full").fillna(
        0, ["n_rows", "n_side_rows", "n_versions"]
    )
    return counts_df.where("n_rows != 1 or n_side_rows != 1")
