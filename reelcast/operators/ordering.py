"""Global row numbers and running totals without shuffling all rows to a single partition.

Rows are range-partitioned, each partition is processed independently, and the totals (one per
partition and group) become offsets. Spark resamples range boundaries whenever it plans a
sort, so the partitions are checkpointed before anything is counted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reelcast.functions.numeric import collection_literal
from reelcast.runtime import checkpoint, collect_at_most, create_local_dataframe

MAX_RANGES = 1_000_000


@dataclass(frozen=True)
class NumberedRows:
    """Rows with a 0-based `position`, and the row count of each group."""

    rows: DataFrame
    sizes: dict

    @property
    def count(self) -> int:
        """The total row count across all groups."""
        return sum(self.sizes.values())

    def at(self, positions: Iterable[int]) -> dict[int, Row]:
        """Collect the rows at a small set of positions (exact order statistics). Requires an ungrouped ordering."""
        is_requested = F.array_contains(
            collection_literal(sorted(set(positions)), "array<bigint>"),
            F.col("position"),
        )
        return {row.position: row for row in self.rows.where(is_requested).collect()}


def number_rows(
    df: DataFrame, order_by: Sequence[str], within: str | None = None
) -> NumberedRows:
    """Number rows by `order_by`, which must have no ties, restarting per group of a low-cardinality `within` column."""
    group_cols = [within] if within else []
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    with_offsets_df, group_sizes = _with_offsets(
        partitioned_df, within, total=F.count("*"), origin=F.min("_serial")
    )
    return NumberedRows(
        with_offsets_df.select(
            *df.columns, F.expr("_offset + _serial").alias("position")
        ),
        group_sizes,
    )


def add_exclusive_prefix_sum(
    df: DataFrame, weight_col: str, order_by: Sequence[str], within: str | None = None
) -> DataFrame:
    """Add `before`, the sum of integer `weight_col` over the group's preceding rows. `order_by` must have no ties."""
    group_cols = [within] if within else []
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    with_offsets_df, _ = _with_offsets(
        partitioned_df, within, total=F.sum(weight_col), origin=F.lit(0)
    )
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_offsets_df.select(
        *df.columns,
        (
            F.col("_offset")
            + F.sum(weight_col).over(running_window)
            - F.col(weight_col)
        ).alias("before"),
    )


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    limits: Mapping[str, int],
) -> DataFrame:
    """Return each group's top rows, up to its limit in `limits`, with a 1-based `rank`.

    The constant rank filter lets Spark limit each partition before the shuffle, so a group's task
    receives only a few rows per partition.
    """
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    group_limit = F.try_element_at(
        collection_literal(dict(limits), "map<string,int>"), F.col(group_col)
    )
    return ranked_df.where(F.col("rank") <= max(limits.values(), default=0)).where(
        F.col("rank") <= group_limit
    )


def _with_offsets(
    partitioned_df: DataFrame, within: str | None, total: Column, origin: Column
) -> tuple[DataFrame, dict]:
    keys = [within, "_range"] if within else ["_range"]
    totals_df = partitioned_df.groupBy(*keys).agg(
        total.alias("_total"), origin.alias("_origin")
    )
    running_totals, offsets = Counter(), []
    for row in sorted(
        collect_at_most(totals_df, MAX_RANGES, "sorted ranges"),
        key=lambda row: row["_range"],
    ):
        group = row[within] if within else None
        offsets.append((*row[: len(keys)], running_totals[group] - row["_origin"]))
        running_totals[group] += row["_total"]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in totals_df.dtypes[: len(keys)]
    )
    offsets_df = create_local_dataframe(
        partitioned_df.sparkSession, offsets, f"{schema}, _offset bigint"
    )
    return partitioned_df.join(F.broadcast(offsets_df), keys), dict(running_totals)
