"""Learn, persist and apply the vocabulary of indicator features."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.numeric import collection_literal
from reelcast.operators.joins import lookup
from reelcast.operators.lists import top_items
from reelcast.operators.table import join_feature_blocks
from reelcast.operators.vectors import MAX_NAMED_FEATURES
from reelcast.runtime import (
    checkpoint,
    collect_at_most,
    run_concurrently,
    create_local_dataframe,
)
from reelcast.sources.workspace import Workspace

MAX_LISTED_NAMES = 1_000


@dataclass(frozen=True)
class Vocabulary:
    """Indicator names as a `(feature)` table. Small vocabularies are also kept on the driver in `listed`."""

    table: DataFrame
    listed: list[str] | None = None

    @classmethod
    def of(cls, spark: SparkSession, names: Collection[str]) -> Vocabulary:
        """Create a vocabulary from an in-memory collection of names."""
        return cls(
            create_local_dataframe(
                spark, [(name,) for name in names], "feature string"
            ),
            sorted(names),
        )

    def names(self) -> list[str]:
        """Return all names, sorted. Fails if more than `MAX_NAMED_FEATURES` would be collected."""
        if self.listed is not None:
            return self.listed
        rows = collect_at_most(
            self.table,
            MAX_NAMED_FEATURES,
            "indicators; keep the top items, or use a wide matrix",
        )
        return sorted(row.feature for row in rows)

    def restrict(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Drop out-of-vocabulary names from `indicators`, by array intersection if `listed` is set, else by a join."""
        if self.listed is not None:
            return df.withColumn(
                "indicators",
                F.array_intersect(
                    collection_literal(self.listed, "array<string>"), "indicators"
                ),
            )
        df = checkpoint(df)
        exploded_df = df.select(
            *keys, F.explode(F.array_distinct("indicators")).alias("feature")
        )
        matched_df = lookup(
            exploded_df, self.table, ["feature"], spread_by=keys, how="semi"
        )
        grouped_df = matched_df.groupBy(*keys).agg(
            F.collect_list("feature").alias("_known")
        )
        return (
            join_feature_blocks(df, [grouped_df], keys)
            .withColumn("indicators", F.coalesce("_known", F.array()))
            .drop("_known")
        )

    def save(self, workspace: Workspace) -> None:
        """Save a small vocabulary as a document, or a large one as a table."""
        if self.listed is None:
            workspace.write("indicator_table", self.table)
        workspace.save("indicator_names", self.listed)

    @classmethod
    def load(cls, workspace: Workspace) -> Vocabulary:
        """Load a vocabulary written by `save`."""
        names = workspace.load("indicator_names")
        return (
            cls(workspace.read("indicator_table"))
            if names is None
            else cls.of(workspace.spark, names)
        )


def learn_vocabulary(
    rows: DataFrame, limits: Mapping[str, int]
) -> tuple[Vocabulary, Column]:
    """Learn the vocabulary from two array columns of `column=value` names.

    Includes every name in `indicators`, which must have no duplicates within a row, and each column's
    top N names in `contenders`, with N given by `limits`. Names present in every row are constant and
    are dropped. Also returns an expression for each row's in-vocabulary names. It is valid only for
    `rows`, which contain no unseen names, so even a very large vocabulary needs no join.
    """
    spark = rows.sparkSession
    counts_df = (
        rows.select(F.explode("indicators").alias("feature")).groupBy("feature").count()
    )
    n_rows, top_candidates, collected_counts = run_concurrently(
        spark,
        rows.count,
        lambda: _collect_top_candidates(rows, limits),
        counts_df.limit(MAX_LISTED_NAMES + 1).collect,
    )
    top_names = [
        row.item
        for row in top_candidates
        if row.n_occurrences < n_rows or _is_missing_from_any_row(rows, row.item)
    ]
    if len(collected_counts) <= MAX_LISTED_NAMES:
        constant_names = [name for name, count in collected_counts if count == n_rows]
        vocabulary = Vocabulary.of(
            spark,
            top_names + [name for name, count in collected_counts if count < n_rows],
        )
    else:
        counts_df = checkpoint(counts_df)
        # Safe to collect: the result is bounded by the number of indicators in a single row.
        constant_names = [
            row.feature for row in counts_df.where(F.col("count") == n_rows).collect()
        ]
        non_constant_df = counts_df.where(F.col("count") < n_rows).select("feature")
        vocabulary = Vocabulary(
            non_constant_df.unionByName(Vocabulary.of(spark, top_names).table)
        )
    learned_indicators = F.concat(
        F.array_except(
            "indicators", collection_literal(constant_names, "array<string>")
        ),
        F.array_intersect(collection_literal(top_names, "array<string>"), "contenders"),
    )
    return vocabulary, learned_indicators


def _collect_top_candidates(rows: DataFrame, limits: Mapping[str, int]) -> list[Row]:
    if not limits:
        return []
    items_df = rows.select(F.explode("contenders").alias("item"))
    counts_df = items_df.groupBy("item").agg(F.count("*").alias("n_occurrences"))
    return top_items(
        counts_df.withColumn("column_name", F.substring_index("item", "=", 1)), limits
    ).collect()


def _is_missing_from_any_row(rows: DataFrame, name: str) -> bool:
    return not rows.where(~F.array_contains("contenders", name)).isEmpty()
