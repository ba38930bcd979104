"""An encoded feature matrix that stays compact regardless of the number of indicators."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.numeric import collection_literal
from reelcast.operators.joins import lookup
from reelcast.operators.ordering import number_rows
from reelcast.operators.vectors import assemble, assemble_sparse
from reelcast.operators.vocabulary import Vocabulary
from reelcast.runtime import checkpoint, run_concurrently, create_local_dataframe
from reelcast.sources.workspace import Workspace


@dataclass(frozen=True)
class Matrix:
    """Rows with a `features` vector, and the feature names in vector order."""

    rows: DataFrame
    names: list[str]

    def as_columns(self, *passthrough_cols: str) -> DataFrame:
        """Convert to wide format: `passthrough_cols` followed by one named column per feature."""
        dense_df = self.rows.select(
            *passthrough_cols, vector_to_array(F.col("features")).alias("dense")
        )
        return dense_df.selectExpr(
            *passthrough_cols, *[f"dense[{i}]" for i in range(len(self.names))]
        ).toDF(*passthrough_cols, *self.names)


@dataclass(frozen=True)
class WideMatrix:
    """Rows with a sparse `features` vector of any `width`. `names` is a `(position, feature)` DataFrame."""

    rows: DataFrame
    names: DataFrame
    width: int

    def names_at(self, positions: Sequence[int]) -> list[str]:
        """Return the feature names at a small set of positions, such as those used by a sparse model."""
        positions_df = create_local_dataframe(
            self.rows.sparkSession, zip(positions), "position int"
        )
        names_by_position = dict(
            self.names.join(F.broadcast(positions_df), "position").collect()
        )
        return [names_by_position[position] for position in positions]

    def save(self, workspace: Workspace) -> None:
        """Write the rows (partitioned by `split` if present), feature names and width."""
        partition_cols = [name for name in self.rows.columns if name == "split"]
        run_concurrently(
            workspace.spark,
            lambda: workspace.write("rows", self.rows, *partition_cols),
            lambda: workspace.write("names", self.names),
        )
        workspace.save("width", self.width)

    @classmethod
    def load(cls, workspace: Workspace) -> WideMatrix:
        """Load a matrix written by `save`."""
        return cls(
            workspace.read("rows"), workspace.read("names"), workspace.load("width")
        )


@dataclass(frozen=True)
class FeatureTable:
    """One row per entity, with a column per numeric feature and an `indicators` array of active indicator names.

    Names derived from the data may contain any character, so they are never used as column names.
    The other columns of `rows`, such as keys and the label, are passed through.
    """

    rows: DataFrame
    numbers: list[str]
    vocabulary: Vocabulary

    @property
    def carried(self) -> list[str]:
        """The passthrough (non-feature) columns."""
        return [
            name
            for name in self.rows.columns
            if name not in {*self.numbers, "indicators"}
        ]

    def entries(self, *keys: str) -> DataFrame:
        """Return the nonzero features in long format: `(*keys, feature, value)`."""
        return self.rows.select(
            *keys, F.inline(self._pairs()).alias("feature", "value")
        ).where("value != 0")

    def matrix(self) -> Matrix:
        """Assemble numeric features, then indicators, into vectors without a shuffle. Collects names to the driver."""
        indicators = self.vocabulary.names()
        vectors_df = assemble(self.rows, self.numbers, indicators).select(
            *self.carried, "features"
        )
        return Matrix(vectors_df, [*self.numbers, *indicators])

    def wide_matrix(self) -> WideMatrix:
        """Assemble sparse vectors of any width, ordered by feature name. The `carried` columns must form a unique key.

        Names are indexed using range partitioning and joined to the feature entries, salting hot keys
        if the index is too large to broadcast. Names are never collected to the driver.
        """
        all_names_df = self.vocabulary.table.union(
            Vocabulary.of(self.rows.sparkSession, self.numbers).table
        )
        numbered = number_rows(all_names_df, ["feature"])
        feature_index_df = checkpoint(
            numbered.rows.select(F.col("position").cast("int"), "feature")
        )
        entries_df = self.rows.select(
            *self.carried, F.inline_outer(self._pairs()).alias("feature", "value")
        )
        indexed_df = lookup(
            entries_df, feature_index_df, ["feature"], spread_by=self.carried
        )
        nonzero_entries = F.collect_list(
            F.when(F.col("value") != 0, F.struct("position", "value"))
        )
        grouped_df = indexed_df.groupBy(*self.carried).agg(
            F.sort_array(nonzero_entries).alias("_entries")
        )
        positions = F.col("_entries.position")
        values = F.col("_entries.value")
        vectors_df = assemble_sparse(
            grouped_df, positions, values, max(numbered.count, 1), self.carried
        )
        return WideMatrix(vectors_df, feature_index_df, numbered.count)

    def keep(self, names: Collection[str]) -> FeatureTable:
        """Return a table with the same rows and only the named features."""
        numeric_cols = [name for name in self.numbers if name in names]
        vocabulary = Vocabulary.of(
            self.rows.sparkSession, set(names) - set(numeric_cols)
        )
        selected_df = self.rows.select(*self.carried, *numeric_cols, "indicators")
        return FeatureTable(
            vocabulary.restrict(selected_df, self.carried), numeric_cols, vocabulary
        )

    def save(self, workspace: Workspace) -> FeatureTable:
        """Write the rows (partitioned by `split` if present) and feature names, and return the reloaded table."""
        partition_cols = [name for name in self.carried if name == "split"]
        run_concurrently(
            workspace.spark,
            lambda: workspace.write("rows", self.rows, *partition_cols),
            lambda: self.vocabulary.save(workspace),
        )
        workspace.save("number_names", self.numbers)
        return self.load(workspace)

    @classmethod
    def is_saved(cls, workspace: Workspace) -> bool:
        """Return whether a `save` to this workspace completed."""
        return workspace.has("number_names")

    @classmethod
    def load(cls, workspace: Workspace) -> FeatureTable:
        """Load a table written by `save`."""
        return cls(
            workspace.read("rows"),
            workspace.load("number_names"),
            Vocabulary.load(workspace),
        )

    def _pairs(self) -> Column:
        names = F.concat(
            collection_literal(self.numbers, "array<string>"), "indicators"
        )
        values = F.concat(
            F.array(*self.numbers), F.array_repeat(F.lit(1.0), F.size("indicators"))
        )
        return F.arrays_zip(names, values)
