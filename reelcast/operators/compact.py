"""A small, unscaled feature set for interpretable linear models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.numeric import finite
from reelcast.functions.records import RecordListSpec
from reelcast.functions.text import indicator_names
from reelcast.operators.imputation import column_means, fill_nulls
from reelcast.operators.lists import extract_list_items
from reelcast.operators.vectors import MAX_NAMED_FEATURES, assemble
from reelcast.runtime import collect_at_most, run_concurrently


@dataclass(frozen=True)
class CompactEncoder:
    """Encode measures as `ln(1+x)`, flags as 1/0 non-null indicators, and list items as multi-hot indicators.

    Missing or negative measures are imputed with the mean of the valid values, or 0 if there were none.
    """

    means: dict[str, float]
    flags: Sequence[str]
    lists: Sequence[RecordListSpec]
    items: Sequence[str]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        train_df: DataFrame,
        measures: Sequence[str],
        flags: Sequence[str] = (),
        lists: Sequence[RecordListSpec] = (),
    ) -> CompactEncoder:
        """Learn the imputation means from all `rows` and the item vocabulary from `train_df`."""

        def collect_vocabulary() -> list[str]:
            distinct_items = (
                _with_indicators(train_df, lists)
                .select(F.explode_outer("indicators"))
                .distinct()
            )
            return sorted(
                row[0]
                for row in collect_at_most(
                    distinct_items, MAX_NAMED_FEATURES, "distinct items"
                )
                if row[0]
            )

        means, items = run_concurrently(
            rows.sparkSession,
            lambda: column_means(_valid(rows, measures), measures),
            collect_vocabulary if lists else list,
        )
        return cls(
            {name: mean or 0.0 for name, mean in means.items()},
            list(flags),
            list(lists),
            items,
        )

    @classmethod
    def from_document(cls, document: dict) -> CompactEncoder:
        """Deserialize an encoder from a dict."""
        return cls(
            **document
            | {"lists": [RecordListSpec(**spec) for spec in document["lists"]]}
        )

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [*self.means, *self.flags, *self.items]

    def transform(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return `passthrough_columns` and the `features` vector. Unseen items are ignored."""
        numeric_features = {name: F.log1p(name) for name in self.means} | {
            name: F.isnotnull(name) for name in self.flags
        }
        prepared = fill_nulls(_valid(df, list(self.means)), self.means).withColumns(
            numeric_features
        )
        if self.items:
            prepared = _with_indicators(prepared, self.lists)
        return assemble(prepared, list(numeric_features), self.items).select(
            *passthrough_columns, "features"
        )


def _valid(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: F.when(F.col(name) >= 0, finite(name)) for name in measures}
    )


def _with_indicators(df: DataFrame, lists: Sequence[RecordListSpec]) -> DataFrame:
    return extract_list_items(df, lists).withColumn(
        "indicators", indicator_names([spec.column for spec in lists])
    )
