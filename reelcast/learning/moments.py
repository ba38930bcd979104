"""Sufficient statistics for linear models: means and co-moments of the features and label.

One pass computes the moments of every fold. Any linear model can then be fitted on any set of folds
and scored on another without rescanning the data, so a grid of 800 candidates over 10 folds costs
one scan instead of 8,000 fits. Tasks compute a Gram matrix per block of rows, and Spark sums them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.numeric import as_column
from reelcast.runtime import ship_package_to_workers

BLOCK_COLUMNS = 1024
# Sums are collected only for feature pairs that co-occur in a row; at this limit they take 400 MB.
MAX_PRODUCTS = 20_000_000
# The solver holds a few dense feature-by-feature matrices; at this limit each takes 290 MB.
MAX_DENSE_FEATURES = 6_000


class Moments(NamedTuple):
    """Sparse Gram matrix of the features and label, both shifted by `origin`, and a constant 1.

    `cells` holds the flat indices of the upper-triangle entries in `sums`; all other sums are zero.
    Shifting by an actual row preserves sparsity and avoids catastrophic cancellation between large sums.
    """

    origin: np.ndarray
    cells: np.ndarray
    sums: np.ndarray

    @property
    def n(self) -> int:
        """The number of rows."""
        return int(self.sums[-1])

    def mean_and_scatter(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean vector and scatter matrix. The label is the last variable."""
        if (n_features := len(self.origin) - 1) > MAX_DENSE_FEATURES:
            raise ValueError(
                f"{n_features:,} features are more than the {MAX_DENSE_FEATURES:,} that a dense solve can hold"
            )
        gram = np.zeros((len(self.origin) + 1,) * 2)
        gram.flat[self.cells] = gram.T.flat[self.cells] = self.sums
        totals, scatter = gram[-1, :-1], gram[:-1, :-1]
        tolerance = 1e-13 * np.diag(scatter)
        scatter -= np.outer(totals, totals / self.n)
        # The origin may come from another group, so a variable that is constant here can have a nonzero offset.
        is_constant = np.diag(scatter) <= tolerance
        scatter[is_constant] = scatter[:, is_constant] = 0.0
        return self.origin + totals / self.n, scatter

    def of_features(self, places: np.ndarray) -> Moments:
        """Return the moments restricted to the feature indices in `places`, which must be in ascending order."""
        size = len(self.origin) + 1
        selected = np.append(places, [size - 2, size - 1])
        index_map = np.full(size, -1)
        index_map[selected] = np.arange(len(selected))
        rows, columns = (index_map[indices] for indices in np.divmod(self.cells, size))
        is_selected = (rows >= 0) & (columns >= 0)
        return Moments(
            self.origin[selected[:-1]],
            (rows * len(selected) + columns)[is_selected],
            self.sums[is_selected],
        )

    def mse(self, weights: np.ndarray, intercept: float) -> float:
        """Return the mean squared error of a linear model on the summarised rows."""
        residual = np.append(
            -weights, [1.0, self.origin[-1] - weights @ self.origin[:-1] - intercept]
        )
        rows, columns = np.divmod(self.cells, len(residual))
        return float(
            max(
                (residual[rows] * residual[columns] * (1 + (rows != columns)))
                @ self.sums,
                0.0,
            )
            / self.n
        )

    def r2(self, weights: np.ndarray, intercept: float) -> float | None:
        """Return the R squared of a linear model on the summarised rows, or None if the label is constant."""
        variance = float(self.mean_and_scatter()[1][-1, -1]) / self.n
        return 1 - self.mse(weights, intercept) / variance if variance else None


def compute_moments_by_group(
    df: DataFrame, group_col: Column | str
) -> dict[int, Moments]:
    """Compute moments of `features` and `label` by a low-cardinality integer key, in one pass without shuffling rows."""
    ship_package_to_workers(df.sparkSession)
    first_row = df.select("features", "label").first()
    if first_row is None:
        return {}
    origin = np.append(first_row.features.toArray(), float(first_row.label))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = batch["key"].to_numpy()
            for key in np.unique(group_keys):
                for cells, sums in _block_products(
                    batch.filter(group_keys == key), origin, BLOCK_COLUMNS
                ):
                    yield pa.record_batch(
                        {"key": np.full(len(cells), key), "cell": cells, "part": sums}
                    )

    input_df = df.select(
        F.unwrap_udt("features"),
        F.col("label").cast("double"),
        as_column(group_col).cast("int"),
    )
    partial_sums_df = input_df.toDF("vector", "label", "key").mapInArrow(
        compute_partial_sums, "key int, cell long, part double"
    )
    totals = (
        partial_sums_df.groupBy("key", "cell")
        .agg(F.sum("part").alias("total"))
        .limit(MAX_PRODUCTS + 1)
        .toArrow()
    )
    if len(totals) > MAX_PRODUCTS:
        raise ValueError(f"more than {MAX_PRODUCTS:,} sums of products of features")
    keys, cells, sums = (column.to_numpy() for column in totals.sort_by("cell").columns)
    return {
        int(key): Moments(origin, cells[keys == key], sums[keys == key])
        for key in np.unique(keys)
    }


def compute_moments(df: DataFrame) -> Moments:
    """Compute the moments over all rows."""
    return merge_moments(compute_moments_by_group(df, F.lit(0)).values())


def merge_moments(groups: Iterable[Moments]) -> Moments:
    """Merge the moments of several groups from the same `compute_moments_by_group` call."""
    groups = list(groups)
    if not groups:
        raise ValueError("there are no labelled rows to fit on")
    cells, inverse = np.unique(
        np.concatenate([group.cells for group in groups]), return_inverse=True
    )
    return Moments(
        groups[0].origin,
        cells,
        np.bincount(inverse, np.concatenate([group.sums for group in groups])),
    )


def leave_one_fold_out(folds: Mapping[int, Moments]) -> list[tuple[Moments, Moments]]:
    """Return `(train, validation)` moments for each fold, merging all other folds for training."""
    return [
        (
            merge_moments(other for key, other in folds.items() if key != fold),
            validation,
        )
        for fold, validation in folds.items()
    ]


def _block_products(
    rows: pa.RecordBatch, origin: np.ndarray, max_columns: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield Gram matrix entries from a dense block of the used features, recursively halving wide, sparse batches."""
    row_indices, feature_indices, values = _entries(rows["vector"])
    label_idx = len(origin) - 1
    constant_idx = len(origin)
    is_used = np.append(origin != 0, True)
    is_used[feature_indices] = is_used[label_idx] = True
    used_indices = np.flatnonzero(is_used)
    if (
        len(used_indices) > max_columns
        and len(values) < len(rows) * len(used_indices) / 8
        and len(rows) > 1
    ):
        for half in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
            yield from _block_products(half, origin, max_columns)
        return
    block = np.zeros((len(rows), len(used_indices)))
    block[row_indices, np.cumsum(is_used)[feature_indices] - 1] = values
    block[:, -2], block[:, -1] = rows["label"].to_numpy(), 1
    block[:, :-1] -= origin[used_indices[:-1]]
    gram = np.triu(block.T @ block)
    gram_rows, gram_cols = np.nonzero(gram)
    yield used_indices[gram_rows] * (constant_idx + 1) + used_indices[gram_cols], gram[
        gram_rows, gram_cols
    ]


def _entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert mixed sparse and dense vectors to COO (row, column, value) arrays. Only sparse vectors have `indices`."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    lengths = values.value_lengths().to_numpy()
    feature_indices = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    feature_indices[
        np.repeat(indices.is_valid().to_numpy(zero_copy_only=False), lengths)
    ] = indices.flatten().to_numpy()
    return (
        np.repeat(np.arange(len(vectors)), lengths),
        feature_indices,
        values.flatten().to_numpy(),
    )
