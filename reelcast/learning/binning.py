"""Split thresholds and feature binning for trees, with several features' bin indices packed into each byte."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from reelcast.learning.blocks import Batch
from reelcast.learning.draws import sample_for_thresholds
from reelcast.operators.vectors import explode_vector

MAX_BINS = 32
SAMPLE_ROWS = 10_000
MAX_BIN_CODES = 256


class Binning:
    """Candidate splits, indexed by feature and then by threshold, and the byte column each split is evaluated on.

    Adjacent features share a column as long as their bins have at most `MAX_BIN_CODES` combinations, so eight
    binary features take one read. `goes_left[split, code]` is true if that code of the split's column goes left.
    """

    def __init__(self, thresholds: Sequence[np.ndarray]):
        self.counts = np.array([len(bin_edges) for bin_edges in thresholds])
        self.starts = np.cumsum(self.counts) - self.counts
        self.thresholds = np.concatenate(thresholds)
        self.zero_bins = np.array(
            [np.searchsorted(bin_edges, 0.0) for bin_edges in thresholds]
        )
        self.columns, self.strides = np.zeros((2, len(thresholds)), np.int64)
        column, stride = 0, 1
        for feature, count in enumerate(self.counts.tolist()):
            if stride * (count + 1) > MAX_BIN_CODES:
                column, stride = column + 1, 1
            self.columns[feature], self.strides[feature] = column, stride
            stride *= count + 1
        self.n_columns = column + 1
        self.features = np.repeat(np.arange(len(thresholds)), self.counts)
        self.ranks = np.arange(len(self.features)) - self.starts[self.features]
        bins = (
            np.arange(MAX_BIN_CODES)
            // self.strides[self.features, None]
            % (self.counts[self.features, None] + 1)
        )
        self.goes_left = bins <= self.ranks[:, None]

    @classmethod
    def fit(cls, df: DataFrame, n_rows: int, width: int, seed: int) -> Binning:
        """Compute thresholds as MLlib does, from the quantiles of a sample of about `SAMPLE_ROWS` rows."""
        fraction = min(1.0, SAMPLE_ROWS / n_rows)
        nonzero_df = explode_vector(
            sample_for_thresholds(df.select("features"), fraction, seed)
        ).where("value != 0")
        value_counts = (
            nonzero_df.groupBy("position", "value")
            .count()
            .toArrow()
            .sort_by("position")
        )
        positions, values, counts = (
            column.to_numpy() for column in value_counts.columns
        )
        feature_offsets = np.searchsorted(positions, np.arange(1, width))
        histograms = zip(
            np.split(values, feature_offsets),
            np.split(counts, feature_offsets),
            strict=True,
        )
        return cls(
            [
                _compute_thresholds(*hist, fraction * n_rows, min(MAX_BINS, n_rows))
                for hist in histograms
            ]
        )

    def encode(self, batch: Batch) -> np.ndarray:
        """Encode a batch as packed bin codes with shape `(n_columns, batch.size)`."""
        bins = (
            batch.values
            > np.append(self.thresholds, np.inf)[self.starts[batch.positions]]
        ).astype(np.int64)
        bins[self.counts[batch.positions] == 0] = 0
        multi_split_indices = np.flatnonzero(self.counts[batch.positions] > 1)
        sort_keys = batch.positions[multi_split_indices].astype(
            np.min_scalar_type(len(self.counts))
        )
        multi_split_indices = multi_split_indices[np.argsort(sort_keys, kind="stable")]
        for indices in (
            np.split(
                multi_split_indices,
                np.flatnonzero(np.diff(batch.positions[multi_split_indices])) + 1,
            )
            if len(multi_split_indices)
            else ()
        ):
            start = self.starts[batch.positions[indices[0]]]
            count = self.counts[batch.positions[indices[0]]]
            bins[indices] = np.searchsorted(
                self.thresholds[start : start + count], batch.values[indices]
            )
        entry_deltas = (bins - self.zero_bins[batch.positions]) * self.strides[
            batch.positions
        ]
        code_deltas = np.bincount(
            self.columns[batch.positions] * batch.size + batch.rows,
            entry_deltas,
            self.n_columns * batch.size,
        )
        zero_codes = np.bincount(self.columns, self.zero_bins * self.strides)
        return (
            code_deltas.reshape(self.n_columns, batch.size) + zero_codes[:, None]
        ).astype(np.uint8)


def _compute_thresholds(
    values: np.ndarray, counts: np.ndarray, expected_rows: float, n_bins: int
) -> np.ndarray:
    """Select midpoints between a feature's sampled values to form approximately equal-frequency bins.

    Rows not included in `counts` are treated as zeros.
    """
    n_zeros = expected_rows - counts.sum()
    if len(values) and n_zeros > 100 * math.ulp(1.0) * counts.sum():
        values = np.append(values, 0.0)
        counts = np.append(counts, n_zeros)
    order = np.argsort(values)
    midpoints = (values[order][:-1] + values[order][1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cumulative_counts = np.cumsum(counts[order]).tolist()
    target_count = expected_rows / n_bins
    selected_indices = []
    for i in range(len(midpoints)):
        if abs(cumulative_counts[i] - target_count) < abs(
            cumulative_counts[i + 1] - target_count
        ):
            selected_indices.append(i)
            target_count += expected_rows / n_bins
    return midpoints[selected_indices]
