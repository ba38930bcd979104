"""Histogram-based gradient boosting for large tables. Fits the `GBTRegressor` model while scanning far less data.

Each tree level is one Spark job that sums the residuals to the left of every candidate split. It reads one byte
per feature group rather than every feature, and aggregates only the smaller of two sibling nodes, deriving the
other from the parent by histogram subtraction. Thresholds and random sampling match MLlib, so the trees do too,
except where floating-point rounding decides, such as between splits of equal gain. Node impurity is not recorded.
"""

from __future__ import annotations

import itertools
import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.learning.binning import MAX_BIN_CODES, MAX_BINS, Binning
from reelcast.learning.blocks import Batch, to_block_rdd, sum_blocks
from reelcast.learning.draws import sample_feature_subsets, row_subsample_mask
from reelcast.operators.vectors import get_vector_size
from reelcast.runtime import run_concurrently, create_local_dataframe
from reelcast.sources.workspace import Workspace

BLOCK_ROWS = 120_000
# Each pass applies the latest trees on the fly; cached predictions are refreshed after this many trees.
TREES_PER_UPDATE = 3
TREES_PER_CHECKPOINT = 60
GAIN_TOLERANCE = 1e-10

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class _Block(NamedTuple):
    """A block of training rows. `drawn` is a sample mask with one bit per tree and row, or None without subsampling."""

    codes: np.ndarray
    labels: np.ndarray
    drawn: np.ndarray | None
    predictions: np.ndarray


@dataclass
class _Node:
    """A tree node with its row count and residual sum. If it has a split, its children are `left` and `left + 1`."""

    count: float = 0.0
    total: float = 0.0
    split: int = -1
    gain: float = -1.0
    left: int = -1


class _FlatTree(NamedTuple):
    """A tree stored as arrays indexed by node. Leaves point to themselves, and `values` holds weighted predictions."""

    depth: int
    columns: np.ndarray
    lefts: np.ndarray
    goes_right: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, nodes: Sequence[_Node], depth: int, binning: Binning, weight: float = 0.0
    ) -> _FlatTree:
        splits = np.array([node.split for node in nodes])
        is_internal = splits >= 0
        columns = np.zeros(len(nodes), np.int64)
        goes_right = np.zeros((len(nodes), MAX_BIN_CODES), bool)
        columns[is_internal] = binning.columns[binning.features[splits[is_internal]]]
        goes_right[is_internal] = ~binning.goes_left[splits[is_internal]]
        left_children = np.where(
            is_internal, [node.left for node in nodes], np.arange(len(nodes))
        )
        values = np.array([node.total / max(node.count, 1) * weight for node in nodes])
        return cls(depth, columns, left_children, np.packbits(goes_right), values)

    def leaves(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        transitions = (
            np.repeat(self.lefts, MAX_BIN_CODES) + np.unpackbits(self.goes_right)
        ) * MAX_BIN_CODES
        column_offsets = np.repeat(self.columns * codes.shape[1], MAX_BIN_CODES)
        node_offsets = np.zeros(len(rows), np.int64)
        for _ in range(self.depth):
            node_offsets = transitions.take(
                node_offsets + codes.take(column_offsets.take(node_offsets) + rows)
            )
        return node_offsets // MAX_BIN_CODES


def supports_binned_fit(estimator: GBTRegressor, df: DataFrame) -> bool:
    """Check that features have no ML attributes, max depth is positive and one level's stats fit `maxMemoryInMB`."""
    level_bytes = (
        2 ** (estimator.getMaxDepth() - 1) * get_vector_size(df) * MAX_BINS * 32
    )
    has_ml_attrs = "attrs" in df.schema["features"].metadata.get("ml_attr", {})
    return (
        not has_ml_attrs
        and estimator.getMaxDepth() > 0
        and level_bytes <= estimator.getMaxMemoryInMB() << 20
    )


def fit_binned(
    estimator: GBTRegressor, df: DataFrame, n_rows: int
) -> GBTRegressionModel:
    """Fit the equivalent of `estimator.fit(df)` for squared error loss, without sample weights or a validation set."""
    seed = estimator.getSeed()
    n_trees = estimator.getMaxIter()
    subsampling_rate = estimator.getSubsamplingRate()
    binning = Binning.fit(df, n_rows, get_vector_size(df), seed)
    columns = {"label": F.col("label").cast("double")}
    if subsampling_rate < 1:
        columns["drawn"] = F.array(
            *(
                row_subsample_mask(subsampling_rate, seed + tree)
                for tree in range(n_trees)
            )
        )
    cached_rdds = [to_block_rdd(df, n_rows, partial(_packed, binning), **columns)]
    splits_broadcast = df.sparkSession.sparkContext.broadcast(
        (binning.columns[binning.features], binning.goes_left)
    )
    trees = []
    weights = [1.0] + [estimator.getStepSize()] * (n_trees - 1)
    latest = []
    try:
        for tree, weight in enumerate(weights):
            if len(latest) == TREES_PER_UPDATE:
                cached_rdds.append(
                    cached_rdds[-1]
                    .map(partial(_update_predictions, latest))
                    .persist(StorageLevel.MEMORY_AND_DISK)
                )
                latest = []
                if tree % TREES_PER_CHECKPOINT == 0:
                    cached_rdds[-1].checkpoint()
                    cached_rdds[-1].count()
            nodes, depth = _grow_tree(
                estimator,
                binning,
                cached_rdds[-1],
                partial(_compute_split_stats, splits_broadcast, tree, latest),
                seed + tree,
            )
            trees.append(nodes)
            latest = [*latest, _FlatTree.of(nodes, depth, binning, weight)]
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
        splits_broadcast.unpersist()
    return _to_mllib_model(df.sparkSession, estimator, binning, trees, weights)


def _packed(binning: Binning, batches: Iterator[Batch]) -> Iterator[_Block]:
    buffer = []
    for batch in itertools.chain(batches, [None]):
        if batch:
            sample_mask = batch.columns.get("drawn")
            sample_mask = (
                None
                if sample_mask is None
                else np.packbits(sample_mask.reshape(batch.size, -1), 1, "little").T
            )
            buffer.append(
                _Block(
                    binning.encode(batch),
                    batch.columns["label"],
                    sample_mask,
                    np.zeros(batch.size),
                )
            )
        if buffer and (
            not batch or sum(len(block.labels) for block in buffer) >= BLOCK_ROWS
        ):
            yield _Block(
                *(
                    None if arrays[0] is None else np.hstack(arrays).copy("C")
                    for arrays in zip(*buffer, strict=True)
                )
            )
            buffer = []


def _compute_predictions(
    latest: Sequence[_FlatTree], block: _Block, rows: np.ndarray
) -> np.ndarray:
    return sum(
        (tree.values.take(tree.leaves(block.codes, rows)) for tree in latest),
        block.predictions.take(rows),
    )


def _update_predictions(latest: Sequence[_FlatTree], block: _Block) -> _Block:
    return block._replace(
        predictions=_compute_predictions(latest, block, np.arange(len(block.labels)))
    )


def _compute_split_stats(
    shared,
    tree: int,
    latest: Sequence[_FlatTree],
    routes: _FlatTree,
    wanted: list[int],
    block: _Block,
):
    """For each node in `wanted`, return the row count and residual sum left of every split, then the node totals."""
    split_columns, goes_left = shared.value
    rows = np.arange(len(block.labels))
    if block.drawn is not None:
        rows = np.flatnonzero(block.drawn[tree // 8] & 1 << tree % 8)
    node_slots = np.full(len(routes.lefts), -1)
    node_slots[wanted] = np.arange(len(wanted))
    node_slots = node_slots.take(routes.leaves(block.codes, rows))
    rows, node_slots = rows[node_slots >= 0], node_slots[node_slots >= 0]
    residuals = (
        block.labels.take(rows) - _compute_predictions(latest, block, rows)
    ) * (2 if tree else 1)

    stats = np.empty((len(wanted), 2, len(split_columns) + 1))
    stats[:, :, -1] = np.column_stack(
        [np.bincount(node_slots, weights, len(wanted)) for weights in (None, residuals)]
    )
    offsets = node_slots * MAX_BIN_CODES
    bounds = np.searchsorted(split_columns, np.arange(len(block.codes) + 1))
    for codes, (start, end) in zip(
        block.codes, itertools.pairwise(bounds), strict=True
    ):
        hist_indices = offsets + codes.take(rows)
        left_mask = goes_left[start:end].T.astype(float)
        for stat_idx, weights in enumerate((None, residuals)):
            stats[:, stat_idx, start:end] = (
                np.bincount(hist_indices, weights, len(wanted) * MAX_BIN_CODES).reshape(
                    -1, MAX_BIN_CODES
                )
                @ left_mask
            )
    return stats


def _grow_tree(
    estimator: GBTRegressor, binning: Binning, blocks: RDD, split_stats_fn, seed: int
) -> tuple[list[_Node], int]:
    """Grow one tree level by level and return its nodes and depth."""
    n_features = len(binning.counts)
    strategy = estimator.getFeatureSubsetStrategy()
    feature_subsets = sample_feature_subsets(
        n_features,
        n_features if strategy == "all" else math.ceil(float(strategy) * n_features),
        seed,
    )
    split_constraints = estimator.getMinInstancesPerNode(), estimator.getMinInfoGain()
    nodes = [_Node()]
    frontier = [0]
    nodes_to_scan = [0]
    parent_stats = {}
    depth = 0
    while frontier and depth < estimator.getMaxDepth():
        block_stats_fn = partial(
            split_stats_fn, _FlatTree.of(nodes, depth, binning), nodes_to_scan
        )
        level_stats = dict(
            zip(
                nodes_to_scan,
                sum_blocks(
                    blocks,
                    block_stats_fn,
                    (len(nodes_to_scan), 2, len(binning.features) + 1),
                ),
                strict=True,
            )
        )
        for parent_id, combined_stats in parent_stats.items():
            siblings = nodes[parent_id].left, nodes[parent_id].left + 1
            scanned_id, derived_id = (
                siblings if siblings[0] in level_stats else siblings[::-1]
            )
            level_stats[derived_id] = combined_stats - level_stats[scanned_id]
        children, nodes_to_scan, parent_stats = [], [], {}
        for node_id in frontier:
            node, stats = nodes[node_id], level_stats[node_id]
            node.count, node.total = stats[:, -1].tolist()
            node.split, node.gain = _find_best_split(
                stats, binning, next(feature_subsets), *split_constraints
            )
            if node.split >= 0:
                node.left, parent_stats[node_id] = len(nodes), stats
                nodes += [
                    _Node(*stats[:, node.split].tolist()),
                    _Node(*(stats[:, -1] - stats[:, node.split]).tolist()),
                ]
                nodes_to_scan.append(node.left + (nodes[-1].count < nodes[-2].count))
                # Node order and skipping single-row left children determine which feature subset each node gets.
                children += [node.left, node.left + 1][nodes[-2].count == 1 :]
        frontier, depth = children[::-1], depth + 1
    return nodes, depth


def _find_best_split(
    sums: np.ndarray,
    binning: Binning,
    feature_subset: list[int],
    min_rows: int,
    min_gain: float,
):
    """Return the split with the largest variance reduction and its gain, or `(-1, -1.0)` if none qualifies.

    Ties are broken by the order of `feature_subset`.
    """
    (count, total), (left_counts, left_sums) = sums[:, -1], sums[:, :-1]
    feature_ranks = np.full(len(binning.counts), -1)
    feature_ranks[feature_subset] = np.arange(len(feature_subset))
    feature_ranks = feature_ranks[binning.features]
    is_duplicate = (binning.ranks > 0) & (left_counts == np.roll(left_counts, 1))
    splits = np.flatnonzero(
        (feature_ranks >= 0)
        & ~is_duplicate
        & (left_counts >= min_rows)
        & (count - left_counts >= min_rows)
    )
    if not len(splits):
        return -1, -1.0
    left_counts = left_counts[splits]
    left_sums = left_sums[splits]
    gains = (
        left_counts
        * (count - left_counts)
        * (
            (left_sums / left_counts - (total - left_sums) / (count - left_counts))
            / count
        )
        ** 2
    )
    if gains.max() < min_gain or gains.max() <= (GAIN_TOLERANCE * total / count) ** 2:
        return -1, -1.0
    best_splits = splits[gains >= gains.max() * (1 - GAIN_TOLERANCE)]
    return int(best_splits[feature_ranks[best_splits].argmin()]), float(gains.max())


def _to_mllib_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    binning: Binning,
    trees: list[list[_Node]],
    weights: list[float],
) -> GBTRegressionModel:
    """Write the trees in MLlib's persistence format and load them as a `GBTRegressionModel`."""

    def to_node_record(node_id: int, node: _Node) -> tuple:
        is_internal = node.split >= 0
        split = (
            (int(binning.features[node.split]), [binning.thresholds[node.split]], -1)
            if is_internal
            else (-1, [], -1)
        )
        stats = (
            node.total / max(node.count, 1),
            math.nan,
            [node.count, node.total, math.nan],
            int(node.count),
        )
        return node_id, *stats, node.gain, node.left, node.left + is_internal, split

    def build_metadata(class_name: str, param_map: dict, **extra_metadata: int) -> str:
        identifiers = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
        }
        common_fields = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "paramMap": param_map,
            "defaultParamMap": {},
        }
        return json.dumps(identifiers | common_fields | extra_metadata)

    param_map = {
        param.name: estimator.getOrDefault(param)
        for param in estimator.params
        if estimator.isDefined(param)
    }
    model_metadata = build_metadata(
        "GBTRegressionModel",
        param_map,
        numFeatures=len(binning.counts),
        numTrees=len(trees),
    )
    trees_metadata = [
        (tree, build_metadata("DecisionTreeRegressionModel", {}), weight)
        for tree, weight in enumerate(weights)
    ]
    node_records = [
        (tree, to_node_record(*node))
        for tree, nodes in enumerate(trees)
        for node in enumerate(nodes)
    ]
    with Workspace.temporary(spark) as workspace:

        def create_writer(rows: list[tuple], schema: str):
            return create_local_dataframe(spark, rows, schema).coalesce(1).write

        run_concurrently(
            spark,
            lambda: create_writer([(model_metadata,)], "value string").text(
                f"{workspace.root}/metadata"
            ),
            lambda: create_writer(
                trees_metadata, "treeID int, metadata string, weights double"
            ).parquet(f"{workspace.root}/treesMetadata"),
            lambda: create_writer(node_records, _NODE_SCHEMA).parquet(
                f"{workspace.root}/data"
            ),
        )
        return GBTRegressionModel.load(workspace.root)
