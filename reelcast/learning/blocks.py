"""Training data cached as NumPy blocks, for iterative algorithms that repeatedly aggregate over all rows."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.operators.vectors import stored_entries
from reelcast.runtime import ship_package_to_workers

# Below this row count, the overhead of starting a Python task per pass outweighs the benefit of blocks.
MIN_ROWS = 40_000
ROWS_PER_TASK = 250_000


class Batch(NamedTuple):
    """A batch of rows, with `features` in sparse COO format (row, position, value) and other columns keyed by name."""

    size: int
    rows: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    columns: dict[str, np.ndarray]


def max_task_count(n_rows: int) -> int:
    """Return the maximum number of tasks for one pass over `n_rows` rows."""
    return math.ceil(n_rows / ROWS_PER_TASK)


def to_block_rdd(
    df: DataFrame,
    n_rows: int,
    pack_fn: Callable[[Iterator[Batch]], Iterator],
    **columns: Column,
) -> RDD:
    """Apply `pack_fn` to each partition's batches and return a lazily cached block RDD. Array columns are flattened."""
    ship_package_to_workers(df.sparkSession)
    names = list(columns)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in pack_fn(
            _from_arrow_batch(batch, names) for batch in batches if batch.num_rows
        ):
            yield pa.record_batch(
                [pa.array([pickle.dumps(block)], pa.binary())], ["block"]
            )

    positions, values = stored_entries("features")
    projected_df = df.select(
        positions.alias("_at"),
        values.alias("_values"),
        *(columns[n].alias(n) for n in names),
    )
    serialized_rdd = (
        projected_df.mapInArrow(serialize_blocks, "block binary")
        .coalesce(max_task_count(n_rows))
        .rdd
    )
    return serialized_rdd.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def sum_blocks(
    blocks: RDD,
    term: Callable[[Any], np.ndarray],
    shape: tuple[int, ...],
    max_bytes: int = 8 << 20,
):
    """Sum `term(block)` over all blocks in a deterministic order. Large partial sums are reduced on the executors."""

    def sum_partition(partition: Iterator) -> list[np.ndarray]:
        return [sum(map(term, partition), np.zeros(shape))]

    partial_sums = blocks.mapPartitions(sum_partition)
    n_partitions = blocks.getNumPartitions()
    if n_partitions <= 4 or 8 * math.prod(shape) * n_partitions <= max_bytes:
        return sum(partial_sums.collect())

    def split_into_chunks(
        partition_id: int, partition: Iterator[np.ndarray]
    ) -> Iterator[tuple]:
        return (
            (i, (partition_id, chunk))
            for array in partition
            for i, chunk in enumerate(np.array_split(array.ravel(), 4))
        )

    grouped_rdd = partial_sums.mapPartitionsWithIndex(split_into_chunks).groupByKey(
        4, int
    )
    chunk_sums = grouped_rdd.mapValues(
        lambda chunks: sum(chunk for _, chunk in sorted(chunks))
    ).collectAsMap()
    return np.concatenate([chunk_sums[i] for i in sorted(chunk_sums)]).reshape(shape)


def _from_arrow_batch(batch: pa.RecordBatch, names: list[str]) -> Batch:
    columns = {
        name: (
            batch[name].flatten() if pa.types.is_list(batch[name].type) else batch[name]
        )
        for name in names
    }
    columns = {
        name: column.to_numpy(zero_copy_only=False) for name, column in columns.items()
    }
    values = batch["_values"].flatten().to_numpy()
    if batch["_values"].null_count or not all(
        np.isfinite(array).all() for array in (values, *columns.values())
    ):
        raise ValueError("features and labels must be finite and not null")
    row_indices = np.repeat(
        np.arange(batch.num_rows), batch["_values"].value_lengths().to_numpy()
    )
    return Batch(
        batch.num_rows, row_indices, batch["_at"].flatten().to_numpy(), values, columns
    )
