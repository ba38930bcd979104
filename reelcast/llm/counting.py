"""Sum aggregation by integer key, for inputs with about one key per word in the corpus.

These records need only a few bytes, and a Spark row costs several times that. Tasks therefore
pre-aggregate their records and pack them into one compressed row per destination shard, and Spark
groups those rows by shard. Shards are key hash ranges, so they stay balanced regardless of skew.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir, wave_count
from reelcast.llm.words import chain, mix, mark_run_starts

PACKED_SCHEMA = "shard long, block binary"
FAN_OUT = 1024


class KeyedSums(NamedTuple):
    """Distinct keys sorted by hash and their summed values, stored as one array per column."""

    hashes: np.ndarray
    keys: list[np.ndarray]
    values: list[np.ndarray]


def hash_keys(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Hash single-column or composite keys. A uint64 column is treated as already hashed."""
    hashes = keys[0] if keys[0].dtype == np.uint64 else mix(keys[0])
    for column in keys[1:]:
        hashes = chain(hashes, column)
    return hashes


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID of each hash, splitting the hash space into `n_shards` equal ranges."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)


def sum_by_key(keys: Sequence[np.ndarray], values: Sequence[np.ndarray]) -> KeyedSums:
    """Group by key and sum each value column."""
    hashes = hash_keys(keys)
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(mark_run_starts(hashes))
    first_indices = order[starts]
    run_ends = np.append(starts, len(order))[1:] - 1
    sums = [
        (
            np.diff(np.cumsum(col[order], dtype=np.int64)[run_ends], prepend=0)
            if col.any()
            else col[: len(starts)]
        )
        for col in values
    ]
    return KeyedSums(hashes[starts], [col[first_indices] for col in keys], sums)


@dataclass(frozen=True)
class ShardedSum:
    """A sharded sum aggregation: `deal` is the map-side combine and `gather` reduces each shard.

    Keys have `n_keys` columns of `key_type`, and values must be non-negative. With more than `fan_out`
    shards, records are shuffled in multiple stages to avoid packed rows with only a few records.
    """

    n_shards: int
    n_keys: int = 1
    key_type: type = np.int64
    fan_out: int = FAN_OUT

    def deal(
        self,
        keys: Sequence[np.ndarray],
        values: Sequence[np.ndarray],
        source_id: int | None = None,
    ) -> pa.RecordBatch:
        """Pre-aggregate records and pack them as rows of `PACKED_SCHEMA`.

        `source_id` spreads records across the first stage's shards and defaults to the task's partition ID.
        """
        return self._packed(sum_by_key(keys, values), self._spans()[0], source_id)

    def gather(
        self,
        df: DataFrame,
        reduce_fn: Callable[[int, KeyedSums], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle packed rows and call `reduce_fn` with the ID and final sums of each non-empty shard."""
        for span in self._spans()[1:]:
            df = self._by_shard(
                df,
                lambda _, sums, span=span: pa.table(self._packed(sums, span)),
                PACKED_SCHEMA,
            )
        return self._by_shard(df, reduce_fn, schema)

    def gather_in_waves(
        self,
        packed_dfs: Iterable[DataFrame],
        reduce_fn: Callable[[int, KeyedSums], pa.Table],
        schema: str,
    ) -> Iterator[DataFrame]:
        """Run `gather` on one subset (wave) of the shards at a time to limit shuffle disk usage.

        Records are staged in storage and deleted after their wave, so consume each result before requesting the next.
        """
        if (n_waves := wave_count(self.n_shards)) == 1:
            yield self.gather(reduce(DataFrame.union, packed_dfs), reduce_fn, schema)
            return
        wave_col = F.expr(f"shard div {self._spans()[0]} % {n_waves}")
        staged = []
        for packed_df in packed_dfs:
            scratch = ScratchDir(packed_df.sparkSession, "waves")
            staged.append((scratch, scratch.store_apart(packed_df, wave_col)))
        for wave_id in range(n_waves):
            if wave_dfs := [
                partitions[wave_id] for _, partitions in staged if wave_id in partitions
            ]:
                yield self.gather(reduce(DataFrame.union, wave_dfs), reduce_fn, schema)
            for scratch, _ in staged:
                scratch.discard(*wave_dfs)

    def _spans(self) -> list[int]:
        """Return the number of adjacent shards grouped together at each shuffle stage."""
        n_stages = max(1, math.ceil(math.log(self.n_shards, self.fan_out)))
        return [
            math.ceil(self.n_shards ** (1 / n_stages)) ** stage
            for stage in reversed(range(n_stages))
        ]

    def _packed(
        self, sums: KeyedSums, span: int, source_id: int | None = None
    ) -> pa.RecordBatch:
        groups = assign_shards(sums.hashes, self.n_shards) // span
        # A task always targets the same shard within a group, so a retry sends the same sums to the same shard.
        if source_id is None:
            source_id = TaskContext.get().partitionId() if TaskContext.get() else 0
        compressor = zstandard.ZstdCompressor(level=1)
        shards, blocks = [], []
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(groups)), len(groups)]
        ):
            blocks.append(
                _compress_columns(
                    [column[start:end] for column in (*sums.keys, *sums.values)],
                    compressor,
                )
            )
            shards.append(groups[start] * span + source_id % span)
        return pa.record_batch(
            {
                "shard": pa.array(shards, pa.int64()),
                "block": pa.array(blocks, pa.binary()),
            }
        )

    def _by_shard(
        self,
        df: DataFrame,
        reduce_fn: Callable[[int, KeyedSums], pa.Table],
        schema: str,
    ) -> DataFrame:
        def sum_shard(rows: pa.Table) -> pa.Table:
            return reduce_fn(rows["shard"][0].as_py(), self._merged(rows["block"]))

        return df.groupBy("shard").applyInArrow(sum_shard, schema)

    def _merged(self, blocks: pa.ChunkedArray) -> KeyedSums:
        decompressor = zstandard.ZstdDecompressor()
        columns = [
            np.concatenate(parts)
            for parts in zip(
                *[_decompress_columns(block.as_py(), decompressor) for block in blocks]
            )
        ]
        return sum_by_key(
            [column.astype(self.key_type) for column in columns[: self.n_keys]],
            columns[self.n_keys :],
        )


def _compress_columns(
    columns: list[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Sort by the first column and delta-encode it, then compress each column's byte planes as separate blocks."""
    order = np.argsort(columns[0])
    columns = [column[order] for column in columns]
    columns[0][1:] = np.diff(columns[0])
    columns = [
        column.astype(np.min_scalar_type(int(column.max()))) for column in columns
    ]
    stream = compressor.compressobj(sum(column.nbytes for column in columns))
    parts = [
        struct.pack("<IB", len(order), len(columns)),
        bytes(column.itemsize for column in columns),
    ]
    for column in columns:
        for plane in column.view(np.uint8).reshape(len(order), -1).T:
            parts += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def _decompress_columns(
    block: bytes, decompressor: zstandard.ZstdDecompressor
) -> list[np.ndarray]:
    n_records, n_columns = struct.unpack_from("<IB", block)
    widths = block[5 : 5 + n_columns]
    payload = block[5 + n_columns :]
    planes = np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
        -1, n_records
    )
    planes_by_column = np.split(planes, np.cumsum(list(widths))[:-1])
    columns = [
        np.ascontiguousarray(col_planes.T).view(f"u{len(col_planes)}")[:, 0]
        for col_planes in planes_by_column
    ]
    return [np.cumsum(columns[0], dtype=np.uint64), *columns[1:]]
