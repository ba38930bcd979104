"""Permuted block tables (Manku et al., 2007) for finding all fingerprints within a Hamming radius.

Fingerprints are split into `radius + key_blocks` blocks, so any two within the radius must share at
least `key_blocks` of them. Each combination of that many blocks is the key of one table, and only
fingerprints with the same key are compared. Longer keys need more tables, but keep random collisions
rare as the corpus grows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.numeric import collection_literal
from reelcast.llm.cluster import ScratchDir
from reelcast.llm.components import local_connected_components
from reelcast.llm.words import chain, mix, mark_run_starts, expand_ranges
from reelcast.operators.joins import lookup

FINGERPRINT_BITS = 128
MAX_BLOCKS = 32
# Keys are sized so that at most this many unrelated fingerprints are expected per bucket.
ROWS_PER_BUCKET = 8
SHELF_ROWS = 500_000

_ROOT_BITS = np.uint64(24)
_PAIR_BATCH_SIZE = 1 << 20


class BlockTables(NamedTuple):
    """The block tables for one radius. Tables with the same key prefix of `lead_blocks` blocks share one shuffle."""

    radius: int
    key_blocks: int
    lead_blocks: int

    @classmethod
    def for_size(
        cls, n_rows: int, radius: int, key_blocks: int | None = None
    ) -> BlockTables:
        """Choose the fewest tables for `n_rows` fingerprints.

        At radius 16, that is 153 tables for up to 150,000 rows and 969 for up to 10 million.
        """
        choices = range(1, MAX_BLOCKS - radius + 1)
        sufficient_counts = (
            count
            for count in choices
            if n_rows
            <= ROWS_PER_BUCKET * 2 ** (FINGERPRINT_BITS * count / (radius + count))
        )
        key_blocks = key_blocks or next(sufficient_counts, choices[-1])
        prefix_bits = math.log2(max(4 * n_rows / SHELF_ROWS, 2))
        return cls(
            radius,
            key_blocks,
            min(
                key_blocks,
                math.ceil(prefix_bits * (radius + key_blocks) / FINGERPRINT_BITS),
            ),
        )

    def leads(self) -> list[tuple[int, ...]]:
        """Return all possible key prefixes as tuples of block indices."""
        return list(
            combinations(range(self.radius + self.lead_blocks), self.lead_blocks)
        )

    def masks(self, lead: tuple[int, ...]) -> list[bytes]:
        """Return the key bitmask of each table with the prefix `lead`."""
        remaining_blocks = range(lead[-1] + 1, self.radius + self.key_blocks)
        return [
            self._mask(lead + suffix)
            for suffix in combinations(
                remaining_blocks, self.key_blocks - self.lead_blocks
            )
        ]

    def forest(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return `(node, root)` edges with the same connected components as the near-duplicate pairs.

        `fingerprints_df` must be materialized, with a binary `key` column and a `node` column. Each
        fingerprint is shuffled once per key prefix, to the shard (`shelf`) that its prefix bits hash to.
        A shard too large for one task is split into parts, with one task per pair of parts.
        """
        prefixes = self.leads()
        n_shards = max(4, math.ceil(2 * fingerprints_df.count() / SHELF_ROWS))

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            masks = self.masks(prefixes[tile["lead"][0].as_py()])
            nodes = tile["node"].to_numpy()
            roots = nodes[
                find_hamming_components(
                    fingerprints_to_matrix(tile["key"].to_pylist()), masks, self.radius
                )[0]
            ]
            return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

        words = F.array(
            [
                F.conv(F.hex(F.substring("key", offset + 1, 4)), 16, 10).cast("long")
                for offset in range(0, 16, 4)
            ]
        )
        prefix_masks = collection_literal(
            [np.frombuffer(self._mask(prefix), ">u4").tolist() for prefix in prefixes],
            "array<array<long>>",
        )
        exploded_df = fingerprints_df.withColumn("words", words).select(
            "*", F.posexplode(prefix_masks).alias("lead", "mask")
        )
        shard_expr = f"pmod(xxhash64(zip_with(words, mask, (a, b) -> a & b)), {n_shards}) as shelf"
        sharded_df = exploded_df.selectExpr("key", "node", "lead", shard_expr)
        part_counts_df = sharded_df.groupBy("lead", "shelf").agg(
            F.ceil(F.count("*") / SHELF_ROWS).alias("n_parts")
        )
        skewed_shards_df = ScratchDir(fingerprints_df.sparkSession, "shelves").store(
            part_counts_df.where("n_parts > 1")
        )
        with_part_counts_df = lookup(
            sharded_df, skewed_shards_df, ["lead", "shelf"], spread_by=["key"]
        ).fillna(2, ["n_parts"])
        part = F.pmod("node", "n_parts")
        replicated_df = with_part_counts_df.withColumn(
            "other",
            F.explode(F.array_remove(F.sequence(F.lit(0), F.col("n_parts") - 1), part)),
        )
        tiles_df = replicated_df.select(
            "key",
            "node",
            "lead",
            "shelf",
            F.sort_array(F.array(part, "other")).alias("tile"),
        )
        return tiles_df.groupBy("lead", "shelf", "tile").applyInArrow(
            find_tile_edges, "node long, root long"
        )

    def _mask(self, blocks: Sequence[int]) -> bytes:
        n_blocks = self.radius + self.key_blocks
        return sum(
            (1 << FINGERPRINT_BITS * (block + 1) // n_blocks)
            - (1 << FINGERPRINT_BITS * block // n_blocks)
            for block in blocks
        ).to_bytes(16)


def fingerprints_to_matrix(fingerprints: Sequence[bytes]) -> np.ndarray:
    """Convert binary fingerprints to rows of 64-bit words."""
    return np.frombuffer(b"".join(fingerprints), np.uint64).reshape(
        len(fingerprints), -1
    )


def find_hamming_components(
    fingerprints: np.ndarray, masks: Sequence[bytes], radius: int
) -> tuple[np.ndarray, int]:
    """Return each row's component root (smallest row index) under these tables, and the number of pairs compared.

    Rows are sorted by bucket and root, and compared only with later rows that have a different root.
    The comparison window starts small, which is enough to connect a dense cluster, and grows for as
    long as the bucket has candidates left.
    """
    (high, low), roots, n_compared = (
        fingerprints.T.copy(),
        np.arange(len(fingerprints)),
        0,
    )
    for high_mask, low_mask in fingerprints_to_matrix(masks):
        buckets = chain(mix(high & high_mask), low & low_mask) << _ROOT_BITS
        rows = np.arange(len(fingerprints))
        window_size = 4 * ROWS_PER_BUCKET
        while len(rows):
            keys = buckets[rows] | roots[rows].astype(np.uint64)
            order = np.argsort(keys)
            rows = rows[order]
            candidate_starts = _run_ends(keys[order])
            bucket_ends = _run_ends(keys[order] >> _ROOT_BITS)
            counts = np.minimum(bucket_ends - candidate_starts, window_size)
            batch_starts = np.flatnonzero(
                mark_run_starts(np.cumsum(counts) // _PAIR_BATCH_SIZE)
            )
            for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
                left = np.repeat(rows[batch], counts[batch])
                right = rows[expand_ranges(candidate_starts[batch], counts[batch])]
                is_match = (
                    np.bitwise_count(high[left] ^ high[right])
                    + np.bitwise_count(low[left] ^ low[right])
                    <= radius
                )
                roots = (
                    local_connected_components(
                        len(roots), roots[left[is_match]], roots[right[is_match]]
                    )[roots]
                    if is_match.any()
                    else roots
                )
            n_compared += int(counts.sum())
            rows = rows[
                np.isin(
                    bucket_ends,
                    bucket_ends[bucket_ends - candidate_starts > window_size],
                )
            ]
            window_size = 8 * window_size
    return roots, n_compared


def _run_ends(values: np.ndarray) -> np.ndarray:
    """For each element of a sorted array, return the exclusive end index of its run of equal values."""
    is_run_start = mark_run_starts(values)
    return np.append(np.flatnonzero(is_run_start), len(values))[np.cumsum(is_run_start)]
