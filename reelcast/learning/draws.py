"""Reproduce the row and feature sampling of MLlib's trees, so a seed gives the same model as MLlib at any table size."""

from __future__ import annotations

import struct
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_32 = (1 << 32) - 1
_48 = (1 << 48) - 1
_64 = (1 << 64) - 1


def sample_for_thresholds(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the `fraction` of rows used to compute split thresholds."""
    if fraction >= 1:
        return df
    low_bits = next(_xorshift_states(seed)) & _32
    sample_rdd = df._jdf.javaRDD().sample(
        False, fraction, low_bits - (low_bits >> 31 << 32)
    )
    return DataFrame(
        df.sparkSession._jsparkSession.createDataFrame(sample_rdd, df._jdf.schema()),
        df.sparkSession,
    )


def row_subsample_mask(fraction: float, seed: int) -> Column:
    """Return a boolean column marking the `fraction` of rows used to train the tree with this seed."""
    return F.rand(seed + 1) < fraction


def sample_feature_subsets(
    n_features: int, subset_size: int, seed: int
) -> Iterator[list[int]]:
    """Yield `subset_size` candidate split features for each successive node of the tree with this seed."""
    state = (seed ^ 0x5DEECE66D) & _48
    while True:
        node_seed = 0
        for _ in range(2):
            state = (state * 0x5DEECE66D + 11) & _48
            node_seed = (node_seed << 32) + (state >> 16) - (state >> 47 << 32)
        reservoir = list(range(subset_size))
        rng = _xorshift_states(node_seed)
        for feature in range(subset_size, n_features):
            uniform = (((next(rng) & 0x3FFFFFF) << 27) + (next(rng) & 0x7FFFFFF)) / (
                1 << 53
            )
            if (slot := int(uniform * (feature + 1))) < subset_size:
                reservoir[slot] = feature
        yield reservoir


def _xorshift_states(seed: int) -> Iterator[int]:
    """Yield Marsaglia's xorshift sequence, initialised from a hash of the seed."""
    words = struct.unpack("<2I", (seed & _64).to_bytes(8, "big"))
    low_bits = _murmur_hash(words, 0x3C074A61)
    state = _murmur_hash(words, low_bits) << 32 | low_bits
    while True:
        state ^= state << 21 & _64
        state ^= state >> 35
        state ^= state << 4 & _64
        yield state


def _murmur_hash(words: tuple[int, ...], state: int) -> int:
    for word in words:
        word = word * 0xCC9E2D51 & _32
        state ^= (word << 15 | word >> 17) * 0x1B873593 & _32
        state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) & _32
    state ^= 4 * len(words)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * multiplier & _32
    return state
