"""SimHash fingerprints (Charikar, 2002) and near-duplicate search with permuted block tables (Manku et al., 2007)."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.block_tables import (
    FINGERPRINT_BITS,
    MAX_BLOCKS,
    BlockTables,
    fingerprints_to_matrix,
)
from reelcast.llm.cluster import ScratchDir
from reelcast.llm.columns import make_text_udf, flatten_row_struct, text_or_empty
from reelcast.llm.components import connected_components
from reelcast.llm.linking import BLOCK_NODES, link_classes
from reelcast.llm.words import Words, distinct_per_text, mix
from reelcast.operators.joins import lookup
from reelcast.runtime import ship_package_to_workers

# Texts with a word 5-gram Jaccard similarity of at least 0.8 differ by about 8 bits; about 98% are within this radius.
RADIUS = 16

_HEX_DIGITS = FINGERPRINT_BITS // 4
_LENGTH_BITS = np.uint64(0xF)
_BIT_SIGNS_BY_BYTE = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
)


def fingerprint(docs: DataFrame, outputs: Mapping[str, str] | None = None) -> DataFrame:
    """Add `fingerprint`, the 128-bit SimHash of the full `text` as 32 hex digits (all zeros if it has no words).

    To fingerprint other columns, pass `outputs` as a mapping of output column to input column. Existing
    columns with the same name are overwritten. Null text is treated as empty, identical texts get
    identical fingerprints, and empty input returns no rows.

    Each distinct word (ASCII-lowercased) contributes to every bit, weighted by its log term frequency
    and its length. Length is a proxy for IDF, so a fingerprint is independent of other documents and
    stays valid as the corpus grows. No shuffle is required.
    """
    simhash_udf = make_text_udf(
        docs.sparkSession, lambda texts: [compute_simhashes(texts)], "digits string"
    )
    outputs = outputs or {"fingerprint": "text"}
    return docs.withColumns(
        {
            name: simhash_udf(text_or_empty(source))["digits"]
            for name, source in outputs.items()
        }
    )


def compute_simhashes(texts: list[bytes]) -> list[str]:
    """Return the hex-encoded SimHash of each UTF-8 text."""
    words = Words([text.lower() for text in texts])
    lengths = np.minimum(words.ends - words.starts, int(_LENGTH_BITS)).astype(np.uint64)
    terms, counts, offsets = distinct_per_text(
        words.hashes() & ~_LENGTH_BITS | lengths, words.offsets
    )
    # Integer-valued weights sum exactly, so results do not depend on how texts are batched.
    weights = (terms & _LENGTH_BITS) * np.rint(16 * (1 + np.log(counts)))
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets))
    bit_sums = []
    for _ in range(FINGERPRINT_BITS // 64):
        terms = mix(terms)
        for byte in terms.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T:
            bit_sums.append(
                np.bincount(bin_offsets + byte, weights, 256 * len(texts)).reshape(
                    -1, 256
                )
                @ _BIT_SIGNS_BY_BYTE
            )
    return [
        bits.tobytes().hex() for bits in np.packbits(np.hstack(bit_sums) > 0, axis=1)
    ]


def hamming_distance(left: Column | str, right: Column | str) -> Column:
    """Return the number of bits that differ between two fingerprints."""

    def parse_uint32(hex_col: Column | str, start: int) -> Column:
        return F.conv(F.substring(hex_col, start + 1, 8), 16, 10).cast("long")

    return reduce(
        add,
        [
            F.bit_count(parse_uint32(left, i).bitwiseXOR(parse_uint32(right, i)))
            for i in range(0, _HEX_DIGITS, 8)
        ],
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


class HammingMetric(NamedTuple):
    """Metric that links binary fingerprints whose Hamming distance is at most `radius`."""

    radius: int

    def links(
        self, contents: list[bytes], left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the pairs within the radius."""
        bits = fingerprints_to_matrix(contents)
        return (
            np.bitwise_count(bits[left_indices] ^ bits[right_indices]).sum(axis=1)
            <= self.radius
        )

    def centre(self, contents: list[bytes]) -> bytes:
        """Return the centroid fingerprint, taking the majority value of each bit."""
        return np.packbits(
            np.unpackbits(fingerprints_to_matrix(contents).view(np.uint8), axis=1).mean(
                axis=0
            )
            > 0.5
        ).tobytes()

    def central(self, contents: list[bytes], centroid: bytes) -> np.ndarray:
        """Return a boolean mask of the fingerprints within half the radius of the centroid."""
        return (
            np.bitwise_count(
                fingerprints_to_matrix(contents) ^ fingerprints_to_matrix([centroid])
            ).sum(axis=1)
            <= self.radius // 2
        )


def cluster_by_hamming_distance(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    key_blocks: int | None = None,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster rows by linking all `fingerprint`s that differ in at most `radius` bits, with no false negatives.

    Adds `n_links`, the number of other rows within the radius, and `class_id`, the smallest `doc_id` in
    the connected component (nulls last), overwriting any columns with those names. A null fingerprint
    is treated as all zeros, duplicate rows are linked to each other, and empty input returns no rows.

    `BlockTables` is used to find the connected components, then links are counted within each component.
    If `key_blocks` is not set, it scales with the number of fingerprints.
    """
    if (
        radius < 0
        or not 1 <= (1 if key_blocks is None else key_blocks) <= MAX_BLOCKS - radius
    ):
        raise ValueError(
            f"radius must be at least 0, key_blocks at least 1, and their sum at most {MAX_BLOCKS}"
        )
    ship_package_to_workers(fingerprints.sparkSession)
    scratch = ScratchDir(fingerprints.sparkSession, "fingerprints")
    key = F.unhex(F.coalesce("fingerprint", F.lit("0" * _HEX_DIGITS)))
    rows = scratch.store(
        fingerprints.select(
            F.struct("*").alias("row"), key.alias("key"), F.xxhash64(key).alias("node")
        )
    )
    distinct_keys = scratch.store(rows.select("key", "node").distinct())
    forest = scratch.store(
        BlockTables.for_size(distinct_keys.count(), radius, key_blocks).forest(
            distinct_keys
        )
    )
    roots = connected_components(forest)
    components = scratch.store(roots.union(roots.select("root", "root").distinct()))
    scratch.discard(distinct_keys, forest)
    signatures = lookup(rows, components, ["node"], spread_by=["row.doc_id"]).select(
        "row",
        "row.doc_id",
        "key",
        F.col("key").alias("digest"),
        F.when(F.isnotnull("root"), F.array("root")).alias("buckets"),
        F.lit(FINGERPRINT_BITS // 8).alias("n_bytes"),
    )
    metric = HammingMetric(radius)
    clusters = link_classes(
        signatures,
        lambda nodes: nodes.withColumn("content", F.col("key")),
        metric,
        block_nodes,
    )
    return flatten_row_struct(clusters.select("row", "class_id", "n_links"))
