"""Jaccard similarity self-join on word n-gram sets, using MinHash LSH to generate candidate pairs."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir
from reelcast.llm.columns import (
    deduplicate_by_key,
    row_key,
    text_or_empty,
    with_text_measures,
)
from reelcast.llm.linking import BLOCK_NODES, link_classes
from reelcast.llm.words import (
    Words,
    chain,
    distinct_per_text,
    mix,
    sizes_to_offsets,
    reduce_sliding_windows,
    expand_ranges,
)

SIGNATURE_CHUNK_BYTES = 1 << 19
MATRIX_CELLS = 1 << 22


class Banding(NamedTuple):
    """LSH parameters: `bands` bands of `rows` MinHashes each. Texts that match on any full band are candidates."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with the given similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def choose(cls, threshold: float, recall: float, max_hashes: int = 160) -> Banding:
        """Choose the most rows per band that still reach `recall` at `threshold`, to minimise false positives."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )


class JaccardCriterion(NamedTuple):
    """Links texts whose full word n-gram sets have a Jaccard similarity of at least `threshold`."""

    n: int
    threshold: float

    def links(
        self, contents: list[bytes], left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        """Flag pairs that meet the threshold, computing intersections as binary matrix products over shared n-grams."""
        hashes, offsets = ngram_sets(contents, self.n)
        sizes = np.diff(offsets)
        order = np.argsort(hashes)
        is_duplicate = np.append(False, np.diff(hashes[order]) == 0)
        is_shared = is_duplicate | np.roll(is_duplicate, -1)
        text_idx = np.repeat(np.arange(len(contents)), sizes)[order[is_shared]]
        ngram_idx = np.cumsum(~is_duplicate[is_shared]) - 1
        overlap = np.zeros(len(left_idx))
        chunk_width = max(MATRIX_CELLS // len(contents), 1)
        for start in range(0, ngram_idx.max(initial=-1) + 1, chunk_width):
            chunk = slice(*np.searchsorted(ngram_idx, [start, start + chunk_width]))
            incidence = np.zeros(
                (len(contents), ngram_idx[chunk][-1] - start + 1), np.float32
            )
            incidence[text_idx[chunk], ngram_idx[chunk] - start] = 1
            overlap += (incidence @ incidence.T)[left_idx, right_idx]
        return (
            overlap / (sizes[left_idx] + sizes[right_idx] - overlap) >= self.threshold
        )

    def centre(self, contents: list[bytes]) -> bytes:
        """Return the serialised hashes of the n-grams that occur in more than half of the texts."""
        hashes, doc_freqs = np.unique(
            ngram_sets(contents, self.n)[0], return_counts=True
        )
        return hashes[2 * doc_freqs > len(contents)].tobytes()

    def central(self, contents: list[bytes], centre: bytes) -> np.ndarray:
        """Flag texts close enough to `centre` that any two of them are guaranteed to meet the threshold.

        The intersection of two texts is at least the centre minus the n-grams missing from either, and
        their union is at most the centre plus the extra n-grams of both. Each text is tested with its own
        missing and extra counts doubled, so a pair's lower bound lies between the two tested ratios.
        """
        hashes, offsets = ngram_sets(contents, self.n)
        centre_hashes = np.frombuffer(centre, hashes.dtype)
        n_shared = np.add.reduceat(
            np.isin(hashes, centre_hashes), offsets[:-1], dtype=np.int64
        )
        n_missing = len(centre_hashes) - n_shared
        n_extra = np.diff(offsets) - n_shared
        return (len(centre_hashes) - 2 * n_missing) / (
            len(centre_hashes) + 2 * n_extra
        ) >= self.threshold


def jaccard_classes(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    block_nodes: int = BLOCK_NODES,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those whose word n-gram sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_links` (the number of other rows linked to it, including
    exact duplicates), `class_id` (the smallest id in its connected component), `key` (see `row_key`) and
    `class_key` (the key of the component's first document). Every link is verified on the full sets. A
    pair exactly at the threshold is found with probability `recall`; more similar pairs are far less
    likely to be missed. Disabling `count_links` omits `n_links` and makes large clusters of loosely
    similar near-duplicates much cheaper to process.

    Words are not normalised. A text with fewer than `n` words forms a single n-gram, so it matches only
    its duplicates. Null, empty and blank texts are treated as duplicates of each other.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n must be at least 1, and the threshold above 0 and at most 1"
        )
    texts = docs.select("doc_id", row_key().alias("key"), text_or_empty().alias("text"))
    signature_fn = partial(_compute_signatures, n, Banding.choose(threshold, recall))
    signatures = with_text_measures(
        texts,
        signature_fn,
        "digest binary, buckets array<long>, n_bytes long",
        SIGNATURE_CHUNK_BYTES,
    )
    signatures = ScratchDir(docs.sparkSession, "signatures").store(
        signatures.drop("text")
    )
    contents = deduplicate_by_key(
        texts.select("key", F.col("text").cast("binary").alias("content")), "key", "key"
    )
    criterion = JaccardCriterion(n, threshold)
    classes = link_classes(
        signatures,
        lambda nodes: nodes.join(contents, "key"),
        criterion,
        block_nodes,
        count_links,
    )
    return classes.drop("digest", "buckets", "n_bytes")


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999
) -> DataFrame:
    """Keep only the row with the smallest id in each `jaccard_classes` cluster, preserving the input columns."""
    canonical_keys = (
        jaccard_classes(docs, n, threshold, recall, count_links=False)
        .where("key = class_key")
        .select("key")
    )
    canonical_keys = ScratchDir(docs.sparkSession, "kept").store(canonical_keys)
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = deduplicate_by_key(
        rows, "key", F.to_json(F.col("row").dropFields("text"))
    )
    return deduplicated.join(canonical_keys, "key", "semi").select("row.*")


def ngram_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word n-grams as sorted 64-bit hashes, along with the per-text offsets."""
    words = Words(texts)
    ngram_counts = np.maximum(words.counts - n + 1, 1)
    starts = sizes_to_offsets(ngram_counts + n - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[expand_ranges(starts[:-1], words.counts)] = words.hashes()
    hashes, _, offsets = distinct_per_text(
        reduce_sliding_windows(padded, n)[expand_ranges(starts[:-1], ngram_counts)],
        sizes_to_offsets(ngram_counts),
    )
    return hashes, offsets


def _compute_signatures(n: int, banding: Banding, texts: list[bytes]) -> list:
    hashes, offsets = ngram_sets(texts, n)
    # The n-grams are already hashed, so each additional permutation only needs an odd multiplier.
    multipliers = mix(np.arange(banding.bands * banding.rows)).astype(np.uint32) | 1
    hashes32 = (hashes >> 32).astype(np.uint32)
    permuted = np.empty(len(hashes), np.uint32)
    minhashes = [
        np.minimum.reduceat(np.multiply(hashes32, factor, out=permuted), offsets[:-1])
        for factor in multipliers
    ]
    buckets = mix(np.arange(banding.bands))[:, None]
    for row in np.reshape(minhashes, (banding.rows, banding.bands, len(texts))):
        buckets = chain(buckets, row)
    return [
        [
            xxhash.xxh3_128_digest(text_hashes)
            for text_hashes in np.split(hashes, offsets[1:-1])
        ],
        pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * banding.bands, buckets.T.ravel().view(np.int64)
        ),
        [len(text) for text in texts],
    ]
