"""Approximate nearest neighbour search by cosine similarity, using a permutation index (Amato and Savino, 2008).

Each vector is represented by its nearest pivots, in order, and is added to the posting lists of the
first few. A query is routed only to the posting lists of its own nearest pivots. Candidates from those
lists are ranked by Spearman footrule distance, and the closest are reranked by exact cosine similarity.

Posting lists are packed into shards of bounded size, and oversized lists are split across shards.
Vectors are deduplicated before indexing, and queries before searching.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir
from reelcast.llm.columns import deduplicate_by_key
from reelcast.llm.words import sizes_to_offsets, mark_run_starts, expand_ranges
from reelcast.operators.joins import SideTable, lookup
from reelcast.runtime import (
    SEED,
    collect_at_most,
    ship_package_to_workers,
    create_local_dataframe,
)

POSTINGS_PER_VECTOR = 3
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 32_768
# Every task holds the pivots and the posting list metadata (one entry per pivot and vector dimension).
MAX_PIVOT_BYTES = 64 << 20
MAX_POSTING_LISTS = 1_000_000
CALIBRATION_QUERIES = 200
CALIBRATION_NEIGHBOURS = 10
RECALL_QUERIES = 500

_ROW_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 8192
_MATCH_SCHEMA = "query binary, key binary, vec_id long, score double"


class _Pivots(NamedTuple):
    """Pivot unit vectors of a single dimension, and the permutation prefix length."""

    units: np.ndarray
    prefix: int

    def in_order(self, vectors: np.ndarray) -> np.ndarray:
        """Return all pivot ids per vector, nearest first. Vectors are padded or truncated to the pivot dimension."""
        return np.argsort(
            -_pad_or_truncate(vectors, self.units.shape[1]) @ self.units.T
        ).astype(np.int32)


class _PostingLists(NamedTuple):
    """Sizes and shard ranges of the posting lists for one vector dimension, sorted by pivot."""

    pivots: np.ndarray
    sizes: np.ndarray
    first_shards: np.ndarray
    n_shards: np.ndarray

    def of(self, ordered_pivots: np.ndarray) -> np.ndarray:
        """Map each full pivot ranking to posting list indices, preserving order and skipping pivots with no list."""
        indexed_pivots = ordered_pivots[np.isin(ordered_pivots, self.pivots)].reshape(
            len(ordered_pivots), -1
        )
        return np.searchsorted(self.pivots, indexed_pivots)


@dataclass(frozen=True)
class PermutationIndex:
    """An index of stored `rows`, each with a vector `key`, and the `postings` of the distinct vectors.

    A query scans the posting lists of its `n_visited` nearest pivots and reranks candidates within the
    footrule `radius`, which covers about `rerank_share` of all vectors. `recall` is the recall these
    settings achieved on the calibration queries in `probes`.
    """

    rows: DataFrame
    postings: DataFrame
    pivots: _Pivots
    files: dict[int, _PostingLists]
    probes: pa.Table
    n_visited: int
    radius: float = math.inf
    rerank_share: float = 1.0
    recall: float = 1.0

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the approximate top `k` per query: `query_id`, 1-based `rank`, `vec_id` and exact cosine `score`.

        A query is only compared with vectors of the same dimension; if there are at most `k` others, all
        are returned. Ties are broken by smallest id, and rows with the query's own id are excluded.
        Queries that `build_index` would drop as invalid return no results. If different vectors share
        an id, only the best match is kept, so a query may return fewer than `k` rows.
        """
        scratch = ScratchDir(queries.sparkSession, "visits")
        valid_queries = scratch.store(_prepare_vectors(queries))
        routed_queries = scratch.store(
            self.visits(deduplicate_by_key(valid_queries, "key", "vec_id"), k + 1)
        )
        block_counts = routed_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / BLOCK_QUERIES).alias("n_blocks")
        )
        block_lookup = SideTable(scratch.store(block_counts), ["shard"])
        salted_queries = block_lookup.join_to(routed_queries, ["key"]).withColumn(
            "block", F.pmod(F.xxhash64("key"), "n_blocks")
        )
        replicated_postings = block_lookup.join_to(self.postings, ["key"], "inner")
        replicated_postings = replicated_postings.withColumn(
            "block", F.expr("explode(sequence(0, n_blocks - 1))")
        ).drop("n_blocks")
        cogrouped = replicated_postings.groupBy("shard", "block").cogroup(
            salted_queries.drop("n_blocks").groupBy("shard", "block")
        )
        n_pivots = len(self.pivots.units)
        radius = self.radius

        def search_shard(postings: pa.Table, query_block: pa.Table) -> pa.Table:
            return pa.concat_tables(
                _search_shard(postings, query_block, n_pivots, radius, k + 1)
            )

        return self._ranked(
            cogrouped.applyInArrow(search_shard, _MATCH_SCHEMA),
            valid_queries,
            k,
            scratch,
        )

    def visits(self, queries: DataFrame, count: int) -> DataFrame:
        """Route queries to the shards of their nearest `pivots`, adding pivots until `count` vectors are covered."""
        route_fn = partial(
            _route_queries,
            self.pivots,
            self.files,
            self.n_visited,
            POSTINGS_PER_VECTOR * count,
        )
        embedding_type = queries.schema["embedding"].dataType.simpleString()
        schema = f"key binary, embedding {embedding_type}, permutation array<int>, shard long, pivots array<long>"
        return queries.select("key", "embedding").mapInArrow(route_fn, schema)

    def measure_recall(
        self, queries: DataFrame, k: int, results: DataFrame | None = None
    ) -> float | None:
        """Return recall@k of `results` (by default, a new `search`), or None if there are no true neighbours.

        Ground truth is computed by brute force on a hash-based sample of at most `RECALL_QUERIES`
        queries, excluding those used for calibration.
        """
        spark = queries.sparkSession
        scratch = ScratchDir(queries.sparkSession, "recall")
        calibration_keys = F.broadcast(
            create_local_dataframe(
                spark, zip(self.probes["key"].to_pylist()), "key binary"
            )
        )
        holdout = _prepare_vectors(queries).join(calibration_keys, "key", "anti")
        sample = scratch.store(
            holdout.orderBy(F.xxhash64("vec_id"), "key").limit(RECALL_QUERIES)
        )
        ground_truth = self._ranked(
            self._exact(deduplicate_by_key(sample, "key", "vec_id").toArrow(), k + 1),
            sample,
            k,
            scratch,
        )
        results = (self.search(sample, k) if results is None else results).selectExpr(
            "query_id", "vec_id", "1 as found"
        )
        return (
            ground_truth.join(results, ["query_id", "vec_id"], "left")
            .agg(F.avg(F.zeroifnull("found")))
            .first()[0]
        )

    def _exact(self, queries: pa.Table, count: int) -> DataFrame:
        """Run a brute-force search for a small set of queries, returning each task's top matches."""
        vectors = self.postings.where("place = 0").select("key", "vec_id", "embedding")
        return vectors.mapInArrow(
            partial(_brute_force_search, queries, count), _MATCH_SCHEMA
        )

    def _ranked(
        self, matches: DataFrame, queries: DataFrame, k: int, scratch: ScratchDir
    ) -> DataFrame:
        """Expand distinct-vector matches to the top `k` rows per query, carrying one extra to allow for self-matches."""
        rank_order = F.desc("score"), "vec_id"
        deduplicated = matches.groupBy("query", "key", "vec_id").agg(
            F.max("score").alias("score")
        )
        top_matches = scratch.store(
            _top_k_per_group(deduplicated, "query", k + 1, *rank_order).select(
                "query", "key", "score"
            )
        )
        matched_rows = _top_k_per_group(self.rows, "key", k + 1, "vec_id").join(
            top_matches.select("key").distinct(), "key"
        )
        ids_by_key = matched_rows.groupBy("key").agg(
            F.collect_list("vec_id").alias("ids")
        )
        exploded = lookup(
            top_matches, scratch.store(ids_by_key), ["key"], ["query"]
        ).withColumn("vec_id", F.explode("ids"))
        results = exploded.groupBy(F.col("query").alias("key")).agg(
            F.collect_list(F.struct("vec_id", "score"))
        )
        query_keys = queries.selectExpr("vec_id as query_id", "key")
        query_results = lookup(
            query_keys,
            scratch.store(results.toDF("key", "answer")),
            ["key"],
            ["query_id"],
            "inner",
        )
        neighbours = query_results.select("query_id", F.inline("answer")).where(
            "vec_id != query_id"
        )
        best_scores = neighbours.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        return _top_k_per_group(best_scores, "query_id", k, *rank_order).select(
            "query_id", "rank", "vec_id", "score"
        )


def build_index(
    vectors: DataFrame,
    n_pivots: int | None = None,
    prefix: int = 64,
    target_recall: float = 0.98,
    seed: int = SEED,
) -> PermutationIndex:
    """Index each `(vec_id, embedding)` row by its `prefix` nearest pivots, out of `n_pivots` sampled vectors.

    `n_pivots` defaults to four times the square root of the vector count, capped by `MAX_PIVOT_BYTES`.
    Calibration finds the exact neighbours of at most `CALIBRATION_QUERIES` other sampled vectors by brute
    force, then picks the smallest `n_visited` and `radius` that reach `target_recall` on them. The result
    is independent of cluster size.

    Duplicate rows are indexed once, extra columns are ignored, and empty input produces an empty index.
    Rows with a null id are dropped, as are vectors that are null, all zeros, or contain a null or
    non-finite value. Vectors may have different dimensions.
    """
    spark = vectors.sparkSession
    scratch = ScratchDir(vectors.sparkSession, "permutations")
    ship_package_to_workers(spark)
    rows = scratch.store(_prepare_vectors(vectors))
    distinct = scratch.store(deduplicate_by_key(rows, "key", "vec_id"))
    dim_counts = distinct.groupBy(F.size("embedding").alias("length")).count()
    n_distinct = distinct.count()
    width, _ = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    n_pivots = max(
        1,
        n_pivots
        or min(math.ceil(4 * math.sqrt(n_distinct)), MAX_PIVOT_BYTES // (8 * width)),
    )
    sample = _sample_vectors(
        distinct, n_distinct, n_pivots + min(CALIBRATION_QUERIES, n_distinct // 4), seed
    )
    pivot_vectors = np.vstack(
        [
            _pad_or_truncate(_l2_normalise(batch), width)
            for _, batch in _batch_by_dimension(sample[:n_pivots])
        ]
        or [np.ones(width)]
    )
    pivots = _Pivots(pivot_vectors, min(prefix, math.ceil(len(pivot_vectors) / 4)))

    schema = f"{distinct.schema.toDDL()}, permutation array<int>"
    encoded = scratch.store(
        distinct.mapInArrow(partial(_compute_permutations, pivots), schema)
    )
    exploded = encoded.select(
        "*",
        F.posexplode(F.slice("permutation", 1, POSTINGS_PER_VECTOR)).alias(
            "place", "pivot"
        ),
    )
    exploded = exploded.withColumn("length", F.size("embedding"))
    sizes = sorted(
        collect_at_most(
            exploded.groupBy("length", "pivot").count(),
            MAX_POSTING_LISTS,
            "inverted files",
        )
    )
    sizes = np.array(sizes, np.int64).reshape(-1, 3)
    shard_ranges = sizes_to_offsets(sizes[:, 2])[:-1] // SHARD_VECTORS, np.maximum(
        sizes[:, 2] // SHARD_VECTORS, 1
    )
    layout = np.column_stack([sizes, *shard_ranges])
    posting_lists = {
        int(dim): _PostingLists(*layout[layout[:, 0] == dim, 1:].T)
        for dim in np.unique(layout[:, 0])
    }
    shard_lookup = create_local_dataframe(
        spark,
        layout.tolist(),
        "length int, pivot int, size long, first_shard long, n_shards long",
    )
    postings = exploded.join(F.broadcast(shard_lookup), ["length", "pivot"]).selectExpr(
        *encoded.columns,
        "place",
        "pivot",
        "first_shard + pmod(xxhash64(key), n_shards) as shard",
    )
    index = PermutationIndex(
        rows,
        scratch.store(postings),
        pivots,
        posting_lists,
        sample[n_pivots:],
        len(pivot_vectors),
    )
    scratch.discard(distinct, encoded)
    return _calibrate_index(index, target_recall)


def footrule_distances(
    permutations: np.ndarray, queries: np.ndarray, n_pivots: int
) -> np.ndarray:
    """Return each query's footrule distance to every row. Pivots missing from a prefix rank just past its end."""
    prefix = permutations.shape[1]
    rank_weights = np.zeros(
        (n_pivots, len(queries)), np.min_scalar_type(prefix * (prefix + 1))
    )
    rank_weights[queries, np.arange(len(queries))[:, None]] = prefix - np.arange(prefix)
    # Disjoint prefixes have distance prefix * (prefix + 1); each shared pivot reduces it.
    overlap = sum(
        np.minimum(rank_weights[permutations[:, rank]], prefix - rank)
        for rank in range(prefix)
    )
    return (prefix * (prefix + 1) - 2 * overlap).T


def _calibrate_index(index: PermutationIndex, target_recall: float) -> PermutationIndex:
    """Tune `n_visited` and `radius` to reach `target_recall`, splitting the allowed misses evenly between them."""
    matches = index._exact(index.probes, CALIBRATION_NEIGHBOURS + 1).where(
        "key != query"
    )
    nearest = F.broadcast(
        _top_k_per_group(
            matches, "query", CALIBRATION_NEIGHBOURS, F.desc("score"), "vec_id"
        )
    )
    ground_truth = (
        index.postings.where("place = 0")
        .select("key", "permutation")
        .join(nearest, "key")
        .toArrow()
    )
    if not len(ground_truth):
        return index
    (pivot_vectors, prefix), depths, distances, baseline_distances = (
        index.pivots,
        [],
        [],
        [],
    )
    sample = index.pivots.in_order(pivot_vectors[:_ROW_BATCH_SIZE])[:, :prefix]
    for queries, vectors in _batch_by_dimension(index.probes):
        posting_lists = index.files[vectors.shape[1]]
        rankings = index.pivots.in_order(vectors)
        baseline_distances += (
            footrule_distances(sample, rankings[:, :prefix], len(pivot_vectors))
            .ravel()
            .tolist()
        )
        for key, ranking, scan_order in zip(
            queries["key"],
            rankings,
            posting_lists.pivots[posting_lists.of(rankings)],
            strict=True,
        ):
            if len(
                neighbours := ground_truth.filter(pc.equal(ground_truth["query"], key))
            ):
                permutations = _to_matrix(neighbours["permutation"])
                depths += [
                    np.isin(scan_order, perm[:POSTINGS_PER_VECTOR]).argmax() + 1
                    for perm in permutations
                ]
                distances += footrule_distances(
                    permutations, ranking[None, :prefix], len(pivot_vectors)
                )[0].tolist()
    n_required = math.ceil(target_recall * len(depths))
    n_visited = int(np.sort(depths)[(n_required + len(depths) - 1) // 2])
    reachable_distances = np.sort(np.compress(np.array(depths) <= n_visited, distances))
    radius = int(reachable_distances[n_required - 1])
    metrics = {
        "rerank_share": np.mean(np.array(baseline_distances) <= radius),
        "recall": np.sum(reachable_distances <= radius) / len(depths),
    }
    return replace(index, n_visited=n_visited, radius=radius, **metrics)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid and duplicate rows, and add a hash of the embedding as `key`."""
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_rows = rows.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    hash_parts = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "embedding")), 16, "0") for salt in (0, 1)
    ]
    return valid_rows.distinct().withColumn("key", F.unhex(F.concat(*hash_parts)))


def _sample_vectors(
    vectors: DataFrame, n_distinct: int, sample_size: int, seed: int
) -> pa.Table:
    """Sample at most `sample_size` vectors by hash. Pre-filtering keeps the top-k merge small."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(max(n_distinct, 1)))
    return (
        vectors.where(bucket < 2 * sample_size + 20)
        .orderBy(bucket, "key")
        .limit(sample_size)
        .toArrow()
    )


def _top_k_per_group(rows: DataFrame, group_col: str, count: int, *order) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= count)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def _batch_by_dimension(
    rows: pa.Table | pa.RecordBatch, batch_size: int | None = None
) -> Iterator[tuple]:
    """Yield `(rows, vectors)` batches of equal dimension, with vectors cast to float64 and scaled to avoid overflow."""
    dims = np.asarray(pc.list_value_length(rows["embedding"]))
    for dim in np.unique(dims):
        group = rows.filter(dims == dim)
        for start in range(0, len(group), batch_size or len(group)):
            batch = group.slice(start, batch_size)
            vectors = _to_matrix(batch["embedding"]).astype(np.float64)
            # Scaling by a power of two leaves cosine similarity unchanged.
            yield batch, np.ldexp(
                vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
            )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors[:, :width], [(0, 0), (0, max(width - vectors.shape[1], 0))])


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values.ravel())


def _with_permutations(
    rows: pa.RecordBatch, rankings: np.ndarray, prefix: int
) -> pa.RecordBatch:
    return rows.append_column(
        "permutation", _to_list_array(rankings[:, :prefix], np.full(len(rows), prefix))
    )


def _compute_permutations(
    pivots: _Pivots, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, vectors in _batch_by_dimension(batch, _ROW_BATCH_SIZE):
            yield _with_permutations(rows, pivots.in_order(vectors), pivots.prefix)


def _route_queries(
    pivots: _Pivots,
    by_length: dict[int, _PostingLists],
    n_visited: int,
    n_postings: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for queries, vectors in (
        group
        for batch in batches
        for group in _batch_by_dimension(batch, _ROW_BATCH_SIZE)
    ):
        if posting_lists := by_length.get(vectors.shape[1]):
            rankings = pivots.in_order(vectors)
            nearest = posting_lists.of(rankings)
            needs_more = (
                np.cumsum(posting_lists.sizes[nearest], axis=1)
                - posting_lists.sizes[nearest]
                < n_postings
            )
            query_idx, ranks = np.nonzero(
                needs_more | (np.arange(nearest.shape[1]) < n_visited)
            )
            list_idx = nearest[query_idx, ranks]
            shards = expand_ranges(
                posting_lists.first_shards[list_idx], posting_lists.n_shards[list_idx]
            )
            query_idx, pivot_ids = (
                np.repeat(values, posting_lists.n_shards[list_idx])
                for values in (query_idx, posting_lists.pivots[list_idx])
            )
            order = np.lexsort((shards, query_idx))
            starts = np.flatnonzero(
                mark_run_starts(query_idx[order]) | mark_run_starts(shards[order])
            )
            routed = _with_permutations(queries, rankings, pivots.prefix).take(
                query_idx[order[starts]]
            )
            routed = routed.append_column("shard", pa.array(shards[order[starts]]))
            yield routed.append_column(
                "pivots",
                _to_list_array(pivot_ids[order], np.diff(starts, append=len(order))),
            )


def _search_shard(
    postings: pa.Table,
    routed_queries: pa.Table,
    n_pivots: int,
    radius: float,
    count: int,
) -> Iterator[pa.Table]:
    """Yield each query's top matches from its assigned posting lists, reranking at least `count` vectors per list."""
    yield _select_top_matches(routed_queries, postings, np.zeros((3, 0)), count)
    postings_by_dim = {
        vectors.shape[1]: (rows, vectors)
        for rows, vectors in _batch_by_dimension(postings)
    }
    for queries, query_vectors in _batch_by_dimension(routed_queries):
        rows, vectors = postings_by_dim.get(query_vectors.shape[1]) or (None, None)
        if rows is None:
            continue
        permutations = _to_matrix(rows["permutation"])
        query_permutations = _to_matrix(queries["permutation"])
        pivot_ids = np.asarray(pc.list_flatten(queries["pivots"]))
        parent_idx = pc.list_parent_indices(queries["pivots"])
        posting_lists = _group_by_key(np.arange(len(rows)), rows["pivot"].to_numpy())
        matches = [np.zeros((3, 0))]
        for pivot, pivot_queries in _group_by_key(
            np.asarray(parent_idx), pivot_ids
        ).items():
            for batch in (
                np.array_split(
                    pivot_queries, math.ceil(len(pivot_queries) / _ROW_BATCH_SIZE)
                )
                if pivot in posting_lists
                else []
            ):
                distances = footrule_distances(
                    permutations[posting_lists[pivot]],
                    query_permutations[batch],
                    n_pivots,
                )
                is_candidate = (distances <= radius) | _bottom_k_mask(distances, count)
                scores = _masked_cosine_similarities(
                    query_vectors[batch], vectors[posting_lists[pivot]], is_candidate
                )
                query_idx, row_idx = np.nonzero(
                    is_candidate & _bottom_k_mask(-scores, count)
                )
                matches.append(
                    [
                        batch[query_idx],
                        posting_lists[pivot][row_idx],
                        scores[query_idx, row_idx],
                    ]
                )
        yield _select_top_matches(queries, rows, np.hstack(matches), count)


def _brute_force_search(
    queries: pa.Table, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries_by_dim = {
        vectors.shape[1]: (query_rows, _l2_normalise(vectors))
        for query_rows, vectors in _batch_by_dimension(queries)
    }
    for rows, vectors in (
        group for batch in batches for group in _batch_by_dimension(batch)
    ):
        if vectors.shape[1] in queries_by_dim:
            query_rows, query_vectors = queries_by_dim[vectors.shape[1]]
            scores = query_vectors @ _l2_normalise(vectors).T
            query_idx, row_idx = np.nonzero(_bottom_k_mask(-scores, count))
            yield from _select_top_matches(
                query_rows,
                rows,
                np.array([query_idx, row_idx, scores[query_idx, row_idx]]),
                count,
            ).to_batches()


def _group_by_key(values: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    unique_keys, counts = np.unique(keys, return_counts=True)
    return dict(
        zip(
            unique_keys.tolist(),
            np.split(values[np.argsort(keys)], np.cumsum(counts)[:-1]),
        )
    )


def _bottom_k_mask(values: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the `count` smallest values in each row, including ties."""
    kth = min(count, values.shape[1]) - 1
    return values <= np.partition(values, kth, axis=1)[:, kth, None]


def _masked_cosine_similarities(
    queries: np.ndarray, vectors: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of the pairs selected by `mask`, and -inf for all other pairs."""
    scores = np.full(mask.shape, -np.inf)
    pairs = np.argwhere(mask)
    for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        query_idx, row_idx = pairs[start : start + _PAIR_BATCH_SIZE].T
        scores[query_idx, row_idx] = np.einsum(
            "ij,ij->i", queries[query_idx], vectors[row_idx]
        )
    return scores / np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    )


def _select_top_matches(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, matches: np.ndarray, count: int
) -> pa.Table:
    """Select each query's top matches from (query index, row index, score) columns, as a `_MATCH_SCHEMA` table."""
    (query_idx, row_idx), scores = matches[:2].astype(np.int64), matches[2]
    order = np.lexsort(
        (row_idx, np.asarray(rows["vec_id"])[row_idx], -scores, query_idx)
    )
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    # Allow for duplicates: a vector can match once per posting list that contains it.
    top_idx = order[ranks < POSTINGS_PER_VECTOR * count]
    columns = [
        queries["key"].take(query_idx[top_idx]),
        rows["key"].take(row_idx[top_idx]),
        rows["vec_id"].take(row_idx[top_idx]),
    ]
    return pa.table([*columns, scores[top_idx]], ["query", "key", "vec_id", "score"])
