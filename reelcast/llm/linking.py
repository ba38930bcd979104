"""Verify candidate pairs from LSH buckets and cluster near duplicates into classes.

These steps are shared by MinHash bands and SimHash block tables:

1. Documents are deduplicated by digest into nodes, so exact duplicates never generate pairs.
2. Each bucket is identified by its smallest node, its leader. Buckets with the same leader form a
   group, so a node's content is shuffled once or twice instead of once per table.
3. Large groups are split into blocks, and each pair of blocks (a tile) is a task of bounded size.
   Within a tile, pairs that share a bucket are verified as a matrix. A pair is counted only in the
   first table in which it collides, and a verified pair is called a link.
4. Instead of pairs, each task emits every node's link count and one edge of a spanning forest.
   The connected components of those edges are the classes.

Large groups of very similar documents avoid quadratic work. Members close enough to the group's
centre are guaranteed to form a clique, so their links are counted by aggregation and only pairs
involving other members are verified. When link counts are not needed, members are first compared with
a single block of the group, and those connected by that pass are not compared with each other further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir
from reelcast.llm.components import connected_components, local_connected_components
from reelcast.llm.words import mark_run_starts, iter_text_chunks
from reelcast.operators.joins import SideTable, lookup, salted_join
from reelcast.runtime import ship_package_to_workers

BLOCK_NODES = 400
BLOCK_BYTES = 2 << 20

_BLOCK_ID_EXPR = "pmod(xxhash64(node), n_blocks)"


class SimilarityCriterion(Protocol):
    """Defines when two documents' contents are near duplicates."""

    def links(
        self, contents: list[bytes], left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the index pairs whose contents are near duplicates."""

    def centre(self, contents: list[bytes]) -> bytes:
        """Return a consensus value representing what most of the contents share."""

    def central(self, contents: list[bytes], centre: bytes) -> np.ndarray:
        """Return a mask of the contents close enough to `centre` that any two of them must be near duplicates."""


def link_classes(
    signatures: DataFrame,
    with_content: Callable[[DataFrame], DataFrame],
    criterion: SimilarityCriterion,
    block_nodes: int = BLOCK_NODES,
    count_links: bool = True,
) -> DataFrame:
    """Add `class_id` and `n_links` to a materialized table of `doc_id`, `key`, `digest`, `buckets` and `n_bytes`.

    `buckets` holds one hash per LSH table, unique to that table. `with_content` adds a binary
    `content` column, about `n_bytes` in size, to a DataFrame that is unique on `key`.

    `n_links` counts the other rows that are exact or verified near duplicates, and is only added if
    `count_links` is set. `class_id` is the smallest id in the row's connected component, and `class_key`
    is the smallest `key` with that id.
    """
    ship_package_to_workers(signatures.sparkSession)
    scratch = ScratchDir(signatures.sparkSession, "links")
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    deduplicated = signatures.groupBy("digest").agg(
        F.min(sort_key).alias("first"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
        F.max("n_bytes").alias("n_bytes"),
    )
    # Sort first so that node ids are deterministic across task retries.
    nodes = scratch.store(
        deduplicated.sortWithinPartitions("digest").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    colliding_nodes = scratch.store(with_content(_find_colliding_nodes(nodes, scratch)))
    edges, roots = _Groups(colliding_nodes, criterion, block_nodes, scratch).link(
        count_links
    )

    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
    linked = linked.selectExpr(
        "digest",
        "first",
        "copies count",
        "coalesce(root, node) root",
        "copies - 1 + nvl(n_links, 0) n_links",
    )
    linked = scratch.store(linked.where("n_links > 0"))
    representatives = scratch.store(
        linked.groupBy("root").agg(F.min("first").alias("head"))
    )
    classes = lookup(linked, representatives, ["root"], spread_by=["digest"]).select(
        "digest", "head", "n_links"
    )
    scratch.discard(nodes, colliding_nodes, edges)
    representative = F.coalesce("head", sort_key)
    classified = salted_join(
        signatures, classes, ["digest"], ["doc_id", "key"], "left", key_counts=linked
    ).select(
        *signatures.columns,
        representative["doc_id"].alias("class_id"),
        representative["key"].alias("class_key"),
        F.zeroifnull("n_links").alias("n_links"),
    )
    return classified if count_links else classified.drop("n_links")


def _find_colliding_nodes(nodes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return nodes that share a bucket, with their bucket `leaders` per table (-1 for singleton buckets)."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("count")
    )
    shared_buckets = scratch.store(buckets.where("count > 1"))
    by_node = salted_join(
        entries,
        shared_buckets.drop("count"),
        ["bucket"],
        ["node"],
        "inner",
        shared_buckets,
    ).groupBy("node")
    leader_maps = by_node.agg(
        F.map_from_entries(F.collect_set(F.struct("bucket", "leader"))).alias(
            "leader_of"
        )
    )
    leaders = F.transform(
        "buckets", lambda bucket: F.coalesce(F.col("leader_of")[bucket], F.lit(-1))
    ).alias("leaders")
    return nodes.join(leader_maps, "node").select(
        "node", "first.key", "copies", "n_bytes", leaders
    )


class _Groups:
    """Candidate groups keyed by leader. `members` lists their nodes; `large` holds `n_blocks` for multi-block groups."""

    def __init__(
        self,
        colliding_nodes: DataFrame,
        criterion: SimilarityCriterion,
        block_nodes: int,
        scratch: ScratchDir,
    ):
        self.likeness = criterion
        self.block_nodes = block_nodes
        self.scratch = scratch
        self.members = colliding_nodes.withColumn(
            "leader", F.explode(F.array_remove(F.array_distinct("leaders"), -1))
        )
        block_counts = self.members.groupBy("leader").agg(
            self._blocks_for(F.lit(True)).alias("n_blocks")
        )
        self.large = self._by_leader(block_counts.where("n_blocks > 1"))

    def link(self, all_pairs: bool) -> tuple[DataFrame, DataFrame]:
        """Return `(node, root)` edges with partial `n_links` counts, and the connected components of those edges."""
        has_large_groups = not self.large.table.isEmpty()
        if all_pairs and has_large_groups:
            clique_edges = self._cliques()
            small_groups = _with_roots(
                self.large.join_to(self.members, ["node"], "anti"), clique_edges
            )
            edges = self._verified(
                small_groups.withColumn("n_blocks", F.lit(1)), "0L", "1L"
            )
            edges = edges.union(clique_edges).union(self._link_outsiders(clique_edges))
            return edges, connected_components(edges)
        members = (
            self.large.join_to(self.members, ["node"])
            .fillna(1, ["n_blocks"])
            .withColumn("root", F.col("node"))
        )
        edges = self._verified(members, _BLOCK_ID_EXPR, "1L")
        roots = connected_components(edges)
        if not has_large_groups:
            return edges, roots
        outlier_edges = self._link_outsiders(roots)
        return edges.union(outlier_edges), connected_components(
            roots.union(outlier_edges.select("node", "root"))
        )

    def _cliques(self) -> DataFrame:
        """Link the central members of large groups, assigning each node to the largest group where it is central.

        Each centre is computed from one block. It only affects how many comparisons are skipped, never the links.
        """
        criterion = self.likeness
        large_groups = self.large.join_to(self.members, ["node"], "inner")

        def find_centre(block: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "leader": block["leader"][:1],
                    "centre": [criterion.centre(block["content"].to_pylist())],
                }
            )

        def filter_central_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.select(["node", "copies", "leader", "n_blocks"]).filter(
                    _central_node_mask(batch, criterion)
                )

        first_blocks = (
            large_groups.where(f"{_BLOCK_ID_EXPR} = 0")
            .select("leader", "content")
            .groupBy("leader")
        )
        centres = self._by_leader(
            first_blocks.applyInArrow(find_centre, "leader long, centre binary")
        )
        central_nodes = centres.join_to(
            large_groups.drop("key", "leaders", "n_bytes"), ["node"], "inner"
        ).mapInArrow(
            filter_central_nodes, "node long, copies long, leader long, n_blocks long"
        )
        largest_group = F.max(F.struct("n_blocks", -F.col("leader"), "leader"))[
            "leader"
        ]
        assignments = self.scratch.store(
            central_nodes.groupBy("node", "copies").agg(largest_group.alias("leader"))
        )
        totals = assignments.groupBy("leader").agg(
            F.min("node").alias("root"), F.sum("copies").alias("n_rows")
        )
        return (
            self._by_leader(totals)
            .join_to(assignments, ["node"])
            .selectExpr("node", "root", "n_rows - copies n_links")
        )

    def _link_outsiders(self, roots: DataFrame) -> DataFrame:
        """In each large group, compare the members outside its largest component with the rest of the group."""
        members = _with_roots(self.large.join_to(self.members, ["node"], "semi"), roots)
        core_roots = (
            members.groupBy("leader", "root")
            .count()
            .groupBy("leader")
            .agg(F.max_by("root", "count").alias("core"))
        )
        members = self._by_leader(core_roots).join_to(members, ["node"])
        is_outlier = F.col("root") != F.col("core")
        block_counts = members.groupBy("leader").agg(
            self._blocks_for(is_outlier).alias("n_outer"),
            self._blocks_for(~is_outlier).alias("n_inner"),
        )
        candidates = self._by_leader(block_counts.where("n_outer > 0")).join_to(
            members, ["node"], "inner"
        )
        block_expr = "if(root = core, n_outer + pmod(xxhash64(node), n_inner), pmod(xxhash64(node), n_outer))"
        return self._verified(
            candidates.withColumn("n_blocks", F.expr("n_outer + n_inner")),
            block_expr,
            "n_outer",
        )

    def _by_leader(self, per_group: DataFrame) -> SideTable:
        return SideTable(self.scratch.store(per_group), ["leader"])

    def _blocks_for(self, condition: Column) -> Column:
        n_nodes = F.count_if(condition)
        n_bytes = F.sum(F.when(condition, F.col("n_bytes")))
        return F.ceil(
            F.greatest(
                n_nodes / self.block_nodes, F.least(n_nodes, n_bytes / BLOCK_BYTES)
            )
        )

    def _verified(self, members: DataFrame, block_expr: str, n_probe: str) -> DataFrame:
        """Verify the tiles that pair one of a group's first `n_probe` blocks with any of its `n_blocks`.

        Members with the same `root` are already connected, so they are not compared.
        """
        blocked = members.withColumn("block", F.expr(block_expr))
        replicated = blocked.withColumn(
            "other",
            F.expr(
                f"explode(sequence(0, if(block < {n_probe}, n_blocks, {n_probe}) - 1))"
            ),
        )
        tile = F.concat_ws(
            " ", "leader", F.least("block", "other"), F.greatest("block", "other")
        ).alias("tile")
        side = F.sign(F.col("block") - F.col("other")).cast("byte").alias("side")
        tiles = replicated.select(
            tile, side, "leader", "node", "root", "copies", "leaders", "content"
        )
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node")
        edges = sorted_tiles.mapInArrow(
            _make_tile_linker(self.likeness), "node long, root long, n_links long"
        )
        return self.scratch.store(edges)


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    return members.join(roots.select("node", "root"), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _central_node_mask(
    rows: pa.RecordBatch, criterion: SimilarityCriterion
) -> np.ndarray:
    groups = rows["leader"].to_numpy()
    is_central = np.zeros(len(rows), bool)
    for group in np.unique(groups):
        member_idx = np.flatnonzero(groups == group)
        centre = rows["centre"][member_idx[0]].as_py()
        for chunk_rows, contents in iter_text_chunks(rows["content"].take(member_idx)):
            is_central[member_idx[chunk_rows]] = criterion.central(contents, centre)
    return is_central


def _make_tile_linker(
    criterion: SimilarityCriterion,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most tiles have just two nodes, too few to justify a call each, so split batches at tile boundaries instead.
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            tile_starts = np.flatnonzero(
                mark_run_starts(rows["tile"].dictionary_encode().indices.to_numpy())
            )
            yield _compute_links(rows[: tile_starts[-1]], tile_starts[:-1], criterion)
            pending = [rows[tile_starts[-1] :]]
        yield from (
            _compute_links(rows, np.zeros(1, int), criterion) for rows in pending
        )

    return link_tiles


def _compute_links(
    rows: pa.RecordBatch, tile_starts: np.ndarray, criterion: SimilarityCriterion
) -> pa.RecordBatch:
    nodes, copies, sides, groups = (
        rows[name].to_numpy() for name in ("node", "copies", "side", "leader")
    )
    known_roots = rows["root"].to_numpy()
    roots = nodes.copy()
    n_links = np.zeros(len(rows), np.int64)
    for start, end in zip(tile_starts, [*tile_starts[1:], len(rows)]):
        leaders = (
            rows["leaders"][start:end].flatten().to_numpy().reshape(end - start, -1)
        )
        left_idx, right_idx = _candidate_pairs(
            leaders, groups[start], sides[start:end], known_roots[start:end]
        )
        if len(left_idx):
            is_link = criterion.links(
                rows["content"][start:end].to_pylist(), left_idx, right_idx
            )
            left_idx = left_idx[is_link]
            right_idx = right_idx[is_link]
            np.add.at(n_links, start + left_idx, copies[start + right_idx])
            np.add.at(n_links, start + right_idx, copies[start + left_idx])
            roots[start:end] = nodes[
                start + local_connected_components(end - start, left_idx, right_idx)
            ]
    return pa.record_batch({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _candidate_pairs(
    leaders: np.ndarray, group: int, sides: np.ndarray, roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs in a tile that have different roots and whose first shared bucket belongs to `group`."""
    left_rows = np.flatnonzero(sides <= 0)
    right_rows = np.flatnonzero(sides >= 0)
    same_bucket = (
        leaders[left_rows, None] == np.where(leaders < 0, -2, leaders)[right_rows]
    )
    first_leaders = np.take_along_axis(
        leaders[left_rows], same_bucket.argmax(axis=2), axis=1
    )
    is_candidate = (
        same_bucket.any(axis=2)
        & (first_leaders == group)
        & (roots[left_rows, None] != roots[right_rows])
    )
    left_idx, right_idx = np.nonzero(
        is_candidate if sides[0] else np.triu(is_candidate, 1)
    )
    return left_rows[left_idx], right_rows[right_idx]
