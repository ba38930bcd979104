"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir
from reelcast.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected `(node, root)` edges, map each non-root `node` to its component's minimum node, `root`.

    Each step only aggregates and joins edges, so a high-degree node does not overload a single task.
    The number of iterations is logarithmic in the length of the longest path.
    """
    scratch = ScratchDir(edges.sparkSession, "components")
    edges = edges.selectExpr(
        "greatest(node, root) as node", "least(node, root) as root"
    ).where("node != root")
    while True:
        # Small-star: connect each node's smaller neighbours to its minimum neighbour.
        min_roots = scratch.store(
            edges.groupBy("node").agg(F.min("root").alias("smallest"))
        )
        relinked_edges = (
            edges.join(min_roots, "node")
            .where("root != smallest")
            .select("root", "smallest")
        )
        stars = scratch.store(
            relinked_edges.union(min_roots).toDF("node", "root").distinct()
        )
        scratch.discard(edges, min_roots)
        if _is_star_forest(stars):
            return stars
        # Large-star: connect each node's larger neighbours to its minimum neighbour, if it has a smaller neighbour.
        min_roots = scratch.store(
            stars.groupBy(F.col("node").alias("root")).agg(
                F.min("root").alias("smallest")
            )
        )
        relinked_edges = lookup(stars, min_roots, ["root"], spread_by=["node"])
        edges = scratch.store(
            relinked_edges.selectExpr("node", "coalesce(smallest, root) as root")
        )
        scratch.discard(stars, min_roots)


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node of each node's component, computed in memory. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one root and that no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) as (node, n_roots)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("n_roots").alias("n_roots"), F.count("*").alias("n_edges")
    )
    return not degrees.where("n_roots > 0 and n_edges > 1").count()
