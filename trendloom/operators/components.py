"""Connected components by iterative graph contraction.

Each node merges into the minimum of itself and its neighbours under a new pseudo-random ordering, and the edges are
rewritten between the merged nodes (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
The graph shrinks by a constant factor per iteration, even along chains, so the number of iterations is logarithmic
and the total cost stays within a small multiple of the first iteration's.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.operators.joins import (
    SkewedKey,
    join_edge_endpoints,
    lookup_join,
    checkpoint_with_size,
)
from trendloom.workspace import checkpoint, materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge (a, b, ...) into two rows (node, neighbour, ...) in a single scan."""
    directions = (
        F.struct(F.col(src).alias("node"), F.col(dest).alias("neighbour"))
        for src, dest in ("ab", "ba")
    )
    return edges.select(
        F.inline(F.array(*directions)),
        *(name for name in edges.columns if name not in ("a", "b"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` (smallest node ID) and its `size` for each `node` with an edge (a, b) to another node."""
    merges = []
    edges = _simplify_edges(edges)
    while not merges or not edges.isEmpty():
        merges.append(
            checkpoint_with_size(_find_merge_targets(edges, seed=len(merges)))
        )
        edges = _simplify_edges(
            join_edge_endpoints(edges, merges[-1]).selectExpr(
                "target_a AS a", "target_b AS b"
            )
        )

    last_merge = merges.pop()
    roots = last_merge.rows
    strategy = last_merge.strategy
    for merge in reversed(merges):
        target_key = SkewedKey(merge.rows, "target", spread_by="node")
        with_roots = target_key.join(
            merge.rows, roots.toDF("target", "root"), strategy, "left"
        )
        roots = with_roots.select("node", F.coalesce("root", "target").alias("target"))
        strategy = merge.strategy
    roots = checkpoint(roots)
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, "target", "node", "inner").select(
        "node", "component", "size"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct())


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str):
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"), F.col(node_col).alias("id")
        )

    # The minimum is partially aggregated map-side, so a hub's neighbours are never shuffled to a single task.
    min_key = F.least(F.min(sort_key("neighbour")), sort_key("node"))
    return symmetrize_edges(edges).groupBy("node").agg(min_key["id"].alias("target"))
