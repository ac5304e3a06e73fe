"""Connected components by alternating large-star and small-star steps.

The algorithm (Kiveris et al., SoCC 2014) takes a logarithmic number of steps even for long chains.
It never collects a node's neighbours: each step is a per-node minimum and a skew-safe join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockwright.operators.skew import join_lookup
from stockwright.sources.storage import materialize


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(root) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, "root", "node", "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _get_min_neighbours(edges), "node", "root")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (node, is_upper)")
        .groupBy("node")
        .agg(expr("any(is_upper) AND count(*) > 1 AS unfinished"))
        .filter("unfinished")
        .isEmpty()
    )


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, ignoring self-loops."""
    endpoint_exprs = (f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root")
    directed_edges = materialize(
        edges.filter(f"{src} != {dst}").selectExpr(*endpoint_exprs)
    )
    while not _has_converged(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges.selectExpr(
        "explode(array(node, root)) AS node", "root AS component"
    ).distinct()
