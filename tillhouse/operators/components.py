"""Compute connected components by iterative graph contraction.

Each iteration assigns every node a leader at most two hops away and rewrites the edges to connect
leaders. A star of any size collapses in one iteration and a chain shrinks to about a third, so the number
of iterations is logarithmic in the length of the longest chain, and each one processes a smaller graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``leader`` for each BIGINT node linked to another node by an edge (``a``, ``b``).

    Two nodes are connected if and only if they share a leader, which is an arbitrary node of their component.
    """
    edges = _normalize_edges(edges)
    leader_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = _select_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        edges = _normalize_edges(
            relabel(relabel(edges, "a", leaders, "b"), "b", leaders, "a")
        )

    if not leader_mappings:
        return edges.toDF("node", "leader")
    components = leader_mappings.pop()
    while leader_mappings:
        components = materialize(
            relabel(leader_mappings.pop(), "leader", components, "node")
        )
    return components


def relabel(
    df: DataFrame, column: str, leaders: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders. Nodes without a leader are left unchanged."""
    replacements = leaders.selectExpr(f"node AS {column}", "leader AS replacement")
    joined = lookup(df, replacements, [column], spread_by=spread_by)
    return joined.withColumn(column, F.coalesce("replacement", column)).select(
        *df.columns
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select a leader within two hops of each node.

    The leader is the node's lowest-hash neighbour or that neighbour's lowest-hash neighbour, whichever
    hashes lower. Ordering by id instead would shorten a chain of increasing ids by only one hop per iteration.
    """

    def sort_key(node_col: str) -> str:
        return f"struct(xxhash64({seed}, {node_col}) AS luck, {node_col} AS id)"

    min_neighbours = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr(f"min({sort_key('neighbour')}).id AS leader"))
    )
    two_hops = relabel(
        min_neighbours.selectExpr("node", "leader AS near", "leader AS far"),
        "far",
        min_neighbours,
        "node",
    )
    return materialize(
        two_hops.selectExpr(
            "node", f"least({sort_key('near')}, {sort_key('far')}).id AS leader"
        )
    )
