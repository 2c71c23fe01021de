"""Distributed connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.operators.lookup import join_lookup
from tallyfit.sources.workspace import checkpoint_df


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given (``node``, ``root``) edges.

    The smallest node itself has no output row. Each iteration connects a node's smaller neighbours
    to the smallest of them and then applies pointer jumping, so the number of iterations is
    logarithmic in the longest path. Skewed joins on high-degree nodes are split.
    """
    edges = edges.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    while not _is_star_forest(edges := checkpoint_df(edges.distinct())):
        min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        rewired_edges = join_lookup(edges, min_roots, ["node"]).selectExpr(
            "IF(root = lowest, node, root) AS node", "lowest AS root"
        )
        edges = join_lookup(
            rewired_edges, min_roots.withColumnRenamed("node", "root"), ["root"]
        ).selectExpr("node", "coalesce(lowest, root) AS root")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, as_node)")
    node_status = endpoints.groupBy("id").agg(
        F.expr("max(as_node) = 1 AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").count() == 0
