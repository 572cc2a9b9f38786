"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coldshelf.functions.sql_text import named
from coldshelf.llm.frames import checkpoint_to_scratch


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node has either a single edge to a smaller node, or only edges from larger nodes."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, is_leaf)")
    degrees = endpoints.groupBy("id").agg(
        *named(degree="count(*)", down="sum(is_leaf)")
    )
    return degrees.filter("down > 0 AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(*named(smallest="min(root)"))
        .withColumnRenamed("node", "root")
    )
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(*named(smallest="min(root)"))
    return edges.join(min_neighbours, "node").selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Given ``(node, root)`` edges, map each ``node`` to the minimum node in its component, returned as ``root``.

    Component roots have no row of their own. Adjacency lists are never collected, so node degree is not limited.
    """
    edges = links.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    while not _is_star_forest(
        edges := checkpoint_to_scratch(edges.distinct(), "components")
    ):
        edges = _small_star(_large_star(edges))
    return edges
