"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billgauge.llm.runtime import save
from billgauge.operators.joins import lookup


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root``, the smallest node in its connected component.

    Takes undirected edges ``a``, ``b``. Root nodes get no row of their own. Adjacency lists are
    never collected: the minimum neighbour is aggregated and joined back, so degree is unbounded.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = save(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = save(_small_star(save(_large_star(edges), "edges")).distinct(), "edges")
    return edges.selectExpr("high AS node", "low AS root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return lookup(edges, _get_min_neighbours(edges), ["high"]).selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("points_down") & (F.count("*") > 1)).alias("inner")
    )
    return not nodes.filter(F.col("inner")).count()
