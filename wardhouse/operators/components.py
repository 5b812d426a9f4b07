"""Connected components of items that share values.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Paths shrink geometrically, the edge count never grows, and each
node's neighbours are aggregated to their minimum before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import lookup
from wardhouse.scratch import materialize, release


def connected_components(
    memberships: DataFrame, item_col: str, value_col: str, component_col: str
) -> DataFrame:
    """Map each item to ``component_col``, the smallest item reachable through shared values.

    Isolated items and the smallest item of each component are omitted from the result.
    """
    # Link each item to the smallest item with the same value instead of generating all pairs.
    adjacency = memberships.select(
        F.col(value_col).alias("centre"), F.col(item_col).alias("neighbour")
    )
    edges = materialize(_as_edges(_with_min_neighbour(adjacency)), "links")
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)), "links")
        release(previous_edges)
    return edges.select(
        F.col("high").alias(item_col), F.col("low").alias(component_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("centre")).agg(
        F.min("low").alias("least")
    )
    larger_neighbours = edges.selectExpr("low AS centre", "high")
    return lookup(larger_neighbours, min_neighbours, ["centre"]).selectExpr(
        "high", "coalesce(least, centre) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    smaller_neighbours = _with_min_neighbour(
        edges.selectExpr("high AS centre", "low AS neighbour")
    )
    return _as_edges(
        smaller_neighbours.selectExpr(
            "explode(array(centre, neighbour)) AS neighbour", "least"
        )
    )


def _with_min_neighbour(neighbours: DataFrame) -> DataFrame:
    min_neighbours = neighbours.groupBy("centre").agg(F.min("neighbour").alias("least"))
    return lookup(neighbours, min_neighbours, ["centre"], "inner")


def _as_edges(neighbours: DataFrame) -> DataFrame:
    return (
        neighbours.filter("neighbour != least")
        .selectExpr("neighbour AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every component is a star: any node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    violates_star = (F.count("*") > 1) & F.bool_or("points_down")
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
