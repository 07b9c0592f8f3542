"""Distributed connected components using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.llm.frames import saved, with_salted_aggregate


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, omitting those root nodes.

    ``edges`` has columns a and b, of any orderable type. Edges with a null endpoint are ignored.
    Large-star and small-star steps alternate until every component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The iteration count grows with the
    logarithm of the longest path, and the edge count never increases. Edges of high-degree nodes
    are salted to mitigate skew.
    """
    valid_edges = edges.filter(F.col("a") != F.col("b"))
    graph = saved(
        valid_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while not _is_star_forest(graph):
        graph = saved(_small_star(_large_star(graph)).distinct())
    return graph.toDF("node", "component")


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. Isolated nodes map to themselves."""
    joined_df = df.join(
        components.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined_df.withColumn("component", F.coalesce("component", node_col))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = with_salted_aggregate(
        _symmetrize_edges(edges), "node", "least", F.min, "neighbour", "neighbour"
    )
    larger_neighbours = neighbours.filter("neighbour > node")
    return larger_neighbours.selectExpr(
        "neighbour AS high", "least(node, least) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    smaller_neighbours = with_salted_aggregate(
        edges, "high", "least", F.min, "low", "low"
    )
    return smaller_neighbours.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = _symmetrize_edges(edges).groupBy("node")
    degrees = degrees.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return degrees.filter("least < node AND degree > 1").isEmpty()
