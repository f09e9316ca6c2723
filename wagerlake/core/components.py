"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import join_dimension
from wagerlake.core.scratch import materialise


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = join_dimension(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star_step(edges: DataFrame, skew_of: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = join_dimension(edges, min_neighbours, "high", skew_of=skew_of)
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1").alias("unsettled")
    )
    return nodes.where("unsettled").isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` (minimum node id) of its connected component.

    ``edges`` has two columns of node ids. The result has no rows for the roots themselves.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = edges.where("high > low")
    while True:
        edges = materialise(_small_star_step(_large_star_step(edges), skew_of=edges))
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
