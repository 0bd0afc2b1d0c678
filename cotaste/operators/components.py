"""Connected components by alternating star contractions (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cotaste.operators.skew import salted_join
from cotaste.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node of a two-column edge list.

    Each component is labeled with its minimum node id.
    """
    oriented = edge_list.select(
        greatest(*edge_list.columns), least(*edge_list.columns)
    ).toDF("high", "low")
    edges = materialize(oriented.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    leaves = edges.select(col("high").alias("node"), col("low").alias("component"))
    return leaves.union(edges.select("low", "low").distinct())


def _lowest_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbors to the minimum node in its neighborhood."""
    joined = salted_join(edges, _lowest_neighbors(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the minimum node among them."""
    joined = salted_join(edges, _lowest_neighbors(edges, "high"), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbor has no other neighbor."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), F.sum("is_high").alias("n_lower")
    )
    return degrees.where("n_lower > 0 AND n > 1").isEmpty()
