"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored


def _point_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each node's edges by edges to the least node among it and its neighbours.

    With ``larger_only`` the node's larger neighbours are pointed there, else the node
    itself and its smaller neighbours.
    """
    if larger_only:
        sides = edges.union(edges.select("b", "a"))
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return moved.where("a != b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge and none ends at a node that has one itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("own"), F.lit(0).alias("met")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("own").alias("own"), F.max("met").alias("met")).where("own + met > 1").where("own > 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is linked with, directly or not.

    ``links`` has the two integer columns ``a`` and ``b``; the order within a link, repeats,
    nulls and links of a node with itself do not matter. Nodes that are the least of
    their component are left out. Every pass points nodes to smaller neighbours and is
    written out; their number grows with the logarithm of the longest chain.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges = stored(_point_to_least(_point_to_least(edges, True), False), "links")
        if _settled(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
