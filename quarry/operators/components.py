"""Connected components of a link table, by rounds of Spark joins.

Each round ties every node's larger neighbours to its smallest neighbour, then
every node and its smaller neighbours to the smallest of them.  Rounds are few:
about the logarithm of the component size.  A node with very many links is
pre-aggregated before its shuffle, and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.versions import Versions


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) to one row (node, component) for each linked node.

    ``component`` is the smallest node that the links reach.  Links may repeat and
    point either way; a link of a node with itself or with null says nothing.
    """
    rounds = Versions(links.sparkSession, "links")
    edges = rounds.put(links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                                F.least("a", "b").alias("v")).distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("v", "u")).toDF("x", "y")
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        large = (both.join(least, "x").where("y > x").select(F.col("y").alias("u"),
                                                             F.col("m").alias("v"))
                 .where("u <> v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = rounds.put(small.select("e.*").where("u <> v").distinct())
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum; both stand still once the components are stars."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
