"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an edge, component being the smallest node that it is connected with.

    Edges are rewired to ever smaller neighbours until each node points at its component's smallest
    one, which takes a number of rounds logarithmic in the graph's size. Each round is a grouping and a join,
    written under the session's checkpoint folder. Loops, repeated edges and nulls are ignored.
    """
    stars = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("to"))).distinct().checkpoint())
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = (both.where("to > node").join(least, "node")
                  .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        stars = (larger.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
                 .unionByName(least.select("node", F.col("least").alias("to"))).distinct().checkpoint())
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen = now
    return stars.select("node", F.col("to").alias("component")).unionByName(
        stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
