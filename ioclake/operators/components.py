"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ioclake.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges ``a, b`` with the smallest node it is connected to.

    Distributed union-find by alternating stars: every node's larger neighbours
    are linked to its smallest one, then its smaller neighbours, until each
    component is a star around its smallest node. The rounds needed grow with
    the logarithm of the longest path. Each round is a written table, so a lost
    executor costs one round at most. Returns ``node, component``; self-loops,
    repeated edges and nulls are ignored, and without edges there are no rows.
    """
    before = None
    stars = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                   .where("a is not null and b is not null and a <> b").distinct(), "edges")
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select("node", F.col("to").alias("component")).union(
                stars.select(F.col("to"), F.col("to")).distinct())
        before = state
        both = stars.union(stars.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = stored(large.distinct(), "large_stars")
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        stars = stored(small.union(least.select("node", "least")).distinct(), "stars")
