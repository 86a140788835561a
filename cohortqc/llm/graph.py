"""Connected components of a large edge list, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortqc.runtime import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)``: the smallest id it can reach.

    Each round hangs every node's larger neighbours below its smallest one (large star), then
    does the same with its smaller neighbours (small star), until each component is one star
    around its smallest id. A round's edges are written and read back, so the plan stays short
    and a lost executor repeats one round at most. Loops and null ends are ignored.
    """
    stars = settle(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        seen = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        large = both.join(least, "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        stars = settle(large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(least).distinct())
