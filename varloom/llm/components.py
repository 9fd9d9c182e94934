"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.llm.texts import saved


def _stars(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours, and the node, to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct())


def _roots(links: DataFrame) -> DataFrame:
    """Link every node's smaller neighbours, and the node, to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is the smallest node reachable.

    Links of a node to itself and repeated links are ignored; no links give no
    rows. Each pass is two joins whose hubs adaptive execution can split, and
    ends in a stored table; the number of passes grows with the logarithm of
    the longest chain.
    """
    links = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        links = saved(_roots(_stars(links)), "links")
