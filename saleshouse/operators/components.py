"""Connected components of links, for tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, least): for every end of a link (a, b) that isn't itself the smallest it can reach, that smallest end.

    Each round hangs every node's neighbours under the smallest of them, first the larger neighbours, then the smaller
    ones, which shortens chains quickly; it ends when nothing changes. A node with very many links is one row of an
    aggregate.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def digest(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now, before, edges = digest(links), None, ordered(links).checkpoint()
    while now != before:
        near = edges.union(edges.select("b", "a"))
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = ordered(near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))).checkpoint()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = ordered(larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)).checkpoint()
        now, before = digest(edges), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("least"))
