"""Connected components of links between numbers, as joins and aggregates over tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from saleshouse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every end of a link with the smallest number it is connected to.

    ``links`` has two long columns a and b. Returns (node, root), one row per number that occurs, without
    the roots themselves. Large-star and small-star steps alternate: each hangs neighbours under the smallest
    one nearby, so long chains shrink fast. A node with very many links is one aggregate row and a join that
    Spark can split; its neighbours never meet in one place.
    """
    def star(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(star(links.select("a", "b")), "links")
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = star(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = stored(large, "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = stored(star(small), "small-star")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
