"""Connected components of a link table, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links(a, b)``; the component is its smallest node.

    Each round hangs the larger neighbours of every node, then the smaller ones, below the
    smallest neighbour, until nothing changes; the number of rounds grows with the logarithm
    of the component's size. No node's neighbours are ever gathered in one row. Every round
    is checkpointed, so a lost executor costs one round at most. Links with a null end or
    from a node to itself count for nothing.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
