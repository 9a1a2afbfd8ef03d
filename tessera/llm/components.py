"""Connected groups of linked items, found by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved


def _fingerprint(links: DataFrame) -> tuple:
    """Tells one set of links from another without looking at them one by one."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest ``component`` member for every ``node`` that ``links`` (a, b) connect with another.

    Each pass ties all neighbours of an item to the smallest of them, first the larger
    neighbours and then the smaller ones, until every group is a star around its smallest
    member. Passes grow with the logarithm of the longest chain, and minima are taken before rows
    move, so a hub with millions of links is no hot spot.
    """
    edges = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(edges.distinct())
    before, now = None, _fingerprint(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("_m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("_m").alias("b")).where(F.col("a") != F.col("b"))
        edges = saved(small.unionByName(least.select("a", F.col("_m").alias("b"))).distinct())
        before, now = now, _fingerprint(edges)
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
