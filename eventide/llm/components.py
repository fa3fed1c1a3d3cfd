"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node beside it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def _settled(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has one only, which itself has none."""
    above = edges.groupBy("a").agg(F.count("*").alias("n"))
    below = edges.select(F.col("b").alias("a"), F.lit(2).cast("long").alias("n")).distinct()
    # A node that is on both sides, or on the left twice, sums to more than it may.
    return above.unionByName(below).groupBy("a").agg(F.sum("n").alias("n")).where("n > 2").isEmpty() and above.where("n > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(id, component): for every node with a link, the smallest node it reaches.

    ``links`` has two columns a and b of ids, in any direction and with
    repeats; links from a node to itself are ignored. The number of rounds
    grows with the logarithm of the longest chain. Nodes that are smallest in
    their component have no row.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(edges):
        edges = materialize(_small_star(_large_star(edges).distinct()).distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
