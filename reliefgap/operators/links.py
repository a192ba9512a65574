"""Groups of things that are joined by links, however long the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgap.session import checkpoint


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that has a link to
    another node; ``root`` is the smallest node of its group.

    Alternates the large-star and small-star steps of Kiveris et al. (2014).
    Each step points nodes at the smallest neighbour they know of, so long
    chains take a logarithmic number of rounds.  Neighbours are reduced to
    their minimum before any join, so a node with very many links never
    becomes one task's list.
    """
    smaller, larger = F.least("a", "b"), F.greatest("a", "b")
    edges = checkpoint(links.where("a != b").select(larger.alias("a"), smaller.alias("b")).distinct())
    state = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(smaller).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        edges = checkpoint(small.unionByName(least.withColumnRenamed("least", "b")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
