"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgap.session import checkpoint


def components(links: DataFrame) -> DataFrame:
    """Gives every node of ``links`` (a, b) a ``root`` that its component
    shares.

    Each round merges a node into the neighbour with the smallest random
    rank and relabels the links, which shrinks the graph by a constant
    factor in expectation, for chains and stars alike.
    """
    links = checkpoint(links.where("a != b").distinct())
    nodes, turn = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")), 0
    while not links.isEmpty():
        rank = lambda c: F.xxhash64(F.lit(turn), c)
        best = (links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                .groupBy("a").agg(F.min_by("b", rank(F.col("b"))).alias("b")))
        parent = checkpoint(best.select(F.col("a").alias("old"), F.when(rank(F.col("b")) < rank(F.col("a")), F.col("b")).otherwise(F.col("a")).alias("new")))
        nodes = checkpoint(nodes.join(parent, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root")))
        links = checkpoint(links.join(parent, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
                           .join(parent, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
                           .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        turn += 1
    return nodes
