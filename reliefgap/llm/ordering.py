"""Places of rows in a global order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefgap.session import checkpoint


def number_rows(rows: DataFrame, group: str, order: list[str | Column]) -> DataFrame:
    """Adds ``place`` (from 0, by ``order``) and ``total`` within each group.

    Rows are dealt out by ranges of the group and the order, so a group of
    any size spreads over tasks; the groups' counts per range then shift the
    places.  Rows equal in everything keep the order they are read in, which
    also lets a much repeated row spread.  ``group`` must not be NULL; pass
    narrow rows, which are written twice.
    """
    keys = [group, *order, "tie"]
    read = checkpoint(rows.withColumn("tie", F.monotonically_increasing_id()))
    dealt = checkpoint(read.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    # the upper bits of these ids are the partition, the lower 33 the row's place in it
    dealt = dealt.withColumn("part", F.shiftright("at", 33))
    counts = dealt.groupBy(group, "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    shifts = counts.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total"))
    return dealt.join(shifts, [group, "part"]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "total")
