"""Positions of pattern matches in whole texts, as rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefgap.llm.text import whole
from reliefgap.session import checkpoint


def find(docs: DataFrame, patterns: dict[str, tuple[str, str]], id_col: str, text_col: str) -> DataFrame:
    """Leftmost non-overlapping matches of each kind's pattern.

    ``patterns`` maps a kind to a cheap pattern that any text with a match
    contains, and the pattern proper.  Columns: ``id``, ``mark`` (a hash of
    the text, which tells rows with the same id apart), ``kind``, ``start``
    and ``end`` in code points, ``value``, and ``left`` and ``right``, the
    characters between the match and its neighbours of the same kind.
    """
    text = F.col("text")
    base = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"))
    none = F.expr("cast(array() as array<struct<kind string, gap int, left string, head string, value string>>)")

    def matches(kind: str, hint: str, pattern: str) -> Column:
        parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, value: F.struct(
            F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.substring(gap, -40, 40).alias("left"), F.left(gap, F.lit(40)).alias("head"), value.alias("value")))
        # the last gap has no match, but follows one
        return F.when(text.rlike(hint), F.filter(parts, lambda m, i: m["value"].isNotNull() | (i > 0))).otherwise(none)

    every = F.concat(*[matches(kind, hint, pattern) for kind, (hint, pattern) in patterns.items()])
    rows = base.select("id", F.xxhash64("text").alias("mark"), F.posexplode(every).alias("n", "m"))
    rows = rows.select("id", "mark", "n", "m.*").distinct()
    in_order = Window.partitionBy("id", "mark", "kind").orderBy("n")
    upto = F.sum(F.col("gap") + F.length("value")).over(in_order)
    return checkpoint(rows.select("id", "mark", "kind", (upto - F.length("value")).alias("start"), upto.alias("end"), "value", "left",
                                  F.lead("head").over(in_order).alias("right")).where("value is not null"))


def outside(candidates: DataFrame, base: DataFrame) -> DataFrame:
    """The candidates that share no character with a base span.

    Of the base spans that begin before a candidate ends, none may end after
    it begins.
    """
    rows = candidates.withColumn("base", F.lit(False)).unionByName(base)
    place = F.when(F.col("base"), F.col("start")).otherwise(F.col("end"))
    upto = F.max(F.when(F.col("base"), F.col("end"))).over(Window.partitionBy("id", "mark").orderBy(place, "base"))
    return rows.withColumn("upto", upto).where(~F.col("base") & (F.coalesce("upto", F.lit(0)) <= F.col("start"))).select(*candidates.columns)


def span_text(rows: Column, kinds: list[str]) -> Column:
    """kind:start:end of all spans by start, then kind as listed."""
    order = F.transform(rows, lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("k"), s["end"], s["kind"]))
    return F.concat_ws(",", F.transform(F.sort_array(order), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def by_document(docs: DataFrame, spans: DataFrame, kinds: list[str], id_col: str, text_col: str) -> DataFrame:
    """One row per document: counts and a checksum of the base spans, and
    all spans.  ``spans`` has the columns of ``find`` and ``base``."""
    span = F.struct("kind", "start", "end")
    found = spans.groupBy("id", "mark").agg(
        *[F.count(F.when(F.col("base") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in kinds],
        F.collect_list(F.when(F.col("base"), span)).alias("base_spans"), F.collect_set(span).alias("all_spans"))
    rows = docs.select(F.col(id_col).alias("own_id"), F.xxhash64(whole(text_col)).alias("own_mark"))
    joined = rows.join(found, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_mark") == F.col("mark")), "left")
    return joined.select(
        F.col("own_id").alias(id_col), *[F.coalesce(f"n_{k}", F.lit(0).cast("long")).alias(f"n_{k}") for k in kinds],
        F.sha2(F.coalesce(span_text(F.col("base_spans"), kinds), F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(span_text(F.col("all_spans"), kinds), F.lit("")).alias("spans"))
