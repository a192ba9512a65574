"""Personal data in text: fixed patterns and bootstrapped contexts.

Fixed patterns find e-mail and IP addresses, card and phone numbers.  These
seeds teach lexical patterns: the word before an identifier, the word after
it, and both.  Patterns and identifiers form a graph that is scored in turns.  A pattern's score is the
share of a kind among its known words: identifiers of any kind, and dates,
times, amounts and short words, which are none.  Unknown words do not count
against it.  An unknown word's score is the chance that at least one of its
patterns is right.  Those above ``CONFIDENT`` join the known ones, until a
turn adds none, so new identifiers are found where the fixed patterns fail.
They must still look like their kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgap.llm.spans import by_document, find, outside
from reliefgap.session import checkpoint

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = "A-Za-z0-9._%+-"
#: A match can only begin where a run of its characters begins or the match
#: before ended, and runs are never given back, so long runs take linear time.
PATTERNS = {
    "email": ("@", rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"),
    "card": (r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: Words with a digit or @ that could be identifiers.
_CANDIDATE = ("[0-9@]", r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
#: Numbers that identify nobody: years, dates, times, amounts and ordinals.
_ORDINARY = (r"^[^\p{L}0-9]*(?:[12][0-9]{3}(?:[-/\x{2013}][0-9]{2,4})?|[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2(?:[0-9]{2}){1,2}"
             r"|[0-9]{1,2}(?::[0-9]{2}){1,2}|[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]+\.[0-9]{1,2}|[0-9]+(?:s|st|nd|rd|th))[^\p{L}0-9]*$")
#: What identifiers of each kind look like at least, beyond the fixed patterns.
SHAPES = {
    "email": r"^[^@]*[\p{L}0-9][^@]*(?:@|[(\[{]at[)\]}])[^@]*[\p{L}0-9][^@]*$",
    "ip": r"^[^\p{L}0-9]*[0-9]{1,3}(?:[^\p{L}0-9]{1,3}[0-9]{1,3}){3}(?:[:/][0-9]+)?[^\p{L}0-9]*$",
    "card": r"^[^\p{L}0-9]*(?:[0-9][^\p{L}0-9]?){12,18}[0-9][^\p{L}0-9]*$",
    "phone": r"^[^\p{L}0-9]*(?:[0-9][^\p{L}0-9]{0,2}){5,14}[0-9][^\p{L}0-9]*$",
}
#: The kind of words known to be no identifiers.
NONE = "none"
CONFIDENT = 0.8
#: Known identifiers a pattern needs.
SUPPORT = 3


def _valid() -> Column:
    value = F.col("value")
    digits = F.regexp_replace("value", "[^0-9]", "")
    small = F.forall(F.split("value", r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
        F.split("value", r"\."), lambda p: F.right(p, F.lit(3)).try_cast("int") <= 255)
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise(
        d.try_cast("int") * 2 - F.when(d.try_cast("int") > 4, 9).otherwise(0)))
    luhn = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0
    return (F.when(F.col("kind") == "email", value.isNotNull()).when(F.col("kind") == "ip", small)
            .when(F.col("kind") == "card", F.length(digits).between(14, 19) & luhn).otherwise(F.length(digits).between(10, 15)))


def spread(edges: DataFrame) -> DataFrame:
    """Scores the graph of (pattern, instance, kind), kind NULL if unknown
    and ``NONE`` for what is no identifier.

    Returns the (instance, kind) pairs found beyond the known ones.
    """
    edges = checkpoint(edges.distinct())
    pairs = edges.select("pattern", "instance").distinct()
    known = edges.where("kind is not null").select("instance", "kind", F.lit(False).alias("new")).distinct()
    while True:
        support = pairs.join(known, "instance").groupBy("pattern", "kind").agg(F.count("*").alias("hits"))
        totals = support.groupBy("pattern").agg(F.sum("hits").alias("total"))
        good = (support.where((F.col("hits") >= SUPPORT) & (F.col("kind") != NONE)).join(totals, "pattern")
                .withColumn("score", F.col("hits") / (F.col("total") + 0.1)).where(F.col("score") >= CONFIDENT))
        scored = (edges.where("kind is null").select("pattern", "instance").join(good, "pattern").join(known.select("instance"), "instance", "left_anti")
                  .groupBy("instance", "kind").agg((1 - F.exp(F.sum(F.log(1 - F.col("score"))))).alias("score")))
        found = checkpoint(scored.groupBy("instance").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")).withColumn("new", F.lit(True)))
        if found.isEmpty():
            return known.where("new").select("instance", "kind")
        known = checkpoint(known.unionByName(found))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans: the columns of ``spans.find`` and ``base``, true for those
    of the fixed patterns.  NULL and empty texts have none."""
    rows = find(docs, PATTERNS | {"candidate": _CANDIDATE}, id_col, text_col)
    base = rows.where((F.col("kind") != "candidate") & _valid()).withColumn("base", F.lit(True))
    free = outside(rows.where("kind = 'candidate'"), base)
    before = F.lower(F.regexp_extract("left", r"([\p{L}]+)[^\p{L}0-9\n]{0,3}$", 1))
    after = F.lower(F.regexp_extract("right", r"^[^\p{L}0-9\n]{0,3}([\p{L}]+)", 1))
    around = F.array(F.when(before != "", F.concat(before, F.lit(" _"))), F.when(after != "", F.concat(F.lit("_ "), after)),
                     F.when((before != "") & (after != ""), F.concat_ws(" _ ", before, after)))
    ordinary = (F.length("value") < 6) | F.col("value").rlike(_ORDINARY)
    edges = base.select(around.alias("around"), F.col("value").alias("instance"), "kind").unionByName(
        free.select(around.alias("around"), F.col("value").alias("instance"), F.when(ordinary, NONE).alias("kind")))
    edges = edges.select(F.explode("around").alias("pattern"), "instance", "kind").where("pattern is not null")
    found = spread(edges).select(F.col("instance").alias("value"), F.col("kind").alias("new_kind"))
    looks = F.lit(False)
    for kind, shape in SHAPES.items():
        looks = looks | ((F.col("new_kind") == kind) & F.col("value").rlike(shape))
    added = free.join(found.where(looks), "value").withColumn("kind", F.col("new_kind")).withColumn("base", F.lit(False))
    return base.unionByName(added.select(*base.columns))


def personal_data_by_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per kind, a checksum of the fixed patterns' spans and all spans."""
    return by_document(docs, personal_data(docs, id_col, text_col), KINDS, id_col, text_col)
