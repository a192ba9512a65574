"""Quality rules whose thresholds follow the corpus.

Fixed rules drop texts that are too short or mostly repeated phrases.  The
other rules compare a text with its peers: quantile sketches of each figure
are built per language and source, merged per language for small groups, and
a text fails where it lies far outside the middle half of its group.  How far
follows the group and, as some groups are uniform, the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgap.llm.text import SPACES, WORD, whole
from reliefgap.session import checkpoint

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Distance from the middle half beyond which a text fails, in widths of it or
#: of the middle four fifths of the corpus, whichever is wider.
FENCE = 3.0
#: Figures compared within a group, and how far above the upper quartile a text
#: may always be: most texts have no symbols or repeated lines at all.
FIGURES = {"symbols": 0.1, "repeated_lines": 0.2, "word_length": 0.0}
#: Figures that can also be too small.
BOTH_WAYS = ["word_length"]
#: Smaller groups take their whole language's thresholds.
MIN_GROUP = 100


def text_figures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts of words, their characters, symbols, repeated lines and words
    in repeated three-word phrases, per document.

    A NULL text counts as empty.  Phrases are compared by 64-bit hash.
    """
    text = whole(text_col)
    base = docs.select(F.col(id_col).alias("id"), *[F.col(c).cast("string").alias(f"group{i}") for i, c in enumerate(group_cols)], text.alias("text"))
    split = base.select(
        "*", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    counted = split.select(
        "id", *[f"group{i}" for i in range(len(group_cols))], F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("if(size(words) < 3, array(), transform(sequence(0, size(words) - 3), i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))))").alias("phrases"))
    # only texts with a repeated phrase are sorted
    ordered = counted.withColumn("sorted", F.expr("if(size(array_distinct(phrases)) < size(phrases), sort_array(transform(phrases, (h, i) -> struct(h, i))), null)"))
    places = ordered.drop("phrases").withColumn("places", F.expr(
        "sort_array(transform(filter(sorted, (s, k) -> s.h <=> get(sorted, k - 1).h or s.h <=> get(sorted, k + 1).h), s -> s.i))"))
    covered = F.expr("aggregate(zip_with(places, slice(places, 2, size(places)), (a, b) -> coalesce(least(3, b - a), 3)), 0, (n, x) -> n + x)")
    return places.select("*", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")).drop("sorted", "places")


def _rates(rows: DataFrame) -> DataFrame:
    each = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).cast("double")
    return (rows.withColumn("symbols", each("n_symbols", "n_words")).withColumn("repeated_lines", each("n_dup_lines", "n_lines"))
            .withColumn("word_length", each("word_chars", "n_words")))


def _limits(sketches: DataFrame, corpus: DataFrame, keys: list[str]) -> DataFrame:
    """The smallest and largest accepted figures of each row's sketches."""
    limits = []
    for name, always in FIGURES.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        distance = F.greatest(FENCE * (high - low), FENCE * F.col(f"width_{name}"), F.lit(always))
        limits += [(low - distance if name in BOTH_WAYS else F.lit(0.0)).alias(f"least_{name}"), (high + distance).alias(f"most_{name}")]
    return sketches.crossJoin(F.broadcast(corpus)).select(*keys, *limits)


def group_limits(rows: DataFrame) -> DataFrame:
    """The accepted figures for each language and source."""
    sketches = checkpoint(rows.groupBy("group0", "group1").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(c).alias(c) for c in FIGURES]))
    merge = [F.kll_merge_agg_double(c).alias(c) for c in FIGURES]
    width = lambda c: F.kll_sketch_get_quantile_double(c, F.lit(0.9)) - F.kll_sketch_get_quantile_double(c, F.lit(0.1))
    # one row, without any if there are no texts
    corpus = sketches.groupBy(F.lit(1).alias("all")).agg(*merge).select(*[width(c).alias(f"width_{c}") for c in FIGURES])
    own = _limits(sketches, corpus, ["group0", "group1", "n"])
    names = [c for c in own.columns if c not in ("group0", "group1", "n")]
    wide = _limits(sketches.groupBy("group0").agg(*merge), corpus, ["group0"]).select(F.col("group0").alias("wide0"), *[F.col(c).alias(f"wide_{c}") for c in names])
    return own.join(wide, F.col("group0").eqNullSafe(F.col("wide0"))).select(
        F.col("group0").alias("of0"), F.col("group1").alias("of1"),
        *[F.when(F.col("n") < MIN_GROUP, F.col(f"wide_{c}")).otherwise(F.col(c)).alias(c) for c in names])


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Every document's figures, ``base_failed`` and ``kept``.

    NULL languages and sources form groups of their own.
    """
    rows = checkpoint(_rates(text_figures(docs, id_col, text_col, (lang_col, source_col))))
    limits = group_limits(rows)
    joined = rows.join(limits, F.col("group0").eqNullSafe(F.col("of0")) & F.col("group1").eqNullSafe(F.col("of1")))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    normal = F.lit(True)
    for c in FIGURES:
        normal = normal & F.col(c).between(F.col(f"least_{c}"), F.col(f"most_{c}"))
    return joined.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & normal).alias("kept"))
