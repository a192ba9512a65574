"""Secrets in text: fixed patterns and a battery of randomness tests.

Long words with digits are candidates.  Each is tested as the narrowest
encoding it fits: a chi-squared test of uniform characters, a runs test of
upper and lower halves of the alphabet, and a test of equal neighbours.  A
candidate that any test rejects is not random.  For the others there are two
chances that ordinary text looks like this: that it repeats characters so
rarely, and that it has such pairs of neighbours, by the pairs counted over
the corpus.  The smaller one goes through false-discovery control over all
candidates, so short words need stronger evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefgap.llm.spans import by_document, find, outside
from reliefgap.llm.text import whole
from reliefgap.session import checkpoint

KINDS = ["assign", "access", "hex", "random"]
_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (r"[:=]", _ASSIGN),
    "access": ("AKIA", r"AKIA[A-Z0-9]{16,}"),
    "hex": (r"[0-9a-f]{24}", r"[0-9a-f]{24,}"),
}
_CANDIDATE = (r"[A-Za-z0-9+/_-]{16}", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+")
#: Encodings by their alphabets, narrowest first.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
#: A test rejects randomness below this chance.
REJECT = 0.001
#: Share of false findings allowed.
DISCOVERY = 0.01


def tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z (logistic approximation)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(rows: DataFrame) -> DataFrame:
    """Adds ``random`` (no test rejects) and ``chance``, that of ordinary
    text repeating characters as rarely as ``value`` does."""
    size, value = F.length("value"), F.col("value")
    fits, letters, halves = F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("string")
    for name, alphabet in reversed(ENCODINGS.items()):
        inside = F.length(F.translate("value", alphabet, "")) == 0
        bits = "0" * (len(alphabet) // 2) + "1" * (len(alphabet) - len(alphabet) // 2)
        fits, letters = F.when(inside, name).otherwise(fits), F.when(inside, len(alphabet)).otherwise(letters)
        halves = F.when(inside, F.translate("value", alphabet, bits)).otherwise(halves)
    counts = F.transform(F.array_distinct(F.split("value", "")), lambda c: size - F.length(F.replace(value, c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n * n)
    rows = rows.select("*", fits.alias("encoding"), letters.alias("k"), halves.alias("halves"), squares.alias("squares"), size.alias("n"))
    n, k = F.col("n").cast("double"), F.col("k").cast("double")
    chi = k / n * F.col("squares") - n
    uniform = tail((F.pow(chi / (k - 1), F.lit(1 / 3)) - (1 - 2 / (9 * (k - 1)))) / F.sqrt(2 / (9 * (k - 1))))
    ones = F.length(F.replace("halves", F.lit("0"), F.lit(""))).cast("double")
    expected = 2 * ones * (n - ones) / n + 1
    spread = F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9))
    runs = 1 + F.regexp_count("halves", F.lit("(?<=0)1|(?<=1)0"))
    runs_chance = 2 * tail(F.abs(runs - expected) / F.sqrt(spread))
    equal = F.regexp_count("value", F.lit(r"(.)(?=\1)"))
    serial = tail((equal - (n - 1) / k - 0.5) / F.sqrt((n - 1) / k))
    pairs = n * (n - 1) / k  # twice as many equal pairs as random characters give
    chance = tail((pairs - (F.col("squares") - n) / 2) / F.sqrt(pairs))
    return rows.withColumn("random", F.least(uniform, runs_chance, serial) >= REJECT).withColumn("chance", chance)


def _neighbours(rows: DataFrame) -> DataFrame:
    """Each ``value``'s pairs of neighbours, the first after a space."""
    marked = F.concat(F.lit(" "), "value")
    return rows.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.length("value")), lambda i: F.substring(marked, i, F.lit(2)))).alias("pair"))


def pair_chances(docs: DataFrame, text_col: str) -> DataFrame:
    """Log chance of a character after another in the words of the corpus
    that are too short to be candidates, each pair seen once more."""
    words = (docs.select(F.explode(F.regexp_extract_all(whole(text_col), F.lit("[A-Za-z0-9+/_-]++"), F.lit(0))).alias("value"))
             .where(F.length("value") < 16).groupBy("value").agg(F.count("*").alias("times")))
    seen = _neighbours(words).groupBy("pair").agg(F.sum("times").alias("times"))
    letters = [*ENCODINGS["base64"]]
    every = docs.sparkSession.createDataFrame([(a + b,) for a in [" ", *letters] for b in letters], "pair string")
    times = F.coalesce("times", F.lit(0)) + 1
    return every.join(seen, "pair", "left").select("pair", F.log(times / F.sum(times).over(Window.partitionBy(F.left("pair", F.lit(1))))).alias("log_chance"))


def unlike_text(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Lowers ``chance`` where the pairs of neighbours are stronger evidence.

    A word's chance as text, divided by its chance as random characters, is
    an upper bound on how often text looks that random (Markov's inequality).
    It is multiplied by the number of encodings, and the smaller of both
    chances by two for the choice.
    """
    text = _neighbours(rows.select("value")).join(F.broadcast(pairs), "pair").groupBy("value").agg(F.sum("log_chance").alias("text"))
    ratio = len(ENCODINGS) * F.exp(F.col("text") + F.length("value") * F.log("k"))
    return rows.join(text, "value").withColumn("chance", F.least(2 * F.least("chance", ratio), F.lit(1.0))).drop("text")


def discoveries(rows: DataFrame) -> DataFrame:
    """The rows whose chance passes false-discovery control over all rows.

    Chances are counted in steps of a hundredth of their logarithm, so the
    ranking needs one small row per step.
    """
    step = F.least(F.floor(-100 * F.log10(F.greatest("chance", F.lit(1e-30)))), F.lit(3000))
    steps = rows.groupBy(step.alias("step")).agg(F.count("*").alias("n"))
    below, every = F.sum("n").over(Window.orderBy(F.desc("step"))), F.sum("n").over(Window.partitionBy())
    passed = steps.select("step", (F.pow(F.lit(10.0), -F.col("step") / 100) <= DISCOVERY * below / every).alias("ok")).where("ok").agg(F.min("step").alias("least"))
    return rows.crossJoin(F.broadcast(passed)).where(step >= F.col("least")).drop("least")


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans: the columns of ``spans.find`` and ``base``, true for those
    of the fixed patterns, which random words never overlap.  NULL and empty
    texts have none."""
    rows = find(docs, PATTERNS | {"random": _CANDIDATE}, id_col, text_col)
    long_enough = (F.col("kind") != "assign") | (F.length(F.regexp_extract("value", _ASSIGN, 2)) >= 6)
    base = rows.where((F.col("kind") != "random") & long_enough).withColumn("base", F.lit(True))
    words = rows.where((F.col("kind") == "random") & F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]"))
    likely = checkpoint(randomness(words.select("value").distinct()).where("random").select("value", "k", "chance"))
    tested = checkpoint(unlike_text(likely, checkpoint(pair_chances(docs, text_col))))
    found = discoveries(tested).select(F.col("value").alias("secret"))
    added = outside(words.join(found, F.col("value") == F.col("secret")).select(*words.columns), base)
    return base.unionByName(added.withColumn("base", F.lit(False)))


def secrets_by_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per kind, a checksum of the fixed patterns' spans and all spans."""
    return by_document(docs, secrets(docs, id_col, text_col), KINDS, id_col, text_col)
