import random

from reliefgap.llm.fingerprints import as_text, containment, merge, sketch


def words(seed, n):
    made = random.Random(seed)
    return [f"w{made.randrange(10 ** 6)}" for _ in range(n)]


def compared(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i long, a string, b string")
    df = df.select("i", "a", "b", sketch("a").alias("x"), sketch("b").alias("y"))
    return df.select("*", containment("x", "y").alias("xy"), containment("y", "x").alias("yx"), as_text("x").alias("t")).orderBy("i").collect()


def test_containment_between_unequal_texts(spark):
    long, other = words(1, 20_000), words(2, 20_000)
    pairs = [(long, long[3000:5000]), (long, other), (long, long[:1000] + other[:1000]), (long[:30], long[:20]), (long[:30], other[:30])]
    for row, expected, error in zip(compared(spark, [(" ".join(a), " ".join(b)) for a, b in pairs]), [1, 0, 0.5, 1, 0], [0, 0, 0.15, 0, 0]):
        assert abs(row.xy - expected) <= error and row.xy == row.yx


def test_odd_texts(spark):
    pairs = [(None, ""), (None, " \n"), ("", "one"), ("one", "one"), ("one two", "one\ttwo "), ("one", "two"), ("a b c d e", "a b c d e f")]
    rows = compared(spark, pairs)
    assert [r.xy for r in rows] == [1, 1, 0, 1, 1, 0, 1]
    assert rows[0].t == "" and len(rows[3].t) == 16


def test_sketch_retains_low_hashes_and_merges(spark):
    a, b = " ".join(words(3, 3000)), " ".join(words(4, 40))
    df = spark.createDataFrame([(a, b), (b, b), (b, None)], "a string, b string")
    # every shingle of both texts, from a sketch that retains all
    every = sketch("a", one_in=1, fewest=10 ** 6)
    rows = df.select(every.alias("all"), sketch("b", one_in=1, fewest=10 ** 6).alias("more"), sketch("a").alias("x"), merge(sketch("a"), sketch("b")).alias("m")).collect()
    for r in rows:
        for got, hashes in ((r.x, r.all), (r.m, r.all + r.more)):
            hashes = sorted(set(hashes))
            low = [h for h in hashes if h < -2 ** 63 + 2 ** 61]
            assert got == (low if len(low) >= 32 else hashes[:32])
    assert len(rows[0].all) == 2996 and 250 < len(rows[0].x) < 500
