import random
from collections import Counter

from reliefgap.llm.passages import remove_repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(c for c, g in zip(d, gone) if not g)))
    return out


def test_repeats_match_brute_force(spark):
    rng = random.Random(7)  # made-up passages

    def some(n):
        return "".join(rng.choices("abcdé ", k=n))

    shared = [some(n) for n in (90, 99, 100, 101, 150, 400, 700)]
    texts = [None, "", some(50), "x" * 450, "ab" * 130]
    for _ in range(60):
        texts.append("".join(rng.choice([some(rng.randint(1, 200)), (s := rng.choice(shared))[rng.randint(0, 40):], s]) for _ in range(rng.randint(1, 6))))
    texts += [texts[10], texts[10][:200] + "Z" + texts[10][200:], shared[-1] + shared[-1]]
    docs = spark.createDataFrame([(i, t, "m", 1) for i, t in enumerate(texts)], "doc_id long, text string, mark string, low int").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length=100).collect()}
    expected = plain(texts, 100)
    assert len(got) == len(texts)
    for i, e in enumerate(expected):
        assert got[i] == e, i
    assert remove_repeats(docs.limit(0)).count() == 0


def test_short_passages_are_counted_by_words(spark):
    rng = random.Random(8)  # made-up words
    some = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(n)]
    shared, short = some(60), some(50)
    texts = [None, " ".join(some(90)), " ".join(some(30) + shared + some(5)), "\n".join(some(9) + shared + some(20)), " ".join(shared[5:57])]
    texts += [" ".join(some(20) + short + some(20)) for _ in range(2)] + [" ".join(some(4) + shared[:51] + some(9) + shared[9:])]
    texts += [" ".join(rng.choice([some(rng.randint(1, 70)), shared[rng.randint(0, 9):]]) + some(3)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert [got[i].n_repeated_words for i in range(8)] == [0, 0, 60, 60, 52, 0, 0, 102]
    assert got[3].n_removed == 0
    words = [(t or "").split() for t in texts]
    count = Counter(tuple(w[i:i + 51]) for w in words for i in range(len(w) - 50))
    for n, w in enumerate(words):
        found = {j for i in range(len(w) - 50) if count[tuple(w[i:i + 51])] > 1 for j in range(i, i + 51)}
        assert got[n].n_repeated_words == len(found), n
