import re
from collections import Counter, defaultdict

import pytest

from reliefgap.llm import phrases


def expected(rows, longest, fewest, best):
    counts, sizes, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(w for w in re.split("[ \t]+", piece) if w)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(words[i:i + k] for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= fewest}
        covered = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 50 * f[p[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


# made up: a hot pair with many endings, repeats that overlap, ties, NULLs, and characters that only look like blanks
ROWS = [("en", f"The end {i % 40} came. Of the end {i % 7}; BIG BIG BIG big, x{i}") for i in range(400)]
ROWS += [("fr", "été à la mer\tété à\x0bla mer. .;\n" * 6), (None, "no lang here no lang here " * 9), ("und", "no lang here " * 4)]
ROWS += [("fr", None), (None, None), ("en", ""), ("en", " \t "), ("en", "."), ("en", "a " * 30_000), ("de", "einmal")]


@pytest.mark.parametrize("longest, small, pointers", [(3, 8, 500), (2, 4096, 10 ** 6), (4, 64, 300)])
def test_phrases_match_plain_counting(spark, monkeypatch, longest, small, pointers):
    monkeypatch.setattr(phrases, "POINTERS", pointers)
    monkeypatch.setattr(phrases, "SMALL", small)
    docs = spark.createDataFrame([(t, g, 1, "x") for g, t in ROWS], "text string, lang string, n int, phrase string").repartition(3)
    got = phrases.mine_phrases(docs, longest=longest, best=20)
    assert sorted(map(tuple, got.collect())) == expected(ROWS, longest, 10, 20)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_quicksort_counts_prefixes_without_sorting_small_partitions(monkeypatch):
    import numpy as np
    made = np.random.default_rng(1)
    keys = np.minimum(made.geometric(0.2, (3, 20_000)), 30)
    keys[1:][:, made.random(20_000) < 0.1] = 0
    weights = made.integers(1, 4, 20_000)
    monkeypatch.setattr(phrases, "SMALL", 100)
    got = {tuple(keys[:n, p]): t for n, at, totals in phrases.count_prefixes(keys, weights, [50, 50, 50], 0) for p, t in zip(at, totals)}
    plain = Counter()
    for suffix, w in zip(keys.T, weights):
        for n in (1, 2, 3):
            if suffix[n - 1]:
                plain[tuple(suffix[:n])] += w
    assert got == {p: n for p, n in plain.items() if n >= 50}
