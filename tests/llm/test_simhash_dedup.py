import random
from collections import Counter

import numpy as np
import xxhash

from reliefgap.llm.components import components
from reliefgap.llm.simhash_dedup import drop_near_copies, fingerprint, near_groups, near_links, plan_keys


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, max_bits=3):
    """values: id -> fingerprint; links every pair and follows the links."""
    low = dict.fromkeys(values)
    for start in sorted(values):
        if low[start] is None:
            todo = [start]
            while todo:
                i = todo.pop()
                if low[i] is None:
                    low[i] = start
                    todo += [j for j in values if low[j] is None and (values[i] ^ values[j]).bit_count() <= max_bits]
    return low


def test_fingerprint_matches_its_definition():
    for text in ("", "One", "one TWO", "a b C d e f", "É x y z " * 40):
        assert fingerprint(text) == plain_fingerprint(text)


def test_masks_cover_every_pair_within_reach():
    rng = np.random.default_rng(0)
    for n, skew in ((1000, 0), (10**7, 0), (10**9, 20)):
        p = np.full(64, 0.5)
        p[:skew] = 0.98
        masks = plan_keys(np.outer(p, p) * n + np.diag(p * (1 - p)) * n, n, 3)
        for _ in range(2000):
            flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False))
            assert any(flips & m == 0 for m in masks)


def test_links_keep_the_components_of_all_pairs(spark):
    random.seed(5)  # clusters of made-up fingerprints, one larger than a block
    values = []
    for size in [1] * 300 + [5] * 40 + [1500]:
        centre = random.getrandbits(64)
        values += [centre ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 3))) for _ in range(size)]
    values = dict(enumerate(sorted(set(values))))
    rows = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values.values()], "print long")
    links = near_links(rows, 3)
    assert links.count() < 4 * len(values)
    root = {r.node % (1 << 64): r.root for r in components(links).collect()}
    low = smallest_reachable(values)
    groups = Counter(low.values())
    got = Counter(root[values[i]] for i in values if values[i] in root)
    assert sorted(got.values()) == sorted(n for n in groups.values() if n > 1)


def test_near_groups_match_brute_force(spark):
    random.seed(1)
    base = [" ".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=200)) for _ in range(20)]
    texts = [None, "", "x", "X"] + base + [b.replace("a b", "a q", 1) for b in base] + base[:3]
    docs = spark.createDataFrame([(i, t, "p", 1) for i, t in enumerate(texts)], "doc_id long, text string, print string, id long")
    low = smallest_reachable({i: plain_fingerprint(t or "") for i, t in enumerate(texts)})
    got = {r.doc_id: r for r in near_groups(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == low
    assert all(int(r.fingerprint, 16) == plain_fingerprint(texts[i] or "") and len(r.fingerprint) == 16 for i, r in got.items())
    left = drop_near_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(low.values()))
    assert near_groups(docs.limit(0)).count() == 0
