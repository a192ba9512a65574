import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reliefgap.llm.lm_scores import CLASSES, STEP, WINDOW, score_texts, train, train_on


def test_every_id_is_scored_once_with_a_full_distribution():
    rng = np.random.default_rng(0)
    model = train([rng.integers(0, 300, 200).tolist() for _ in range(5)], 300, rounds=5)
    assert np.bincount(model.class_of, np.exp(model.share), CLASSES) == pytest.approx(np.ones(CLASSES), abs=1e-4)
    ids = rng.integers(0, 300, 70)
    total = 0.0
    for i in range(len(ids)):  # one window at a time
        start = 0 if i < WINDOW else (i // STEP - 1) * STEP
        seen = np.concatenate([[300], ids])[start:start + WINDOW]
        seen = np.pad(seen, (0, WINDOW - len(seen)))[None]
        chance = model.log_chance(model.attend(seen)[1], seen)[0, i - start]
        assert np.exp(chance).sum() == pytest.approx(1, abs=1e-4)
        total += chance[model.class_of[ids[i]]] + model.share[ids[i]]
    alone = [model.score([t])[0] for t in (ids[:1], ids, ids[:STEP])]
    assert alone[1] == pytest.approx(total / math.log(10), rel=1e-4)
    assert model.score([ids[:1], ids, ids[:STEP]]) == pytest.approx(alone, rel=1e-5)


def test_scores_match_word_counts_and_prefer_real_order(spark):
    rng = random.Random(0)  # made-up sentences
    line = lambda: " ".join(rng.choice(p) for p in (["The", "A"], ["cat", "dog", "bird"], ["sees", "hears"], ["the", "a"], ["house", "tree"]))
    texts = [None, "", "zzz Cat"] + [" ".join(line() for _ in range(20)) for _ in range(150)]
    mixed = texts[-1].split()
    rng.shuffle(mixed)
    texts += [" ".join(mixed), "cat " * 9000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id between 3 and 120")).collect()}
    words = lambda t: (t or "").lower().split() + [None]
    count = Counter(w for t in texts[3:121] for w in words(t))
    n, v = sum(count.values()), len(count)
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words(t)), sum(count[w] > 0 for w in words(t)), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in words(t)))
    assert got[152].score > got[153].score and got[152].score > got[152].base_score
    assert score_texts(docs.limit(0), docs.limit(0)).count() == 0


def test_every_training_text_reaches_the_model(spark):
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 300, 20).astype(np.uint16) for _ in range(3000)]
    rows = spark.createDataFrame([(t.tobytes(),) for t in texts], "ids binary")
    alone, apart = train(texts, 300), train_on(rows.repartition(3), 300)
    one = train_on(rows.coalesce(1), 300)
    assert np.array_equal(apart.share, alone.share) and np.allclose(apart.after, alone.after)
    assert np.exp(alone.share[alone.class_of == 127]).sum() == pytest.approx(1, abs=1e-4)
    assert np.allclose(one.out, alone.out, atol=0.05) and not np.array_equal(apart.out, np.zeros_like(apart.out))


def test_a_condition_trains_like_the_documents_it_selects(spark):
    docs = spark.createDataFrame([(i, f"Word{i % 7} and {i % 3} more") for i in range(60)], "doc_id long, text string").coalesce(1)
    by_rows, by_condition = (sorted(score_texts(docs, t).collect()) for t in (docs.where("doc_id < 40"), F.col("doc_id") < 40))
    assert [r[:5] for r in by_rows] == [r[:5] for r in by_condition]
    assert [r.score for r in by_rows] == pytest.approx([r.score for r in by_condition], rel=1e-3)


def test_attention_tells_ids_of_one_class_apart():
    rng = np.random.default_rng(2)
    # made-up ids: after 20000 and 2 comes 3, after 20001 and 2 comes 4
    groups = [[20_000 + x, 2, 3 + x] for x in rng.permutation(np.arange(1000) % 2)] + [[i] for i in range(2, 80) for _ in range(600)]
    rng.shuffle(groups)
    model = train([np.concatenate(groups)], 50_000, rounds=12)
    assert model.class_of[20_000] == model.class_of[20_001] and model.distance.any()
    assert len(np.unique(model.vectors(model.value, np.arange(50_001)), axis=0)) == 50_001
    three, four = ([model.score([np.array([20_000 + x, 2, y])])[0] for x in (0, 1)] for y in (3, 4))
    assert three[0] - four[0] > three[1] - four[1] + 0.5
