import itertools
import random

import numpy as np
import pytest

from reliefgap.llm.language_id import fit, identify, keep_identified, marginals

VOWELS = {"aa": "aeiou", "bb": "xyzqk"}  # two made-up languages with letters of their own


def text(lang, n, rng):
    return " ".join("".join(rng.choices(VOWELS[lang], k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    rows = [(i, text(lang := ("aa", "bb")[i % 2], 60, rng), lang if i % 7 else None, "x") for i in range(120)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_marginals_match_the_sum_over_all_labelings():
    rng = np.random.default_rng(0)
    scores, change = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    used = np.array([[True, True, True, False]])
    total, each, moves = 0, np.zeros((3, 3)), np.zeros((3, 3))
    for path in itertools.product(range(3), repeat=3):
        w = np.exp(sum(scores[0, t, s] for t, s in enumerate(path)) + sum(change[a, b] for a, b in itertools.pairwise(path)))
        total += w
        for t, s in enumerate(path):
            each[t, s] += w
        for a, b in itertools.pairwise(path):
            moves[a, b] += w
    chance, expected = marginals(scores, used, change)
    assert np.allclose(chance[0, :3], each / total) and np.allclose(expected, moves / total)


def test_held_out_documents_and_switches_are_labelled(spark, docs):
    model = fit(docs.where("doc_id >= 40"))
    rows = identify(docs.where("doc_id < 40"), model).collect()
    assert all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] and 0.9 < r.score <= 1 for r in rows) and len(rows) == 40
    rng = random.Random(9)
    mixed = text("aa", 30, rng) + "\n" + text("bb", 100, rng)
    odd = spark.createDataFrame([(1, mixed), (2, None), (3, ""), (4, "12 . 5"), (None, "aei " * 30000)], "doc_id long, text string")
    got = {r.doc_id: r for r in identify(odd, model, runs=True).collect()}
    assert [(r.lang, r.start, r.words) for r in got[1].runs] == [("aa", 0, 30), ("bb", 30, 100)]
    assert [got[i].lang_pred for i in (2, 3, 4)] == ["und"] * 3 and got[None].lang_pred == "aa"
    kept = keep_identified(odd, model)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {1, None}


def test_documents_in_several_languages_stay(spark):
    rng = random.Random(5)  # three made-up languages with letters of their own
    say = lambda letters, n: " ".join("".join(rng.choices(letters, k=rng.randint(3, 6))) for _ in range(n))
    rows = [(i, say(("aeiou", "xyzqk", "lmnrs")[i % 3], 60), ("aa", "bb", "cc")[i % 3]) for i in range(120)]
    model = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = spark.createDataFrame([(1, " ".join([say("aeiou", 40), say("xyzqk", 30), say("lmnrs", 30)])), (2, "12 . 5")], "doc_id long, text string")
    assert identify(mixed, model).where("doc_id = 1").first().score < 0.5
    assert [r.doc_id for r in keep_identified(mixed, model).collect()] == [1]


def test_without_a_model_all_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "a word"), (2, "12 . 5"), (3, None), (4, "été 3"), (None, "7")], "doc_id long, text string")
    assert {r.doc_id for r in keep_identified(docs, None).collect()} == {1, 4, None}


def test_without_labels_everything_is_undetermined(docs):
    model = fit(docs.where("lang is null"))
    assert model is None and {r.lang_pred for r in identify(docs, model).collect()} == {"und"}
    assert identify(docs.limit(0), fit(docs)).count() == 0
