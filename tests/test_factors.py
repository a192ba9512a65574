"""Learned text vectors; all texts are made up."""

import random

import numpy as np
import pytest

from reliefgap.operators import factors
from reliefgap.operators.factors import learned_embedding, project, pull

SUBJECTS = [["water", "well", "pump", "pipe", "drill", "tank", "tap", "spring"], ["school", "pupil", "teacher", "lesson", "class", "book", "exam", "desk"],
            ["clinic", "nurse", "vaccine", "doctor", "fever", "ward", "drug", "birth"]]


def corpus():
    rng = random.Random(3)
    texts = [" ".join(rng.sample(SUBJECTS[i % 3], 4) + rng.sample(["aid", "project", "for", "people", "in"], 3)) for i in range(300)]
    return texts + ["water well pump pipe", "drill tank tap spring", "school pupil teacher lesson", None, "", "... --", "Pump pump PUMP " * 20000]


def test_texts_on_one_subject_are_close_without_a_common_word(spark):
    texts = corpus()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n long, text string, features string").repartition(3)
    first, again = ({r.n: np.array(r.embedding) for r in learned_embedding(d, "n", "text", dim=8).collect()} for d in (df, df.repartition(2)))
    assert sorted(first) == list(range(len(texts)))
    one, other, school = (first[i] for i in (300, 301, 302))
    assert one @ other > 0.8 and one @ school < 0.3
    assert all(not first[i].any() for i in (303, 304, 305)) and first[306] @ one > 0.8
    assert all(np.linalg.norm(v) == pytest.approx(1, abs=1e-5) or not v.any() for v in first.values())
    same = [first[i] @ first[j] - again[i] @ again[j] for i in range(0, 300, 7) for j in range(300, 303)]
    assert np.abs(same).max() < 1e-4


def test_no_texts_and_one_text(spark):
    df = spark.createDataFrame([(1, "a single text"), (1, None)], "id long, text string")
    assert learned_embedding(df.limit(0), "id", "text", dim=4).count() == 0
    assert [len(r.embedding) for r in learned_embedding(df, "id", "text", dim=4).collect()] == [4, 4]


def test_sums_equal_plain_matrix_products(monkeypatch):
    monkeypatch.setattr(factors, "TOGETHER", 50)
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 40, n) for n in (3, 90, 1, 20, 20, 20, 0)]
    idf, directions = rng.random(40), rng.normal(size=(40, 5))
    counts = np.array([np.bincount(t, minlength=40) for t in texts])
    a = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * idf
    a /= np.maximum(np.linalg.norm(a, axis=1, keepdims=True), 1e-12)
    assert np.allclose(project(texts, idf, directions), a @ directions)
    assert np.allclose(pull(texts, idf, directions), a.T @ a @ directions)
