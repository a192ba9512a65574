import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from reliefgap.llm.personal_data import personal_data_by_document, spread
from reliefgap.llm.quality import FENCE, group_limits, judge
from reliefgap.llm.secret_scan import secrets_by_document

# addresses, numbers and keys below are made up for the test
PRIVATE = [
    "mail a.b@c-d.example.org and x@y.z_q@w.example é 10.0.0.256 then 10.1.2.3.4.5.6.7 ok",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; +1 (555) 010-9999 and +12 3", None, "", "nothing here",
    "1" * 30000 + " " + "a" * 30000 + "@", "+49 30 1234567.\n0001.002.3.4@x.example",
]
RANDOM = random.Random(2)
KEY = "".join(RANDOM.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=80))
SECRET = [f'Password = "abc12" token:"abcdef" API_KEY=x.y-z/1 secret: {KEY}', "AKIA" + "A1" * 8 + " AKIA123", "é " + "0f" * 12 + "g" + "ab" * 5,
          None, "", f"plain {KEY} here", "version2version2version2version2version2 aaaaaaaaaaaaaaaaaaaaaaaa1"]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, kind string, start int").repartition(3)


def luhn(v):
    d = [int(c) for c in reversed(v) if c.isdigit()]
    return sum(x if i % 2 == 0 else x * 2 - 9 * (x > 4) for i, x in enumerate(d)) % 10 == 0


def digits(v):
    return sum(c.isdigit() for c in v)


def expected(text, rules):
    found = [(m.start(), k, m.end(), name) for k, (name, p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m)]
    return [f"{name}:{a}:{b}" for a, _, b, name in sorted(found)]


def check(rows, texts, rules):
    assert len(rows) == len(texts)
    for r in rows:
        spans = expected(texts[r.doc_id], rules)
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), (r, spans)
        assert set(spans) <= set(r.spans.split(",")) or not spans
        for name, _, _ in rules:
            assert r[f"n_{name}"] == sum(s.startswith(name) for s in spans)


def test_personal_data_matches_the_plain_patterns(spark):
    texts = PRIVATE[:5] + PRIVATE[6:]
    check(personal_data_by_document(docs(spark, texts)).collect(), texts, [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= digits(m[0]) <= 19 and luhn(m[0])),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= digits(m[0]) <= 15)])
    assert personal_data_by_document(docs(spark, PRIVATE[5:6])).first().spans == ""


def test_contexts_find_identifiers_the_patterns_miss(spark):
    rows = [("mail", f"a{i}@b.example", "email") for i in range(9)] + [("mail", "joe(at)b1", None), ("the", "x99999", None), ("the", "a1@b.example", "email")]
    got = spread(spark.createDataFrame(rows, "pattern string, instance string, kind string")).collect()
    assert [(r.instance, r.kind) for r in got] == [("joe(at)b1", "email")]


def test_local_numbers_are_found_from_their_context(spark):
    # made-up phone numbers
    texts = [f"phone +49 30 {7654000 + i} or write" for i in range(12)] + ["my phone 030-1234567 rings", "card 4111-1111-1111-1111 and phone x4111111111111111"]
    spans = {r.doc_id: r.spans for r in personal_data_by_document(docs(spark, texts)).collect()}
    assert spans[12] == "phone:9:20"
    assert spans[13] == "card:5:24,card:36:52"  # the last word holds a card number


def test_words_on_both_sides_find_identifiers_that_look_like_their_kind(spark):
    # made-up addresses and numbers; nothing before them gives them away
    texts = [f"{w} +49 30 {7654000 + i} anrufen" for i, w in enumerate("ab cd ef gh ij kl mn op".split())] + ["xy 030/7654321 anrufen", "zz B12345678 anrufen"]
    texts += [f"write {k}{i}@mail.example today" for i, k in enumerate("abcdefgh")] + ["write jo[at]mail2.example today", "write 1234567890123456 today"]
    spans = {r.doc_id: r.spans for r in personal_data_by_document(docs(spark, texts)).collect()}
    assert (spans[8], spans[9], spans[18], spans[19]) == ("phone:3:14", "", "email:6:25", "")


def test_unknown_words_do_not_count_against_a_context(spark):
    rows = [("phone", f"+4930{i}", "phone") for i in range(7)] + [("phone", f"030-{i}", None) for i in range(20)]
    for k in range(5):  # each context is only known by what the one before it gave
        rows += [(f"context{k}", f"{'030' if k == 0 else k}-{i}", None) for i in range(5)] + [(f"context{k}", f"{k + 1}-{i}", None) for i in range(5)]
    rows += [("in", f"+4930{i}", "phone") for i in range(5)] + [("in", f"{1990 + i}", "none") for i in range(9)] + [("in", "123456", None)]
    got = {r.instance: r.kind for r in spread(spark.createDataFrame(rows, "pattern string, instance string, kind string")).collect()}
    assert got == {i: "phone" for _, i, kind in rows if kind is None and i != "123456"}


def test_secrets_match_the_plain_patterns_and_add_random_words(spark):
    rows = secrets_by_document(docs(spark, SECRET)).collect()
    check(rows, SECRET, [
        ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)])
    spans = {r.doc_id: r.spans for r in rows}
    assert spans[5] == "random:6:86" and "random" not in spans[6]
    assert "random" not in spans[0]  # the key there is part of an assignment


def test_short_keys_stand_out_from_ordinary_words(spark):
    rng = random.Random(8)  # made-up keys and sentences
    common = "the report from our office says that water and food reached 250 families in 2019 while Health teams visited 12 camps near Aden".split()
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=k)) for k in (16, 18, 20, 24, 32, 40) for _ in range(20)]
    keys = [k for k in keys if any(map(str.isdigit, k))]
    ordinary = ["-".join(rng.choices(common, k=6)) + "-2019" for _ in range(100)]
    texts = [" ".join([*rng.choices(common, k=60), w, *rng.choices(common, k=60)]) for w in keys + ordinary]
    found = {r.doc_id for r in secrets_by_document(docs(spark, texts)).collect() if "random" in r.spans}
    for size in (16, 18, 20, 24, 32, 40):
        mine = [i for i, k in enumerate(keys) if len(k) == size]
        assert len(found & set(mine)) >= 0.9 * len(mine), size
    assert not found & set(range(len(keys), len(texts)))


def plain_figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(grams)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len({i + k for i, g in enumerate(grams) if count[g] > 1 for k in range(3)}))


def test_quality_figures_and_verdicts(spark):
    rng = random.Random(4)
    clean = ["\n".join(" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(12)) for _ in range(6)) for _ in range(200)]
    odd = [None, "", "a b", " x y z x y z \n\n x y z x y z ", "a b c a b c a " * 40, clean[0].replace(" ", "### "), "\n".join(["Same line again, " + w for w in "ab"] * 30), "é\x0b\tz " * 60]
    texts = clean + odd
    rows = spark.createDataFrame([(i, t, "en" if i % 9 else None, f"s{i % 2}", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_words int")
    got = {r.doc_id: r for r in judge(rows).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_figures(t), i
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert all(got[i].kept for i in range(200)) and not any(got[i].kept for i in range(200, len(texts)))
    assert judge(rows.limit(0)).count() == 0


def test_limits_follow_exact_quantiles_of_group_and_corpus(spark):
    rng = np.random.default_rng(6)
    groups = {("en", "a"): rng.normal(5, 0.1, 400), ("en", "b"): np.full(300, 5.5), ("de", "a"): rng.normal(6, 0.5, 300), ("en", "few"): np.array([4.0, 9.0])}
    rows = [(lang, source, 0.0, 0.0, float(v)) for (lang, source), values in groups.items() for v in values]
    got = {(r.of0, r.of1): r for r in group_limits(spark.createDataFrame(rows, "group0 string, group1 string, symbols double, repeated_lines double, word_length double")).collect()}
    width = np.subtract(*np.quantile(np.concatenate(list(groups.values())), [0.9, 0.1]))
    english = np.concatenate([v for (lang, _), v in groups.items() if lang == "en"])
    for key, values in groups.items():
        low, high = np.quantile(english if key[1] == "few" else values, [0.25, 0.75])
        distance = FENCE * max(high - low, width)
        assert (got[key].least_word_length, got[key].most_word_length) == pytest.approx((low - distance, high + distance), abs=0.1)
        assert (got[key].most_symbols, got[key].most_repeated_lines) == (0.1, 0.2)


def test_texts_of_single_letters_and_some_symbols_fail(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 8)))
    clean = [" ".join(word() for _ in range(80)) for _ in range(150)]
    odd = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=90)), " ".join(word() + "#" * (i % 5 < 2) for i in range(80))]
    rows = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(clean + odd)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in judge(rows).collect() if not r.kept} == {150, 151}
