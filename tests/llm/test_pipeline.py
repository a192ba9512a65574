import random
from collections import defaultdict

import corpus_pipeline


def test_stages_drop_copies_and_pack_the_rest(spark, tmp_path):
    rng = random.Random(3)  # made-up words
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=150)) for _ in range(40)]
    near = texts[0].replace(texts[0].split()[70], "zzz", 1)
    rows = [(i, t, "en", f"s{i % 2}", None if t is None else len(t)) for i, t in enumerate([*texts, texts[1].upper(), near, None, "12 34"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["language"] == set(range(42))
    assert kept["exact copies"] == set(range(42)) - {1}
    assert len(kept["exact copies"]) - len(kept["near copies"]) <= 1
    assert kept["mixture"] <= kept["near copies"]
    sizes = defaultdict(int)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        sizes[r.sequence_id] += r.length
    assert all(n == 1024 for s, n in sizes.items() if s != max(sizes))


def test_repeated_ids_lose_no_other_text(spark, tmp_path):
    rng = random.Random(4)  # made-up words
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=150)) for _ in range(30)]
    near = texts[3].replace(texts[3].split()[70], "zzz", 1)
    # id 5 has a good text and one of digits, id 7 a good text and a near copy of document 3
    rows = [(i, t, "en", "s", 1, "x") for i, t in enumerate(texts)] + [(5, "12 34", "en", "s", 1, "x"), (7, near, "en", "s", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, picked string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    left = {(r.doc_id, r.text) for r in docs.collect()}
    assert left >= set(enumerate(texts)) and left <= set(enumerate(texts)) | {(7, near)}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
