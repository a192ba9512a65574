import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from reliefgap.llm.exact_dedup import copy_groups, drop_copies, flag_repeats, repeated_slots
from reliefgap.llm.mixing import mix_sources, mixed_documents, route, source_targets
from reliefgap.llm.packing import pack_documents

# texts made up for the test
TEXTS = ["Same text", "same TEXT", "SAME text", None, "", "É", "é", "one", "two  spaces", " lead", "tab\t x", "a" * 5000, "b c " * 3000,
         "it's <|endoftext|>\n\n x\u3000y \U0001f600", "word " * 120_000]


def docs(spark, texts=TEXTS, parts=3):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, digest string, size long").repartition(parts)


def lower(t):
    return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


def test_copy_groups_match_brute_force(spark):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[lower(t)].append(i)
    got = {r.doc_id: r for r in copy_groups(docs(spark)).collect()}
    assert len(got) == len(TEXTS)
    for t, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_drop_copies_keeps_columns_and_one_row_each(spark):
    left = drop_copies(docs(spark))
    assert left.columns == docs(spark).columns
    assert sorted(r.doc_id for r in left.collect()) == [2, *range(4, len(TEXTS))]
    twice = docs(spark).unionByName(docs(spark))
    assert drop_copies(twice).count() == len(TEXTS) - 3
    assert drop_copies(docs(spark).limit(0)).count() == 0 == copy_groups(docs(spark).limit(0)).count()


def test_filter_passes_most_unrepeated_rows(spark):
    rows = spark.range(4000).selectExpr("id", "string(id div 2 + if(id < 3000, id, 0)) digest")
    flags = flag_repeats(rows, repeated_slots(rows, 2), 2).groupBy("digest").agg({"maybe": "min", "*": "count"}).collect()
    assert all(r[1] for r in flags if r[2] > 1)
    assert sum(r[1] for r in flags if r[2] == 1) < 0.1 * len(flags)


def test_targets_share_by_weight_and_stop_at_the_limit():
    got = source_targets({"a": 10, "b": 100, "c": 100, None: 90}, (5, 2, 1), 3)
    assert got["a"] == 30 and sum(got.values()) == pytest.approx(300)
    assert got["b"] / got["c"] == pytest.approx(2) and got[None] / got["c"] == pytest.approx(5)


def test_flow_moves_shared_words_to_the_source_that_needs_them():
    taken = route({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}, 3)
    assert taken == {("a",): 10, ("a", "b"): 10}
    assert route({("a",): 10, ("a", "b"): 10}, {"a": 30, "b": 20}, 3) == {("a",): 20, ("a", "b"): 30}


def test_mixture_comes_near_its_targets_and_repeats_itself(spark):
    texts = [None if i % 50 == 0 else "w " * (i % 37 + 1) for i in range(3000)]
    rows = mix_sources(docs(spark, texts)).collect()
    assert len(rows) == 3000 and all(r.taken <= 3 * r.size and r.size == len((texts[r.doc_id] or "").split()) for r in rows)
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.pattern] += r.taken
        target[r.pattern] = r.target
    assert all(abs(taken[p] - target[p]) <= 40 for p in target)
    again = mix_sources(docs(spark, texts, parts=7)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)
    used = mixed_documents(docs(spark, texts))
    assert used.columns == docs(spark).columns and used.count() == sum(r.uses for r in rows)
    assert mix_sources(docs(spark).limit(0)).count() == 0


def test_pieces_join_to_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    expected = [e.ids + [0] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]
    rows = pack_documents(docs(spark), length=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length * 4 == len(r.ids) and zlib.crc32(r.ids) >= 0
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(expected):
        got = sorted(by_doc[i], key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in got]).tolist() == ids
        assert all(r.doc_tokens == len(ids) for r in got)
    for s, spans in by_sequence.items():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at == 64 or s == max(by_sequence)
    assert pack_documents(docs(spark).limit(0)).count() == 0
