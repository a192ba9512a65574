from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reliefgap.llm.merkle import fold, proof_digest, prove_rows, row_digest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def table(spark, rows):
    # columns that clash with names the operator uses
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, lang string, text string, digest string, place long").repartition(5)


def prove(docs, run):
    return prove_rows(docs, row_digest("doc_id", "lang", "text"), "lang", "doc_id", {"doc_id": F.col("doc_id"), "text": F.col("text")}, run)


def build(leaves, run):
    """The root of some leaves and each leaf's siblings, level by level."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, p in zip(at, proofs):
            first = i - i % run
            p.append("".join(x for j, x in enumerate(leaves[first:first + run], first) if j != i))
        leaves, at = [h(*leaves[i:i + run]) for i in range(0, len(leaves), run)], [i // run for i in at]
    return leaves[0], proofs


@pytest.mark.parametrize("run", [2, 3])
def test_proofs_match_a_tree_built_at_once(spark, run):
    # made up: a group that needs several bands, one of a single row, NULLs, and equal rows
    rows = [(i, "en", f"text {i}") for i in range(2500)] + [(7, "é", None), (9, None, ""), (8, None, "b"), (None, None, "c"), (8, None, "b")]
    rows += [(5, "", "a"), (6, "", "a" * 100_000)]

    def leaf(row):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = {g: build([leaf(r) for r in groups[g]], run) for g in order}
    root, above = build([subtrees[g][0] for g in order], run)
    expected = sorted((str(r[0]), leaf(r), subtrees[g][0], root, h(*p, *upper)) for g, upper in zip(order, above)
                      for r, p in zip(groups[g], subtrees[g][1]))

    found = prove(table(spark, rows), run).cache()
    got = found.select("doc_id", "leaf", "subroot", "root", proof_digest("steps").alias("p")).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == expected
    assert found.where(fold("leaf", "steps") != F.col("root")).count() == 0
    changed = row_digest("doc_id", F.lit("en"), F.concat("text", F.lit("!")))
    assert found.where("text is not null").where(fold(changed, "steps") == F.col("root")).count() == 0


def test_single_row_and_empty_table(spark):
    [row] = prove(table(spark, [(1, None, None)]), 2).collect()
    assert row.leaf == row.subroot == row.root == h("1:1", "-", "-") and row.steps == []
    assert prove(table(spark, []), 2).count() == 0
