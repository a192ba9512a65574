"""A Merkle manifest: digests that prove which rows a dataset held.

Every row is a leaf.  The leaves of a group (say, a language) are hashed
together in runs, level by level, up to the group's root; the groups' roots
are hashed in the same way up to the root of the dataset.

Each node is labelled with the interval of leaf ranks it covers.  Levels are
cut into bands of ten, and the nodes of a band that share an ancestor at its
upper end share a bucket, so attaching ancestors, whose intervals contain a
node's own, is a join on the bucket.  What a parent's interval has besides a
node's own is covered by the node's siblings, and those make up the proof.

A NULL value is hashed as ``-`` and differs from an empty one.  Rows with
the same order value are ordered by their digest; equal rows are leaves of
their own.  An empty table has no root and gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliefgap.llm.ordering import number_rows
from reliefgap.session import checkpoint, ship_package

#: Levels that one task builds for a bucket.
BAND = 10

#: What to hash before and after a node's own digest, from its run upwards.
STEPS = "array<struct<left: string, right: string>>"


class Node(NamedTuple):
    """The leaf ranks [low, high) that a node covers, and its digest."""
    low: int
    high: int
    digest: str


def row_digest(*values: str | Column) -> Column:
    """SHA-256 (lowercase hex) of the values, each with its length in bytes."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str | Column, steps: str | Column) -> Column:
    """The root that a leaf's digest gives with the siblings of a proof."""
    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda own, s: F.sha2(F.concat(s["left"], own, s["right"]), 256))


def proof_digest(steps: str | Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up, left to right."""
    return F.sha2(F.concat_ws("", F.transform(steps, lambda s: F.concat(s["left"], s["right"]))), 256)


def height(nodes: int, run: int) -> int:
    """Levels above a bucket's nodes, if their level has ``nodes`` in all."""
    levels = 0
    while nodes > 1 and levels < BAND:
        nodes, levels = -(-nodes // run), levels + 1
    return levels


def grow(bucket: list[Node], levels: int, run: int) -> list[list[Node]]:
    """The bucket's nodes and those above them, level by level."""
    grown = [bucket]
    for _ in range(levels):
        below = grown[-1]
        runs = [below[i:i + run] for i in range(0, len(below), run)]
        grown.append([Node(r[0].low, r[-1].high, sha256("".join(n.digest for n in r).encode()).hexdigest()) for r in runs])
    return grown


def siblings(grown: list[list[Node]], run: int) -> list[list[tuple[str, str]]]:
    """For each node at the bottom, what its siblings add at each level."""
    above = [[]]
    for level, parents in zip(reversed(grown[:-1]), reversed(grown[1:])):
        found = []
        for i, node in enumerate(level):
            parent, members = parents[i // run], level[i - i % run:i - i % run + run]
            left = "".join(n.digest for n in members if parent.low <= n.low < node.low)
            right = "".join(n.digest for n in members if node.high <= n.low < parent.high)
            found.append([(left, right), *above[i // run]])
        above = found
    return above


def _nodes(table: pa.Table) -> list[Node]:
    return [Node(i, i + 1, d) for i, d in zip(table["place"].to_pylist(), table["digest"].to_pylist())]


def _climb(nodes: DataFrame, run: int, at_top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Attaches every node's proof.

    ``nodes``: ``tree``, ``place`` and ``total`` (in the tree, on this
    level), ``digest``, and ``item``, which is handed on.  ``at_top`` takes
    the trees' last nodes and returns what lies above them: ``tree``,
    ``place``, ``roots`` and ``steps``.  Returns ``item``, ``roots`` and
    ``steps``.
    """
    def top(table: pa.Table) -> pa.Table:
        total = table["total"][0].as_py()
        [last] = grow(_nodes(table.sort_by("place")), height(total, run), run)[-1]
        return pa.table({"tree": table["tree"][:1], "place": table["bucket"][:1], "total": [-(-total // run ** BAND)], "digest": [last.digest]})

    def attach(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        [upper], [roots] = above["steps"].to_pylist(), above["roots"].to_pylist()
        upper = [(s["left"], s["right"]) for s in upper]
        proofs = [[*own, *upper] for own in siblings(grow(_nodes(table), height(table["total"][0].as_py(), run), run), run)]
        flat = [s for p in proofs for s in p]
        steps = pa.StructArray.from_arrays([pa.array([s[i] for s in flat], pa.string()) for i in (0, 1)], ["left", "right"])
        ends = [0]
        for p in proofs:
            ends.append(ends[-1] + len(p))
        return pa.table({"item": table["item"], "roots": pa.array([roots] * len(proofs), pa.list_(pa.string())),
                         "steps": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)})

    nodes = nodes.withColumn("bucket", F.floor(F.col("place") / run ** BAND))
    tops = checkpoint(nodes.select("tree", "place", "total", "bucket", "digest").groupBy("tree", "bucket")
                      .applyInArrow(top, "tree string, place long, total long, digest string"))
    if tops.where("total > 1").isEmpty():
        above = at_top(tops)
    else:
        above = _climb(tops.withColumn("item", F.struct("tree", "place")), run, at_top).select("item.*", "roots", "steps")
    result = T.StructType([nodes.schema["item"], *T.DataType.fromDDL(f"roots array<string>, steps {STEPS}").fields])
    return nodes.groupBy("tree", "bucket").cogroup(above.groupBy("tree", "place")).applyInArrow(attach, result)


def prove_rows(rows: DataFrame, digest: Column, group_col: str, order_col: str, keep: dict[str, Column], run: int = 2) -> DataFrame:
    """The proof that each row belongs to the dataset.

    ``digest`` is a row's leaf, as ``row_digest`` makes it; ``run`` nodes are
    hashed together.  Groups are ordered by their text, NULL first.  Returns
    the columns of ``keep``, ``leaf``, ``subroot`` (the group's), ``root`` and
    ``steps``; ``fold`` turns a leaf and its steps into a root, which equals
    ``root`` if the row has not changed.
    """
    ship_package(rows.sparkSession)
    # as groups, NULL becomes an empty text and any other text gets a mark in front
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = number_rows(rows.select(tree.alias("tree"), F.col(order_col).alias("order"), digest.alias("digest"), F.struct(
        *[c.alias(name) for name, c in keep.items()]).alias("kept")), "tree", ["order", "digest"])

    def over_groups(roots: DataFrame) -> DataFrame:
        named = number_rows(roots.select(F.lit("").alias("all"), "digest", F.col("tree").alias("group")), "all", ["group"])
        nodes = named.select(F.col("all").alias("tree"), "place", "total", "digest", F.struct("group", "digest").alias("item"))
        found = _climb(nodes, run, lambda last: last.select(
            "tree", "place", F.array("digest").alias("roots"), F.expr(f"cast(array() as {STEPS})").alias("steps")))
        return found.select(F.col("item.group").alias("tree"), F.lit(0).cast("long").alias("place"),
                            F.concat(F.array("item.digest"), "roots").alias("roots"), "steps")

    proofs = _climb(leaves.select("tree", "place", "total", "digest", F.struct("kept", F.col("digest").alias("leaf")).alias("item")), run, over_groups)
    return proofs.select("item.kept.*", "item.leaf", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "steps")
