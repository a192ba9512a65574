"""Mixing overlapping sources to target weights by min-cost flow.

A document may belong to several sources.  Documents are aggregated by
membership pattern, the words of each pattern are routed to the sources'
quotas at least cost (a second and third use of the same words cost more
than a first), and each pattern's routed words are then taken from its
documents in a seeded order.  Only one row per membership pattern reaches
the driver.

Empty and NULL texts have size 0 and give nothing.  A NULL source is a
source of its own, ordered last.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefgap.llm.text import whole, word_count
from reliefgap.session import checkpoint

#: Where a path of the flow begins; None is a source.
_START = object()


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], max_uses: int) -> dict[str | None, float]:
    """Shares the total size among sources by weight.

    Weights repeat over the sources in code-point order, NULL last.  No
    target exceeds ``max_uses`` times its source's size; what that cuts off
    is shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_, rest = {}, set(order), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in order if s in open_)
        share = {s: rest * weight[s] / total for s in order if s in open_}
        full = [s for s in share if share[s] > max_uses * sizes[s]]
        if not full:
            return targets | share
        for s in full:
            targets[s] = float(max_uses * sizes[s])
            rest -= targets[s]
            open_.discard(s)
    return targets


def route(patterns: dict[tuple, int], quotas: dict, max_uses: int) -> dict[tuple, int]:
    """Words to take from each pattern, by successive cheapest paths.

    The n-th use of a pattern's words costs n - 1, which spreads repetition
    evenly.  Groups of sources that share no pattern are solved apart.
    """
    taken = dict.fromkeys(patterns, 0)
    by_source = defaultdict(list)
    for p in patterns:
        for s in p:
            by_source[s].append(p)
    seen = set()
    for first in patterns:
        if first in seen:
            continue
        group, todo = [], deque([first])
        seen.add(first)
        while todo:
            group.append(p := todo.popleft())
            for s in p:
                for q in by_source.pop(s, []):
                    if q not in seen:
                        seen.add(q)
                        todo.append(q)
        _route_group(group, patterns, quotas, max_uses, taken)
    return taken


def _route_group(group: list[tuple], sizes: dict, quotas: dict, max_uses: int, taken: dict) -> None:
    """Augments along the cheapest path from any pattern to an open quota.

    ``flow[p, s]`` words of pattern p count for source s; a path may move
    words from one source to another that shares the pattern.
    """
    flow = defaultdict(int)
    users = defaultdict(dict)
    left = {s: int(round(quotas[s])) for p in group for s in p}
    for _ in range(max_uses):
        for p in sorted(group, key=str):
            room = sizes[p]
            while room > 0:
                came, todo, end = {s: (p, _START) for s in p}, deque(p), _START
                while todo:
                    s = todo.popleft()
                    if left[s] > 0:
                        end = s
                        break
                    for q in list(users[s]):
                        for t in q:
                            if t not in came:
                                came[t] = (q, s)
                                todo.append(t)
                if end is _START:
                    break
                path, s = [], end
                while s is not _START:
                    q, before = came[s]
                    path.append((q, before, s))
                    s = before
                step = min([room, left[end], *(flow[q, a] for q, a, _ in path if a is not _START)])
                for q, a, b in path:
                    flow[q, b] += step
                    users[b][q] = True
                    if a is not _START:
                        flow[q, a] -= step
                        if not flow[q, a]:
                            users[a].pop(q, None)
                left[end] -= step
                room -= step
                taken[p] += step


def _seeded_cut(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Marks the documents whose sizes, added up in seeded order, reach
    ``need`` within their pattern.

    The cut is found like a digit search: sums per leading 12 bits of the
    hash, then per next 12 bits, then over the few documents that share
    them, so no pattern's documents are ever sorted together.
    """
    cut = plan.select("pattern", "need", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("before"))
    for shift in (12, 0):
        part = F.shiftright("place", shift)
        inside = (docs.join(cut, "pattern").where(F.shiftright("place", shift + 12) == F.shiftright("low", shift + 12))
                  if shift == 0 else docs.join(cut, "pattern"))
        sums = inside.groupBy("pattern", "need", "before", part.alias("part")).agg(F.sum("size").alias("size"))
        running = F.sum("size").over(Window.partitionBy("pattern").orderBy("part"))
        cut = (sums.withColumn("upto", F.col("before") + running).where("upto >= need")
               .groupBy("pattern", "need").agg(F.min_by(F.struct("part", (F.col("upto") - F.col("size")).alias("before")), "part").alias("at"))
               .select("pattern", "need", F.shiftleft("at.part", shift).alias("low"), "at.before"))
    joined = docs.join(cut, "pattern", "left")
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("pattern").orderBy("hash", "id", "size")) - F.col("size") / 2
    last = joined.where("place = low").withColumn("more", upto <= F.col("need")).select(*docs.columns, "more")
    rest = joined.where("low is null or place != low").withColumn("more", F.coalesce(F.col("place") < F.col("low"), F.lit(False)))
    return last.unionByName(rest.select(*docs.columns, "more"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sources_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), max_uses: int = 3, seed: int = 0) -> DataFrame:
    """How many times each document is used in the mixture.

    ``sources_col`` holds a source name or an array of them.  Returns the
    id, ``pattern`` (the sources as JSON), ``size`` in words, ``uses``,
    ``taken`` (words taken, repeats counted), and for documents of a single
    source ``source_size`` and ``target``.  The same seed gives the same
    mixture, whatever the partitioning.
    """
    spark = docs.sparkSession
    member = F.col(sources_col)
    if not docs.schema[sources_col].dataType.typeName() == "array":
        member = F.array(member)
    member = F.array_sort(F.array_distinct(F.coalesce(member, F.array(F.lit(None).cast("string")))))
    digest = F.xxhash64(F.col(id_col).cast("string"), F.lit(seed))
    rows = checkpoint(docs.select(
        F.col(id_col).alias("id"), F.to_json(member).alias("pattern"), word_count(whole(text_col)).alias("size"),
        digest.alias("hash"), F.shiftrightunsigned(digest, 40).alias("place")))
    totals = {tuple(json.loads(r.pattern)): (r.pattern, r.size)
              for r in rows.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    sizes: dict = defaultdict(int)
    for p, (_, n) in totals.items():
        for s in p:
            sizes[s] += n
    targets = source_targets(sizes, weights, max_uses)
    routed = route({p: n for p, (_, n) in totals.items()}, targets, max_uses)
    plan = []
    for p, (name, n) in totals.items():
        full = routed[p] // n if n else 0
        one = p[0] if len(p) == 1 else None
        plan.append((name, int(full), int(routed[p] - full * n), sizes[one] if len(p) == 1 else None, targets[one] if len(p) == 1 else None))
    plan = F.broadcast(spark.createDataFrame(plan, "pattern string, full long, need long, source_size long, target double"))
    picked = _seeded_cut(rows, plan.where("need > 0").select("pattern", "need"))
    uses = F.col("full") + F.col("more").cast("long")
    return picked.join(plan, "pattern").select(
        F.col("id").alias(id_col), "pattern", "size", uses.alias("uses"), (uses * F.col("size")).alias("taken"), "source_size", "target")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents the mixture uses, each as often as it is used."""
    uses = (mix_sources(docs, id_col=id_col, **options).where("uses > 0")
            .groupBy(F.col(id_col).alias("id")).agg(F.max("uses").cast("int").alias("uses")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"))
    return (rows.join(uses, F.col("row_id").eqNullSafe(F.col("id")))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("uses")))).select("row.*"))
