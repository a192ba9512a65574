"""Near-duplicate groups by SimHash and the generalised pigeonhole principle.

A fingerprint has a bit set where over half of the document's shingle
hashes have it.  Fingerprints link at ``max_bits`` or fewer differing bits.
To find links, correlated bits are grouped into partitions and partition i
gets a threshold t_i such that the t_i + 1 add up to ``max_bits`` + 1: two
linked fingerprints then differ by at most t_i bits in some partition i.
Dynamic programming picks the thresholds, and may skip a partition, from
candidate counts estimated on the bit statistics of all fingerprints.
Fingerprints meet under every key that leaves out t_i bits of partition i,
and each meeting is verified on all 64 bits.

Within a group only links that join two separate parts are kept, so a large
group of near copies gives as many links as it has members, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliefgap.llm.components import components
from reliefgap.llm.text import keyed
from reliefgap.session import checkpoint, ship_package

BITS = 64
#: Comparing two fingerprints costs about this share of shuffling one key.
COMPARE_COST = 0.02
#: Fingerprints of a key that meet in one group; larger ones meet block by block.
BLOCK = 1024


def fingerprint(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z in lower case.

    Fewer words than ``shingle`` make one shingle; no word gives 0.
    """
    import xxhash
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count, total = np.zeros(BITS, np.int64), 0
    for first in range(0, max(1, len(words) - shingle + 1), 100_000):
        part = words[first:first + 100_000 + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(part) >= shingle else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(g, 42) for g in grams], "<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * count > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The id and ``print`` (the fingerprint as a signed long) of each document."""
    ship_package(docs.sparkSession)
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("print", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or "", shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits a and b both set, for all a and b."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["pair", "n"])

    rows = prints.select("print").mapInArrow(run, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BITS * BITS)
    for r in rows:
        counts[r.pair] = r.n
    return counts.reshape(BITS, BITS)


def _agreement(counts: np.ndarray, n: int) -> np.ndarray:
    """Chance that two fingerprints agree on both bits a and b."""
    both = counts / max(n, 1)
    one = np.diag(both)
    return both**2 + (one[:, None] - both)**2 + (one[None, :] - both)**2 + (1 - one[:, None] - one[None, :] + both)**2


def _partition(agree: np.ndarray, parts: int) -> list[list[int]]:
    """Groups the bits that agree together most often."""
    alone = np.diag(agree)
    tie = np.log(np.maximum(agree, 1e-12) / np.maximum(np.outer(alone, alone), 1e-12))
    np.fill_diagonal(tie, 0)
    left, groups = set(range(BITS)), []
    for i in range(parts):
        size = len(left) // (parts - i)
        group = [max(left, key=lambda b: (tie[b, list(left)].sum(), -b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (tie[b, group].sum(), -b)))
            left.discard(group[-1])
        groups.append(group)
    return groups


def _costs(group: list[int], agree: np.ndarray, n: int, max_bits: int) -> list[float]:
    """Cost of thresholds -1, 0, 1, ... for one partition."""
    alone, chance = np.diag(agree), 1.0
    for k, b in enumerate(group):
        given = [agree[b, a] / alone[a] for a in group[:k]]
        chance *= max(given, default=alone[b])
    costs = [0.0]
    odds = [1.0] + [0.0] * (max_bits + 1)  # sums over the sets of left-out bits
    for b in group:
        for t in range(max_bits, 0, -1):
            odds[t] += odds[t - 1] / alone[b]
    for t in range(min(max_bits, len(group)) + 1):
        costs.append(n * math.comb(len(group), t) + COMPARE_COST * n * n / 2 * min(chance * odds[t], math.comb(len(group), t)))
    return costs


def plan_keys(counts: np.ndarray, n: int, max_bits: int) -> list[int]:
    """Bit masks under which linked fingerprints meet at least once."""
    agree, best = _agreement(counts, n), (math.inf, [])
    for parts in range(2, max_bits + 4):
        groups = _partition(agree, parts)
        table = {0: (0.0, [])}  # by the sum of t_i + 1 so far
        for group in groups:
            step: dict[int, tuple[float, list[int]]] = {}
            for done, (cost, chosen) in table.items():
                for t, more in enumerate(_costs(group, agree, n, max_bits), -1):
                    at = done + t + 1
                    if at <= max_bits + 1 and cost + more < step.get(at, (math.inf,))[0]:
                        step[at] = (cost + more, [*chosen, t])
            table = step
        cost, chosen = table[max_bits + 1]
        if cost < best[0]:
            best = (cost, [sum(1 << b for b in group if b not in out)
                           for group, t in zip(groups, chosen) if t >= 0 for out in combinations(group, t)])
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


def _joining(key: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within runs of equal keys that join separate parts."""
    prints = prints.view(np.uint64)  # bitwise_count takes the absolute value of signed numbers
    root, found = np.arange(len(key)), []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    first, apart = np.arange(len(key)), 1
    while True:
        first = first[first + apart < len(key)]
        first = first[key[first] == key[first + apart]]
        if not len(first):
            return found
        near = first[np.bitwise_count(prints[first] ^ prints[first + apart]) <= max_bits]
        for a in near[root[near] != root[near + apart]].tolist():
            x, y = top(a), top(a + apart)
            if x != y:
                root[max(x, y)] = min(x, y)
                found.append((a, a + apart))
        while (root != (up := root[root])).any():
            root = up
        apart += 1


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints; their components are
    those of all pairs within ``max_bits``."""
    ship_package(prints.sparkSession)
    n = max(prints.count(), 1)
    masks = plan_keys(bit_counts(prints), n, max_bits)
    keyed = prints.select("print", F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(_signed(m))))
                                                       for i, m in enumerate(masks)])).alias("key"))
    sizes = keyed.groupBy("key").count().where(F.col("count") > 1).select(F.col("key").alias("met"), F.ceil(F.col("count") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("print", F.lit(1)), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.xxhash64("key", F.least(own, b), F.greatest(own, b)))
    met = (keyed.join(sizes, F.col("key") == F.col("met")).select("print", F.explode(pairs).alias("key"))
           .repartition("key").sortWithinPartitions("key", "print"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, value = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            key = np.concatenate([key, batch.column(0).to_numpy()])
            value = np.concatenate([value, batch.column(1).to_numpy()])
            done = int(np.searchsorted(key, key[-1])) if len(key) else 0
            yield _batch(_joining(key[:done], value[:done], max_bits), value)
            key, value = key[done:], value[done:]
        yield _batch(_joining(key, value, max_bits), value)

    return met.select("key", "print").mapInArrow(run, "a long, b long").distinct()


def _batch(links: list[tuple[int, int]], value: np.ndarray) -> pa.RecordBatch:
    at = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(value[at[:, 0]]), pa.array(value[at[:, 1]])], ["a", "b"])


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id among the documents it is linked to
    directly or through others, itself included.

    NULL and empty texts share the fingerprint 0.
    """
    prints = checkpoint(fingerprints(docs, id_col, text_col, shingle))
    lowest = checkpoint(prints.groupBy("print").agg(F.min("id").alias("low")))
    roots = components(near_links(lowest, max_bits))
    merged = checkpoint(lowest.join(roots, F.col("print") == F.col("node"), "left").select("print", "low", F.coalesce("root", "print").alias("root")))
    smallest = merged.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = checkpoint(merged.join(smallest, "root").select(F.col("print").alias("met"), "component_id"))
    return prints.join(groups, F.col("print") == F.col("met")).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with the smallest id of every near-duplicate group.

    Of different near copies with the same id one stays, and of rows equal in
    both all stay.  Rows without an id stay too, in place of the others of
    their group.
    """
    rows = keyed(docs, id_col, text_col)
    extra = (near_groups(rows, id_col="key", **options).where(F.col("key") != F.col("component_id"))
             .where("key.id is not null").select(F.col("key").alias("extra")).distinct())
    return rows.join(extra, F.col("key") == F.col("extra"), "left_anti").select("row.*")
