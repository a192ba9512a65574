"""Collocations: phrases whose words occur together more than by chance.

Texts are lower-cased (A-Z only) and split at punctuation and line ends into
pieces, and those at blanks into words.  Each word starts a suffix of its
piece.  Pointers to the suffixes are dealt out by their two leading words,
so one task gets all that begin alike, and sorts them by multikey three-way
quicksort to the longest length wanted: what equals the pivots so far is one
phrase, and its size is the phrase's count.  Partitions too small to hold a
frequent phrase are left unsorted.

Equal suffixes are counted before they are sent.  Leading pairs that make up
a noticeable share of the corpus are dealt out by the third word as well, and
their counts added up afterwards, so no pair gathers in one task.

Words travel as 64-bit hashes.  The count of single words shows whether two
words share one, and another seed is taken if so; counts are exact.  NULL
texts have no words; a NULL group is named ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reliefgap.session import checkpoint, ship_package

#: Kinds of bytes: 0 in a word, 1 blank, 2 end of a piece.
KINDS = bytes(1 if b in b" \t" else 2 if b in b".,;:!?\n\x0b\x0c\r" else 0 for b in range(256))

#: Bytes of text handled at once, pointers per group, and the share of all words, as 1 in so many, that makes a pair hot.
SLICE, POINTERS, HOT = 8_000_000, 500_000, 2000

#: Pointers up to this number are sorted at once.
SMALL = 4096


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """Texts of one group each, of bounded size unless a text is longer."""
    table = pa.table({"group": pc.fill_null(batch.column(0), "und"), "text": pc.fill_null(batch.column(1), "")}).sort_by("group").combine_chunks()
    groups, texts = table["group"].to_pylist(), table["text"].combine_chunks()
    sizes, first, held = pc.binary_length(texts).to_pylist(), 0, 0
    for i, size in enumerate(sizes):
        if i > first and (groups[i] != groups[first] or held + size > SLICE):
            yield groups[first], texts.slice(first, i - first)
            first, held = i, 0
        held += size
    if groups:
        yield groups[first], texts.slice(first)


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words, and each word's place among them and its piece."""
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    start = int(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset]) if len(texts) else 0
    data = bytes(memoryview(texts.buffers()[2] or b"")[start:start + ends[-1]])
    if not data:
        return [], np.zeros(0, np.int32), np.zeros(0, np.int64)
    kinds = np.frombuffer(data.translate(KINDS), np.uint8)
    inside = kinds == 0
    edges = ends[(ends > 0) & (ends < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    breaks = np.sort(np.concatenate([np.flatnonzero(kinds == 2), edges]))
    offsets = np.concatenate([[0], np.cumsum(closes - opens)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(opens), [None, pa.py_buffer(offsets), pa.py_buffer(np.frombuffer(data.lower(), np.uint8)[inside])]).dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), np.searchsorted(breaks, opens, "right")


def _ids(group: str, words: list[str], seed: int) -> np.ndarray:
    """The words' hashes; 0 stands for the end of a piece."""
    return np.fromiter((xxh3_64_intdigest(f"{group}\n{w}", seed) or 1 for w in words), np.uint64, len(words))


def _mix(ids: np.ndarray, more: np.ndarray) -> np.ndarray:
    """A hash of two hashes."""
    mixed = (ids ^ (more >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + more
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def suffixes(codes: np.ndarray, pieces: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` words of every suffix; -1 after a piece's end."""
    found = np.full((depth, len(codes)), -1, np.int32)
    for d in range(depth):
        same = pieces[d:] == pieces[:len(pieces) - d]
        found[d, :len(same)] = np.where(same, codes[d:], -1)
    return found


def _runs(keys: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Pointers in order, and where their words first differ up to each
    length above ``depth``."""
    at = at[np.lexsort([k[at] for k in keys[depth:][::-1]])]
    differ, starts = np.zeros(len(at), bool), []
    differ[:1] = True
    for k in keys[depth:]:
        own = k[at]
        differ[1:] |= own[1:] != own[:-1]
        starts.append(np.flatnonzero(differ))
    return at, starts


def count_prefixes(keys: np.ndarray, weights: np.ndarray, fewest: list[int], end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey three-way quicksort of suffix pointers.

    ``keys[d]`` has the word at depth d of every suffix, ``end`` after its
    piece; ``weights`` are the suffixes' numbers of occurrences.  Yields the
    length of a prefix, a pointer to a suffix that has it and its count, as
    arrays, for counts of at least ``fewest[length - 1]``.
    """
    todo = [(np.arange(keys.shape[1]), 0)]
    while todo:
        at, depth = todo.pop()
        if weights[at].sum() < min(fewest[depth:]):
            continue
        if len(at) <= SMALL:
            at, starts = _runs(keys, at, depth)
            for d, first in enumerate(starts, depth):
                totals = np.add.reduceat(weights[at], first) if len(at) else weights[:0]
                frequent = (totals >= fewest[d]) & (keys[d][at[first]] != end)
                yield d + 1, at[first][frequent], totals[frequent]
            continue
        own = keys[depth][at]
        pivot = own[len(own) // 2]
        same = at[own == pivot]
        todo += [(at[own < pivot], depth), (at[own > pivot], depth)]
        if pivot != end:
            total = weights[same].sum()
            if total >= fewest[depth]:
                yield depth + 1, same[:1], np.array([total])
            if depth + 1 < len(keys):
                todo.append((same, depth + 1))


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """Counts of all words by ``id``, with their ``group``; rows without a
    ``word`` count pairs that are frequent in some part of the corpus."""
    schema = "id long, group string, word string, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, texts in (s for b in batches for s in _slices(b)):
            words, codes, pieces = split_words(texts)
            ids = _ids(group, words, seed)
            first, second = suffixes(codes, pieces, 2)
            pairs, n = np.unique(_mix(ids[first[second >= 0]], ids[second[second >= 0]]), return_counts=True)
            hot = n * HOT >= len(codes)
            both = np.concatenate([ids, pairs[hot]]).view(np.int64)
            none = [None] * int(hot.sum())
            yield pa.RecordBatch.from_arrays([pa.array(both), pa.array([group] * len(words) + none, pa.string()), pa.array(words + none, pa.string()),
                                              pa.array(np.concatenate([np.bincount(codes, minlength=len(words)), n[hot]]).astype(np.int64))],
                                             ["id", "group", "word", "n"])

    named = F.struct("group", "word")
    return (docs.mapInArrow(run, schema).groupBy("id", F.col("word").isNull().alias("pair"))
            .agg(F.min(named).alias("name"), F.max(named).alias("other"), F.sum("n").alias("n")))


def count_phrases(docs: DataFrame, seed: int, depth: int, fewest: int, groups: int, hot: np.ndarray) -> DataFrame:
    """Counts of all phrases of 2 to ``depth`` words that occur ``fewest``
    times or more, as ``phrase`` (the words' ids) and ``n``."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = pa.Codec("zstd")
        for group, texts in (s for b in batches for s in _slices(b)):
            words, codes, pieces = split_words(texts)
            ids = _ids(group, words, seed)
            keys = suffixes(codes, pieces, depth)
            at, starts = _runs(keys, np.flatnonzero(keys[1] >= 0), 0)
            first = starts[-1]
            runs, n = keys[:, at[first]], np.diff(np.append(first, len(at))).astype(np.int32)
            route = _mix(ids[runs[0]], ids[runs[1]])
            split = np.isin(route, hot)
            rest = route[split]
            for k in runs[2:3]:
                rest = _mix(rest, np.where(k[split] >= 0, ids[k[split]], np.uint64(0)))
            to = (route % np.uint64(groups)).astype(np.int64)
            to[split] = (rest % np.uint64(groups)).astype(np.int64) + groups
            order = np.argsort(to, kind="stable")
            rows = []
            for some in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
                if len(some):
                    used, places = np.unique(runs[:, some], return_inverse=True)
                    own = np.where(used >= 0, ids[used], np.uint64(0))
                    packed = np.vstack([places.reshape(depth, -1), n[some]]).astype(np.int32).tobytes()
                    rows.append((to[some[0]], own.tobytes(), len(packed), zstd.compress(packed, asbytes=True)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64(), pa.binary()))],
                                                 ["to", "ids", "size", "runs"])

    def sort(table: pa.Table) -> pa.Table:
        keys, weights = [], []
        zstd = pa.Codec("zstd")
        for ids, size, runs in zip(*[table[c].to_pylist() for c in ("ids", "size", "runs")]):
            *places, n = np.frombuffer(zstd.decompress(runs, size), np.int32).reshape(depth + 1, -1)
            keys.append(np.frombuffer(ids, np.int64)[np.vstack(places)])
            weights.append(n.astype(np.int64))
        keys, weights = np.hstack(keys), np.concatenate(weights)
        # a split pair's count is a sum over groups, so a small part of it stays
        least = [1, 1 if table["to"][0].as_py() >= groups else fewest, *[fewest] * (depth - 2)]
        least[0] = least[1]
        phrases, counts = [], []
        for length, pointers, totals in count_prefixes(keys, weights, least, 0):
            if length > 1:
                phrases += keys[:length, pointers].T.tolist()
                counts += totals.tolist()
        return pa.table({"phrase": pa.array(phrases, pa.list_(pa.int64())), "n": pa.array(counts, pa.int64())})

    return (docs.mapInArrow(deal, "to long, ids binary, size long, runs binary").groupBy("to").applyInArrow(sort, "phrase array<long>, n long")
            .groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


def mine_phrases(docs: DataFrame, text_col: str = "text", group_col: str = "lang", longest: int = 3, fewest: int = 10,
                 covered_pct: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each group by how strongly they hold together.

    A phrase of 2 to ``longest`` words with ``a`` occurrences is cut where
    1,000,000 * a * a / (l * r), rounded down, is lowest; l and r count the
    two parts.  Phrases are left out if a longer one contains them and has
    ``covered_pct`` percent of their occurrences.  Columns: the group,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the group's words) and
    ``score``.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(group_col).cast("string").alias("group"), F.col(text_col).alias("text"))
    for seed in count():
        counted = checkpoint(count_words(docs, seed))
        words = counted.where("not pair")
        if words.where("name != other").isEmpty():
            break
    total = words.agg(F.sum("n")).first()[0] or 0
    hot = [r.id for r in counted.where(F.col("pair") & (F.col("n") * HOT >= total)).select("id").collect()]
    phrases = checkpoint(count_phrases(docs, seed, longest, fewest, total // POINTERS + 1, np.array(hot, np.int64).view(np.uint64)))

    known = phrases.unionByName(words.where(F.col("n") >= fewest).select(F.array("id").alias("phrase"), "n"))
    parts = phrases.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    parts = (parts.withColumn("left", F.expr("slice(phrase, 1, k)")).withColumn("right", F.expr("slice(phrase, k + 1, size(phrase))"))
             .join(known.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
             .join(known.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right"))
    # l and r are at least a, so the quotient fits a long
    exact = F.expr("(1000000BD * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))")
    scored = parts.groupBy("phrase", "a").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size(phrase) - 1), m -> transform(sequence(1, size(phrase) - m + 1), i -> slice(phrase, i, m))))")
    longer = phrases.where("size(phrase) > 2").select(F.explode(inner).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("within"))
    kept = scored.join(longer, "phrase", "left").where(F.coalesce(F.col("within") * 100 < F.col("a") * covered_pct, F.lit(True)))

    spelt = (kept.select("phrase", "a", "cut", F.posexplode("phrase").alias("i", "id")).join(words.select("id", "name"), "id")
             .groupBy("phrase", "a", "cut").agg(F.sort_array(F.collect_list(F.struct("i", "name.word"))).alias("words"), F.first("name.group").alias("group")))
    spelt = spelt.select("group", F.concat_ws(" ", "words.word").alias("phrase"), "a", "cut.*")
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = spelt.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    sizes = words.groupBy("name.group").agg(F.sum("n").alias("n"))
    return top.join(sizes, "group").select(F.col("group").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
