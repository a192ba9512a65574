"""Language-model scores of whole texts.

The model is one layer of causal self-attention over subword ids.  Ids and
pairs of classes are counted over all training texts; then every partition
trains the same first model in NumPy on all its ids, and the models are
averaged by their number of ids, so scores depend a little on the partitions.
Attention reads the ids themselves: each has a vector of its own, the sum of a
row for its frequency band and a row for its place in the band, and distances
are learned too.  The model predicts a class of ids; common ids have a class
of their own, and within the others an id's share follows its count.  Texts are cut into overlapping windows, and every id is scored
once, with at least ``STEP`` ids before it where the text has them.

A second score needs no model: the add-one unigram probability of the words
under word counts of the whole training part.  Counts of common words, of
which there are at most ``COMMON`` by their share of all words, go to every
task; the rest are joined.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliefgap.llm.subwords import encode, encoder, read_ranks
from reliefgap.session import ship_package, work_dir

WINDOW = 32
STEP = 16
CLASSES = 128
WIDTH = 16
COMMON = 200_000
#: Ids in a frequency band.
BAND = 256
#: Windows scored at once.
BATCH = 32
#: Windows in a training step.
STEP_WINDOWS = 64
#: The tables that training changes.
TRAINED = ["query", "key", "value", "distance", "out"]
#: Ids of short texts that are laid out together.
TOGETHER = 1 << 17


@dataclass
class Attention:
    """Tables of queries, keys and values, two rows to an id, and output
    weights.  After the ids, one number stands before a text and the next
    where a text has nothing."""

    class_of: np.ndarray  # by id; the last id ends a text
    share: np.ndarray  # log chance of an id within its class
    rows: np.ndarray  # the two rows of each id
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    out: np.ndarray
    after: np.ndarray  # weights by the class before

    def attend(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Attention weights and mixed values at each place of the windows."""
        gap = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
        query, key, value = (self.vectors(t, seen) for t in (self.query, self.key, self.value))
        scores = query @ key.transpose(0, 2, 1) + np.where(gap >= 0, self.distance[gap], np.float32(-1e9))
        weights = np.exp(scores - scores.max(axis=2, keepdims=True))
        weights /= weights.sum(axis=2, keepdims=True)
        return weights, weights @ value

    def vectors(self, table: np.ndarray, seen: np.ndarray) -> np.ndarray:
        return table[self.rows[0][seen]] + table[self.rows[1][seen]]

    @cached_property
    def before(self) -> np.ndarray:
        """The class that each id is as the one before."""
        return np.append(self.class_of, [CLASSES, CLASSES + 1])

    def log_chance(self, mixed: np.ndarray, seen: np.ndarray) -> np.ndarray:
        logits = mixed @ self.out + self.after[self.before[seen]]
        logits -= logits.max(axis=-1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each text's ids, the ends included.

        Texts are laid out in blocks of ``STEP`` ids after an empty one; a
        window is a block and the one before it, whose ids are context.
        """
        sizes = np.array([len(t) for t in texts])
        ids, first = np.concatenate(texts), np.cumsum(sizes) - sizes
        blocks = -(-sizes // STEP) + 1
        place = np.arange(len(ids)) + np.repeat((np.cumsum(blocks) - blocks + 1) * STEP - first, sizes)
        start = len(self.class_of)
        seen, truth = np.full(blocks.sum() * STEP, start + 1, np.int32), np.zeros(blocks.sum() * STEP, np.int32)
        truth[place] = self.class_of[ids]
        seen[place[1:]] = ids[:-1]
        seen[place[first]] = start
        seen, truth = seen.reshape(-1, STEP), truth.reshape(-1, STEP)
        chance = np.zeros(len(seen))
        for some in np.array_split(full := np.flatnonzero(seen[:, 0] <= start), -(-len(full) // BATCH)):
            chance[some] = self._blocks(np.hstack([seen[some - 1], seen[some]]), truth[some])
        total = np.bincount(np.repeat(np.arange(len(texts)), blocks), chance) + np.add.reduceat(self.share[ids], first, dtype=np.float64)
        return total / np.log(10)

    @cached_property
    def _tables(self) -> tuple[np.ndarray, ...]:
        """Queries, keys and values of all ids, the values with a one that adds
        up the weights, and attention by place; nothing has no weight."""
        every = np.arange(len(self.class_of) + 1)
        query, key, value = (np.pad(self.vectors(t, every), ((0, 1), (0, 0))) for t in (self.query, self.key, self.value))
        gap = np.arange(STEP, WINDOW)[:, None] - np.arange(WINDOW)
        places = np.where(gap >= 0, self.distance[gap], -1e9).astype(np.float32)
        there = (np.arange(len(value)) < len(every)).astype(np.float32)
        return query, key, places, np.column_stack([value, there]), np.vstack([self.after, np.zeros(CLASSES)]).astype(np.float32)

    def _blocks(self, seen: np.ndarray, truth: np.ndarray) -> np.ndarray:
        """Log probability of each window's second half."""
        query, key, places, values, after = self._tables
        asks = seen[:, STEP:]
        weights = query.take(asks, axis=0) @ key.take(seen, axis=0).transpose(0, 2, 1)
        weights += places
        np.exp(np.clip(weights, None, 60, out=weights), out=weights)
        mixed, there = weights @ values.take(seen, axis=0), asks < len(values) - 1
        # one small product per window: BLAS would spread larger ones over threads that other tasks need
        logits = (mixed[..., :WIDTH] / np.where(there, mixed[..., WIDTH], 1)[..., None]) @ self.out
        logits += after.take(self.before.take(asks), axis=0)
        right = np.take_along_axis(logits, truth[..., None], 2)[..., 0]
        every = np.exp(logits, out=logits) @ np.ones((CLASSES, 1), np.float32)
        return np.where(there, right - np.log(every[..., 0]), 0).sum(axis=1, dtype=np.float64)


def first_model(count: np.ndarray, pairs: Callable[[np.ndarray], np.ndarray], seed: int = 0) -> Attention:
    """The model before training, from the count of each id and a function
    that counts pairs of classes, given the class of each id."""
    rng, ids, count = np.random.default_rng(seed), len(count), count + 1.0
    order, class_of = np.argsort(-count, kind="stable"), np.empty(ids, np.int64)
    own = CLASSES // 2
    class_of[order[:own]] = np.arange(own)
    class_of[order[own:]] = own + np.arange(ids - own) * (CLASSES - own) // (ids - own)
    share = np.log(count / np.bincount(class_of, count, CLASSES)[class_of])
    after = pairs(class_of).reshape(CLASSES + 1, CLASSES) + 0.1
    rank = np.append(np.argsort(order), ids)
    rows = np.stack([rank % BAND, BAND + rank // BAND])
    small = lambda: rng.normal(0, 0.1, (rows.max() + 1, WIDTH)).astype(np.float32)
    return Attention(class_of, share.astype(np.float32), rows, small(), small(), small(),
                     np.zeros(WINDOW, np.float32), np.zeros((WIDTH, CLASSES), np.float32), np.log(after / after.sum(axis=1, keepdims=True)).astype(np.float32))


def _pairs(texts: list[np.ndarray], class_of: np.ndarray, start: int, own: np.ndarray | None = None) -> np.ndarray:
    """What stands before every id of the texts, by class or else by ``own``
    number, and the id's class; ``start`` stands before a text."""
    ids = np.concatenate(texts)
    flat = class_of[ids]
    before = np.roll(flat if own is None else own[ids], 1)
    before[np.cumsum([0, *map(len, texts[:-1])])] = start
    return np.stack([before, flat])


def count_ids(groups: Iterable[list[np.ndarray]], ids: int) -> np.ndarray:
    return sum((np.bincount(np.concatenate(texts), minlength=ids) for texts in groups), np.zeros(ids))


def count_pairs(groups: Iterable[list[np.ndarray]], class_of: np.ndarray) -> np.ndarray:
    size = (CLASSES + 1) * CLASSES
    return sum((np.bincount([CLASSES, 1] @ _pairs(texts, class_of, CLASSES), minlength=size) for texts in groups), np.zeros(size))


def _windows(groups: Iterable[list[np.ndarray]], class_of: np.ndarray) -> Iterator[np.ndarray]:
    """Every id in one window; the last window is filled up from the ids
    that are left."""
    rest, step, own = np.zeros((2, 0), np.int64), STEP_WINDOWS * WINDOW, np.arange(len(class_of))
    for texts in groups:
        rest = np.hstack([rest, _pairs(texts, class_of, len(own), own)])
        full = rest.shape[1] // step * step
        yield from rest[:, :full].reshape(2, -1, STEP_WINDOWS, WINDOW).swapaxes(0, 1)
        rest = rest[:, full:]
    if left := rest.shape[1]:
        yield rest[:, np.arange(-(-left // WINDOW) * WINDOW) % left].reshape(2, -1, WINDOW)


def learn(model: Attention, groups: Iterable[list[np.ndarray]]) -> Attention:
    """The model after gradient steps over all ids of the texts."""
    model = replace(model)
    squares = {n: np.full_like(getattr(model, n), 1e-6) for n in TRAINED}
    gap, before, every = np.arange(WINDOW)[:, None] - np.arange(WINDOW), model.before, np.ones((CLASSES, 1), np.float32)
    for seen, truth in _windows(groups, model.class_of):
        low, high = model.rows[0].take(seen), model.rows[1].take(seen)
        query, key, value = (t.take(low, axis=0) + t.take(high, axis=0) for t in (model.query, model.key, model.value))
        weights = query @ key.transpose(0, 2, 1)
        weights += np.where(gap >= 0, model.distance[gap], np.float32(-1e9))
        np.exp(np.minimum(weights, 60, out=weights), out=weights)
        weights /= weights @ np.ones((WINDOW, 1), np.float32)
        mixed = weights @ value
        # what is right less what the model expects
        error = mixed @ model.out
        error += model.after.take(before.take(seen), axis=0)
        np.exp(error, out=error)
        error /= -(error @ every)
        error.ravel()[np.arange(seen.size) * CLASSES + truth.ravel()] += 1
        to_mixed = error @ model.out.T
        to_scores = to_mixed @ value.transpose(0, 2, 1)
        to_scores -= (to_mixed * mixed).sum(axis=2, keepdims=True)
        to_scores *= weights
        steps = {"out": (mixed.transpose(0, 2, 1) @ error).sum(axis=0),
                 "distance": np.bincount(gap[gap >= 0], to_scores.sum(axis=0)[gap >= 0], WINDOW)}
        # what the vectors of the ids are moved by, added up for each row of the tables
        moves = np.concatenate([to_scores @ key, to_scores.transpose(0, 2, 1) @ query, weights.transpose(0, 2, 1) @ to_mixed], axis=2).reshape(seen.size, -1)
        rows = np.concatenate([low.ravel(), high.ravel()]).astype(np.int16)
        order = np.argsort(rows, kind="stable")
        cuts = np.flatnonzero(np.diff(rows[order], prepend=-1))
        total = np.zeros((len(model.query), moves.shape[1]), np.float32)
        total[rows[order[cuts]]] = np.add.reduceat(moves[order % seen.size], cuts)
        steps |= zip(("query", "key", "value"), np.split(total, 3, axis=1))
        for n, g in steps.items():
            g = g / seen.size
            squares[n] += g * g
            setattr(model, n, getattr(model, n) + (0.05 * g / np.sqrt(squares[n])).astype(np.float32))
    return model


def train(texts: list[list[int]], ids: int, rounds: int = 1, seed: int = 0) -> Attention:
    """Fits the model to encoded texts in this process."""
    group = [np.asarray(t, np.int64) for t in texts]
    return learn(first_model(count_ids([group], ids), lambda class_of: count_pairs([group], class_of), seed), [group] * rounds)


def train_on(encoded: DataFrame, ids: int) -> Attention:
    """Fits the model to all texts of ``encoded``, each an array of unsigned
    ids as bytes in the column ``ids``."""
    spark, kind = encoded.sparkSession, np.min_scalar_type(ids)

    def total(size: int, work: Callable[[Iterator[list[np.ndarray]]], np.ndarray]) -> np.ndarray:
        """The sum of what ``work`` returns for each partition."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = work([np.frombuffer(t.as_py(), kind) for t in b.column(0)] for b in batches if b.num_rows)
            place = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), pa.array(found[place], pa.float64())], ["place", "n"])

        every = np.zeros(size)
        for r in encoded.select("ids").mapInArrow(run, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).collect():
            every[r.place] = r.n
        return every

    def pairs(class_of: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(class_of)
        return total((CLASSES + 1) * CLASSES, lambda groups: count_pairs(groups, shared.value))

    model = first_model(total(ids, lambda groups: count_ids(groups, ids)), pairs)
    shared = spark.sparkContext.broadcast(pickle.dumps(model))

    def weighted(groups: Iterator[list[np.ndarray]]) -> np.ndarray:
        sizes = []
        own = learn(pickle.loads(shared.value), (sizes.append(sum(map(len, g))) or g for g in groups))
        return np.append(np.concatenate([getattr(own, n).ravel() for n in TRAINED]).astype(float), 1) * sum(sizes)

    tables = [getattr(model, n) for n in TRAINED]
    *sums, seen = total(sum(t.size for t in tables) + 1, weighted)
    if not seen:
        return model
    parts = np.split(np.array(sums) / seen, np.cumsum([t.size for t in tables])[:-1])
    return replace(model, **{n: p.reshape(t.shape).astype(np.float32) for n, p, t in zip(TRAINED, parts, tables)})


def _lower(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode("utf-8", "replace").lower()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts, a word once for every so many texts."""
    found = Counter()
    for batch in batches:
        for text in batch.column(0):
            found.update(_lower(text).split())
            if len(found) > COMMON:
                yield _counted(found)
                found = Counter()
    yield _counted(found)


def _counted(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in found], pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])


def score_texts(docs: DataFrame, training: DataFrame | Column, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Scores every text of ``docs`` with what ``training`` teaches: other
    documents, or a condition on ``docs``, whose texts are then encoded once.

    Columns: the id, ``n_tokens`` (words and one end), ``n_known`` (those
    found in training), ``train_tokens``, ``base_score`` and ``score``, both
    log10 probabilities.  NULL counts as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = read_ranks(ranks_path)
    end = encoder(ranks).n_vocab
    kind = np.min_scalar_type(end + 1)
    chosen = isinstance(training, Column)
    learned = docs.where(training) if chosen else training
    folder = work_dir(spark, "word-counts")
    (learned.select(text_col).mapInArrow(_count_words, "word string, n long")
     .groupBy("word").agg(F.sum("n").alias("n")).write.parquet(folder))
    counts = spark.read.parquet(folder)
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = learned.count()
    total, kinds = total + ends, kinds + (ends > 0)
    least = total / COMMON
    common = {r.word.encode(): float(np.log10(r.n + 1)) for r in counts.where(F.col("n") > least).collect()}
    shared = spark.sparkContext.broadcast(pickle.dumps((ranks, common)))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *T._parse_datatype_string(
        "learn boolean, row long, n_tokens long, n_common long, common double, rare array<string>, ids binary")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, common = pickle.loads(shared.value)
        vocabulary, row = encoder(ranks), TaskContext.get().partitionId() << 36
        for batch in batches:
            out = []
            for text in batch.column(2):
                data = _lower(text)
                words = data.split()
                rare = [w.decode() for w in words if w not in common]
                ids = np.append(encode(vocabulary, data.decode()), end).astype(kind)
                out.append((row, len(words) + 1, len(words) - len(rare), sum(common.get(w, 0.0) for w in words), rare, ids.tobytes()))
                row += 1
            if out:
                types = [pa.int64()] * 3 + [pa.float64(), pa.list_(pa.string()), pa.binary()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *[pa.array(c, t) for c, t in zip(zip(*out), types)]], schema.fieldNames())

    def encoded(texts: DataFrame, learn: Column, key: Column) -> DataFrame:
        table = work_dir(spark, "encoded")
        (texts.select(key.alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), text_col).mapInArrow(read, schema)
         .write.option("compression", "zstd").parquet(table))
        return spark.read.parquet(table)

    table = encoded(docs, training if chosen else F.lit(False), F.col(id_col))
    lessons = table.where("learn") if chosen else encoded(training, F.lit(True), F.lit(None).cast(docs.schema[id_col].dataType))
    model = spark.sparkContext.broadcast(pickle.dumps(train_on(lessons, end + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(model.value)
        for batch in batches:
            if batch.num_rows:
                texts = [np.frombuffer(t.as_py(), kind) for t in batch.column(5)]
                part = np.cumsum([len(t) for t in texts]) // TOGETHER
                cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
                scores = np.concatenate([own.score(texts[a:b]) for a, b in zip(cuts, cuts[1:])])
                yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(scores)], [*batch.schema.names[:5], "score"])

    columns = ["id", "row", "n_tokens", "n_common", "common"]
    scored = table.select(*columns, "ids").mapInArrow(score, T.StructType([*[schema[c] for c in columns], T.StructField("score", T.DoubleType())]))
    rest = (table.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(counts.where(F.col("n") <= least), "word")
            .groupBy("row").agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")))
    base = F.col("common") + F.coalesce("more", F.lit(0.0)) + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(total + kinds + 1))
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_common") + F.coalesce("found", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
