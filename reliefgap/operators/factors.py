"""Text vectors learned from the corpus.

Words that occur in similar texts get similar directions (latent semantic
analysis, Deerwester et al. 1990), so two texts can be close without sharing
a word.  The weighted word counts are factorised by block power iteration
from random directions (Halko, Martinsson and Tropp 2011).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliefgap.functions import columns as C
from reliefgap.session import checkpoint, ship_package

#: Words are hashed to this many features.  The tables of all features have a
#: fixed size, and no word is left out.
FEATURES = 1 << 15
#: Features of several texts that are laid out together.
TOGETHER = 1 << 15


def _weighted(texts: list[np.ndarray], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of the texts, their weights (unit length per text)
    and the number of the text each belongs to."""
    found = [np.unique(t, return_counts=True) for t in texts]
    feature, count = (np.concatenate(c) for c in zip(*found))
    row = np.repeat(np.arange(len(texts)), [len(f) for f, _ in found])
    weight = (1 + np.log(count)) * idf[feature]
    length = np.sqrt(np.bincount(row, weight * weight, len(texts)))
    return feature, weight / np.where(length > 0, length, 1)[row], row


def _sums(rows: np.ndarray, group: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of each group."""
    order = np.argsort(group, kind="stable")
    kinds, first = np.unique(group[order], return_index=True)
    out = np.zeros((size, rows.shape[1]))
    if len(kinds):
        out[kinds] = np.add.reduceat(rows[order], first)
    return out


def _portions(texts: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """The texts in order, a bounded number of words at a time; a longer
    text comes alone."""
    some, size = [], 0
    for text in texts:
        if some and size + len(text) > TOGETHER:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    if some:
        yield some


def _arrays(column: pa.Array) -> list[np.ndarray]:
    return [np.asarray(t.values, np.int64) for t in column]


def project(texts: list[np.ndarray], idf: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The texts' coordinates along the directions."""
    parts = []
    for some in _portions(texts):
        feature, weight, row = _weighted(some, idf)
        parts.append(_sums(weight[:, None] * directions[feature], row, len(some)))
    return np.vstack(parts)


def pull(texts: list[np.ndarray], idf: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """What the texts add to the next directions: each feature moves towards
    the coordinates of the texts that hold it."""
    total = np.zeros_like(directions)
    for some in _portions(texts):
        feature, weight, row = _weighted(some, idf)
        place = _sums(weight[:, None] * directions[feature], row, len(some))
        total += _sums(weight[:, None] * place[row], feature, len(directions))
    return total


def learn_directions(features: DataFrame, dim: int, passes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Inverse text frequencies of all features, and the ``dim`` directions
    that hold most of the weighted counts.

    Every pass reads all texts.  A task returns one row per feature it saw,
    Spark adds these up, and ``FEATURES`` rows reach the driver.
    """
    spark = features.sparkSession
    texts, idf = features.count(), np.zeros(FEATURES)
    for r in features.select(F.explode(F.array_distinct("features")).alias("f")).groupBy("f").agg(F.count("*").alias("n")).collect():
        idf[r.f] = np.log((1 + texts) / r.n)
    names = [f"d{i}" for i in range(dim)]
    schema = "f int, " + ", ".join(f"{n} double" for n in names)
    # a feature that no text holds must not take up a direction
    directions = np.linalg.qr(np.random.default_rng(seed).normal(size=(FEATURES, dim)) * (idf > 0)[:, None])[0]

    def one_pass(now: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(pickle.dumps((idf, now)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            idf, now = pickle.loads(shared.value)
            total = sum((pull(_arrays(b.column(0)), idf, now) for b in batches if b.num_rows), np.zeros_like(now))
            held = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), *map(pa.array, total[held].T)], ["f", *names])

        found = features.select("features").mapInArrow(run, schema).groupBy("f").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
        out = np.zeros_like(now)
        out[found.column("f").to_numpy()] = np.column_stack([found.column(n).to_numpy() for n in names])
        return out

    for _ in range(passes - 1):
        directions, scale = np.linalg.qr(one_pass(directions))
        directions *= np.where(np.diag(scale) < 0, -1, 1)
    # stretched by how much of the counts each holds, so chance patterns weigh little
    held, turn = np.linalg.eigh(directions.T @ one_pass(directions))
    return idf, directions @ (turn * np.maximum(held, 0)) @ turn.T


def learned_embedding(df: DataFrame, id_col: str, text_col: str, dim: int = 64, passes: int = 4, seed: int = 0) -> DataFrame:
    """(id, embedding array<float>) of unit length for every row of ``df``.

    Similarities of two runs agree up to rounding.  NULL texts, texts without
    words and texts whose words say nothing about the corpus give zeros.
    """
    ship_package(df.sparkSession)
    feature = lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES)).cast("int")
    rows = checkpoint(df.select(F.col(id_col).alias("id"), F.coalesce(F.transform(C.words(text_col), feature), F.array().cast("array<int>")).alias("features")))
    model = df.sparkSession.sparkContext.broadcast(pickle.dumps(learn_directions(rows.where(F.size("features") > 0), dim, passes, seed)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, directions = pickle.loads(model.value)
        for batch in batches:
            if batch.num_rows:
                place = project(_arrays(batch.column(1)), idf, directions)
                length = np.linalg.norm(place, axis=1, keepdims=True)
                place = np.divide(place, length, out=np.zeros_like(place), where=length > 1e-9).astype(np.float32)
                vectors = pa.ListArray.from_arrays(np.arange(len(place) + 1, dtype=np.int32) * dim, pa.array(place.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), vectors], [id_col, "embedding"])

    schema = T.StructType([T.StructField(id_col, df.schema[id_col].dataType), T.StructField("embedding", T.ArrayType(T.FloatType()))])
    return rows.mapInArrow(run, schema)
