"""Isolation Forest on Spark (Liu, Ting and Zhou, ICDM 2008).

* Sampling: tree ``t`` draws the ``psi = min(256, n)`` rows with the
  smallest hash of (seed, t, row key).  A first hash keeps only a pool of
  rows large enough for all trees, so only that pool is replicated across
  trees.  Hashes, not random generators, decide membership, so the forest
  does not depend on how the input is partitioned.
* Growing: samples are hash-partitioned by tree and ``mapInPandas`` grows
  every tree of a partition from its sample, with a random feature and a
  uniform split per node, to depth ceil(log2 psi).  The model (at most trees x (2 psi - 1) nodes) is the
  only thing that reaches the driver, which broadcasts it.
* Scoring: ``mapInPandas`` walks every tree for a whole Arrow batch at
  once with NumPy; s = 2 ** (-mean path / c(psi)), higher is stranger.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliefgap.session import ship_package

EULER = 0.5772156649015329
NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "size int, is_leaf boolean")


def c_factor(n):
    """Average path length of an unsuccessful search in a BST of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _unit_hash(*cols):
    """Deterministic value in [0, 1) from the given columns."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def _grow(sample: pd.DataFrame, features: list[str], seed: int, height_limit: int) -> pd.DataFrame:
    tree = int(sample["tree"].iloc[0])
    sample = sample.sort_values("u", kind="mergesort")
    X = sample[features].to_numpy(dtype=float)
    rng = np.random.default_rng([seed, tree])
    rows = []
    stack = [(0, np.arange(len(X)), 0)]
    next_id = 1
    while stack:
        node, idx, depth = stack.pop()
        sub = X[idx]
        if depth >= height_limit or len(idx) <= 1:
            rows.append((tree, node, -1, 0.0, -1, -1, len(idx), True))
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            rows.append((tree, node, -1, 0.0, -1, -1, len(idx), True))
            continue
        f = int(usable[rng.integers(usable.size)])
        thr = float(rng.uniform(lo[f], hi[f]))
        left_mask = sub[:, f] < thr
        left, right = next_id, next_id + 1
        next_id += 2
        rows.append((tree, node, f, thr, left, right, len(idx), False))
        stack.append((right, idx[~left_mask], depth + 1))
        stack.append((left, idx[left_mask], depth + 1))
    return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left",
                                       "right", "size", "is_leaf"])


class IsolationForestModel:
    """Dense arrays of a grown forest, indexed [tree, node]."""

    def __init__(self, nodes: pd.DataFrame, psi: int, trees: int):
        width = int(nodes["node"].max()) + 1 if len(nodes) else 1
        self.psi, self.trees = psi, trees
        shape = (trees, width)
        self.feature = np.full(shape, -1, dtype=np.int32)
        self.threshold = np.zeros(shape)
        self.left = np.full(shape, -1, dtype=np.int32)
        self.right = np.full(shape, -1, dtype=np.int32)
        self.leaf_adjust = np.zeros(shape)
        self.is_leaf = np.ones(shape, dtype=bool)
        t, n = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
        self.feature[t, n] = nodes["feature"].to_numpy()
        self.threshold[t, n] = nodes["threshold"].to_numpy()
        self.left[t, n] = nodes["left"].to_numpy()
        self.right[t, n] = nodes["right"].to_numpy()
        self.is_leaf[t, n] = nodes["is_leaf"].to_numpy()
        self.leaf_adjust[t, n] = c_factor(nodes["size"].to_numpy())
        self.depth = int(math.ceil(math.log2(max(psi, 2))))
        self.norm = float(c_factor(np.array([psi]))[0]) or 1.0

    def score(self, X: np.ndarray) -> np.ndarray:
        m = X.shape[0]
        total = np.zeros(m)
        rows = np.arange(m)
        for t in range(self.trees):
            node = np.zeros(m, dtype=np.int32)
            path = np.zeros(m)
            for _ in range(self.depth + 1):
                active = ~self.is_leaf[t, node]
                if not active.any():
                    break
                f = self.feature[t, node]
                go_left = X[rows, np.maximum(f, 0)] < self.threshold[t, node]
                nxt = np.where(go_left, self.left[t, node], self.right[t, node])
                node = np.where(active, nxt, node)
                path += active
            total += path + self.leaf_adjust[t, node]
        return np.power(2.0, -(total / self.trees) / self.norm)


def fit(df: DataFrame, key: str, features: list[str], trees: int = 200,
        max_samples: int = 256, seed: int = 42) -> IsolationForestModel:
    """Grow a forest over ``df`` (checkpointed or persisted by the caller)."""
    ship_package(df.sparkSession)
    n = df.count()
    psi = max(1, min(max_samples, n))
    share = min(1.0, 3.0 * psi / max(n, 1))
    pool = min(1.0, trees * share)
    per_tree = min(1.0, share / pool) if pool > 0 else 1.0
    base = df.select(key, *features).filter(_unit_hash(F.lit(seed), F.lit(-1), F.col(key)) < pool)
    cand = (base.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
            .withColumn("u", _unit_hash(F.lit(seed), F.col("tree"), F.col(key)))
            .filter(F.col("u") < per_tree))
    w = Window.partitionBy("tree").orderBy("u", key)
    sample = cand.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= psi).drop("__r")
    height = int(math.ceil(math.log2(max(psi, 2))))
    feats = list(features)

    def grow_all(batches):
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        for _, one in pdf.groupby("tree", sort=True):
            yield _grow(one, feats, seed, height)

    # A partition holds whole trees' samples (at most trees x psi rows in
    # all), so each Python call grows several trees.
    parts = max(1, min(trees, df.sparkSession.sparkContext.defaultParallelism))
    nodes = sample.repartition(parts, "tree").mapInPandas(grow_all, NODE_SCHEMA).toPandas()
    return IsolationForestModel(nodes, psi, trees)


def score(df: DataFrame, model: IsolationForestModel, features: list[str],
          out: str = "iso_score") -> DataFrame:
    """``df`` with column ``out`` = anomaly score s in (0, 1], higher stranger.

    Only the features go to the Python workers.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(values: pd.DataFrame) -> pd.Series:
        return pd.Series(shared.value.score(values.to_numpy(dtype=float)) if len(values) else np.zeros(0))

    return df.withColumn(out, scores(F.struct(*features)))


def clean_features(features: list[str]):
    """NaN and infinities as 0 (and NULL as 0), as doubles."""
    out = {}
    for f in features:
        c = F.col(f).cast("double")
        bad = c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
        out[f] = F.when(bad, F.lit(0.0)).otherwise(c)
    return out
