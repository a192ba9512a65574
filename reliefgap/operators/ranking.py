"""Exact ranks and quantiles within groups, without one task per group.

A plain window ``partitionBy(group).orderBy(value)`` sends every row of a
group to one task; with a dozen aid clusters, one of which may hold a
third of all projects, that task is the whole job.  Here the work is
spread instead:

1. rows collapse to distinct (group, value) with a multiplicity, which
   Spark pre-aggregates map-side;
2. a bounded quantile sketch per group (``percentile_approx``) cuts each
   group's value range into up to ``buckets`` slices;
3. a slice that still holds more than ``LARGEST`` values is cut again at
   borders of its own, so no task gets more however large a group is;
4. slice totals give each slice a running offset;
5. a window over (group, slice) numbers the values inside each slice.

The result is exact: for every distinct value, ``lt`` rows of its group
are smaller, ``eq`` are equal, and the group has ``n`` rows.  Ranks,
percentiles and medians all follow from these three numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefgap.session import checkpoint

DEFAULT_BUCKETS = 64

#: Distinct values in a slice at most.
LARGEST = 200_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of keys."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def _with_group(df: DataFrame, keys: list[str]):
    """Ensure at least one grouping column (a constant for a global group)."""
    if keys:
        return df, list(keys)
    return df.withColumn("__all", F.lit(0)), ["__all"]


def _slice(counts: DataFrame, keys: list[str], value: str, buckets: int) -> DataFrame:
    """Cuts each group into up to ``buckets`` slices: ``__slice`` grows with
    the value."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(F.percentile_approx(value, probs, 10 * buckets).alias("__b"))
    inside = F.size(F.filter("__b", lambda b: b < F.col(value))).cast("long")
    return null_safe_join(counts, bounds, keys).withColumn("__slice", F.col("__slice") * buckets + inside).drop("__b")


def value_ranks(df: DataFrame, keys: list[str], value: str,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct (keys, value) with ``eq``, ``lt`` and ``n`` as described above.

    NULL values are left out (they have no rank).
    """
    df, gkeys = _with_group(df, keys)
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(*gkeys, value).agg(F.count(F.lit(1)).alias("eq")))
    c = checkpoint(_slice(counts.withColumn("__slice", F.lit(0).cast("long")), gkeys, value, buckets))
    parts = gkeys + ["__slice"]
    while True:
        sizes = c.groupBy(*parts).agg(F.count("*").alias("__values"), F.sum("eq").alias("__bn"))
        large = sizes.filter(F.col("__values") > LARGEST).select(*parts, F.lit(True).alias("__large"))
        if large.isEmpty():
            break
        c = null_safe_join(c, large, parts, "left")
        whole = c.filter(F.col("__large").isNull()).withColumn("__slice", F.col("__slice") * buckets)
        cut = _slice(c.filter("__large").withColumn("__of", F.col("__slice")), gkeys + ["__of"], value, buckets).drop("__of")
        c = checkpoint(whole.unionByName(cut).drop("__large"))
    group = Window.partitionBy(*gkeys)
    offsets = sizes.select(*parts, (F.sum("__bn").over(group.orderBy("__slice")) - F.col("__bn")).alias("__off"),
                           F.sum("__bn").over(group).alias("n"))
    c = null_safe_join(c, offsets, parts)
    wv = (Window.partitionBy(*parts).orderBy(value)
          .rowsBetween(Window.unboundedPreceding, -1))
    c = c.withColumn("lt", F.col("__off") + F.coalesce(F.sum("eq").over(wv), F.lit(0)))
    return c.select(*keys, value, "eq", "lt", "n")


def attach_ranks(df: DataFrame, keys: list[str], value: str,
                 buckets: int = DEFAULT_BUCKETS, ranks: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` with ``lt``, ``eq`` and ``n`` of their value attached
    (``ranks`` may pass a table already made by ``value_ranks``)."""
    r = ranks if ranks is not None else value_ranks(df, keys, value, buckets)
    if not keys:
        return df.join(r, [value], "left")
    return null_safe_join(df, r, list(keys) + [value], "left")


def average_rank(lt="lt", eq="eq"):
    """1-based rank with ties sharing the mean of their ranks."""
    return F.col(lt) + (F.col(eq) + 1) / 2.0


def percent_rank(lt="lt", n="n"):
    """(rank - 1) / (n - 1) with ties sharing the lowest rank; 0 for n = 1."""
    return F.when(F.col(n) > 1, F.col(lt) / (F.col(n) - 1)).otherwise(F.lit(0.0))


def _value_at(pos, value: str):
    """Value of the distinct row that covers 0-based position ``pos``."""
    return F.max(F.when((F.col("lt") <= pos) & (pos < F.col("lt") + F.col("eq")), F.col(value)))


def quantiles(df: DataFrame, keys: list[str], value: str, spec: dict,
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles per group.

    ``spec`` maps an output name to ``(q, kind)`` with kind ``'linear'``
    (interpolated between order statistics, as numpy's default) or
    ``'discrete'`` (smallest value whose cumulative share is >= q).  The
    output also has ``n``.  Groups without non-NULL values are absent.
    """
    return quantiles_from(value_ranks(df, keys, value, buckets), keys, value, spec)


def quantiles_from(ranks: DataFrame, keys: list[str], value: str, spec: dict) -> DataFrame:
    """``quantiles`` over a table already made by ``value_ranks``."""
    r, gkeys = _with_group(ranks, keys)
    aggs = [F.max("n").alias("n")]
    for name, (q, kind) in spec.items():
        n = F.col("n")
        if kind == "linear":
            h = F.lit(q) * (n - 1)
            lo, hi = F.floor(h), F.ceil(h)
            aggs += [_value_at(lo, value).alias(f"__{name}_lo"),
                     _value_at(hi, value).alias(f"__{name}_hi"),
                     F.max(h - lo).alias(f"__{name}_f")]
        elif kind == "discrete":
            target = F.lit(q) * n
            aggs.append(F.max(F.when((F.col("lt") < target) & (target <= F.col("lt") + F.col("eq")),
                                     F.col(value))).alias(name))
        else:
            raise ValueError(kind)
    g = r.groupBy(*gkeys).agg(*aggs)
    for name, (q, kind) in spec.items():
        if kind == "linear":
            lo, hi, f = F.col(f"__{name}_lo"), F.col(f"__{name}_hi"), F.col(f"__{name}_f")
            g = g.withColumn(name, lo + f * (hi - lo)).drop(f"__{name}_lo", f"__{name}_hi", f"__{name}_f")
    return g.drop("__all") if not keys else g
