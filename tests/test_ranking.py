import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from reliefgap.operators import ranking as R


def _frame(spark, seed=3, n=400):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({
        # a hot group holding most rows, small groups, a NULL group and ties
        "g": rng.choice(["hot", "hot", "hot", "a", "b"], size=n),
        "v": rng.integers(0, 40, size=n).astype(float),
    })
    pdf.loc[::17, "v"] = np.nan
    pdf.loc[::23, "g"] = None
    rows = [(None if pd.isna(g) else g, None if pd.isna(v) else float(v)) for g, v in pdf.itertuples(index=False)]
    return spark.createDataFrame(rows, "g string, v double"), pdf


def test_average_and_percent_rank_match_pandas(spark):
    df, pdf = _frame(spark)
    out = R.attach_ranks(df, ["g"], "v", buckets=4).select(
        "g", "v", R.average_rank().alias("avg"), R.percent_rank().alias("pr")).toPandas()
    pdf = pdf.dropna(subset=["v"]).copy()
    pdf["gk"] = pdf["g"].fillna("<null>")
    pdf["avg"] = pdf.groupby("gk")["v"].rank(method="average")
    pdf["pr"] = pdf.groupby("gk")["v"].rank(method="min").sub(1) / (pdf.groupby("gk")["v"].transform("count") - 1)
    exp = pdf.drop_duplicates(["gk", "v"]).set_index(["gk", "v"])
    got = out.dropna(subset=["v"]).drop_duplicates(["g", "v"]).copy()
    got["gk"] = got["g"].fillna("<null>")
    got = got.set_index(["gk", "v"])
    j = exp.join(got, rsuffix="_s")
    assert np.allclose(j["avg"], j["avg_s"])
    assert np.allclose(j["pr"].fillna(0), j["pr_s"])


def test_quantiles_match_numpy(spark):
    df, pdf = _frame(spark, seed=5)
    q = R.quantiles(df, ["g"], "v", {"med": (0.5, "linear"), "p25": (0.25, "linear"),
                                     "d25": (0.25, "discrete"), "d75": (0.75, "discrete")},
                    buckets=3).toPandas()
    for _, row in q.iterrows():
        vals = pdf[(pdf["g"].isna() if row["g"] is None else pdf["g"] == row["g"])]["v"].dropna().sort_values().to_numpy()
        assert np.isclose(row["med"], np.quantile(vals, 0.5))
        assert np.isclose(row["p25"], np.quantile(vals, 0.25))
        n = len(vals)
        for name, qq in (("d25", 0.25), ("d75", 0.75)):
            cum = np.arange(1, n + 1) / n
            assert row[name] == vals[np.argmax(cum >= qq)]


def test_global_quantile(spark):
    df, pdf = _frame(spark, seed=9)
    q = R.quantiles(df, [], "v", {"p25": (0.25, "linear")}).collect()[0]
    assert np.isclose(q["p25"], np.quantile(pdf["v"].dropna(), 0.25))
    assert q["n"] == pdf["v"].notna().sum()
    assert df.filter(F.col("v").isNull()).count() > 0


def test_large_slices_are_cut_again(spark, monkeypatch):
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.lognormal(0, 3, 3000), np.arange(500) / 1e6, [5.0] * 300])
    df = spark.createDataFrame([("hot" if i % 5 else None, float(v)) for i, v in enumerate(values)], "g string, v double")
    monkeypatch.setattr(R, "LARGEST", 20)
    sizes = []

    def watched(of):
        made = checkpoint(of)
        sizes.append(made.groupBy("g", "__slice").count().agg(F.max("count")).first()[0])
        return made

    checkpoint = R.checkpoint
    monkeypatch.setattr(R, "checkpoint", watched)
    got = R.value_ranks(df, ["g"], "v", buckets=4).toPandas()
    assert len(sizes) > 2 and sizes[-1] <= 20
    for name, own in df.toPandas().groupby("g", dropna=False)["v"]:
        rows = got[got["g"].isna() if pd.isna(name) else got["g"] == name]
        own = np.sort(own.to_numpy())
        assert len(rows) == len(np.unique(own)) and (rows["n"] == len(own)).all()
        assert (rows["lt"] == np.searchsorted(own, rows["v"], "left")).all()
        assert (rows["lt"] + rows["eq"] == np.searchsorted(own, rows["v"], "right")).all()
