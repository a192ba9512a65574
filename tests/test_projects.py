"""Project economics: allocation, percentiles, z-scores and the forest."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reliefgap.operators import projects as PR


def test_allocation_rounds_half_to_even_and_falls_back_to_country(spark):
    shares = spark.createDataFrame(
        [("P1", "AAA", 2024, "Health", 100.0, 0.5, 0.5), ("P2", "AAA", 2024, "Health", 100.0, 0.5, 0.5),
         ("P3", "BBB", 2024, "Health", 10.0, 1.0, 1.0), ("P4", "CCC", 2024, "Health", 10.0, 1.0, 1.0)],
        "project_code string, iso3 string, year int, cluster string, requested_funds double, "
        "cluster_budget_share double, budget_share double")
    sector = spark.createDataFrame([("AAA", 2024, "Health", 5), ("BBB", 2024, "Health", 0)],
                                   "iso3 string, year int, cluster string, sector_target bigint")
    country = spark.createDataFrame([("BBB", 2024, 7)], "iso3 string, year int, country_tgt bigint")
    out = {r.project_code: r for r in PR.allocate_beneficiaries(shares, sector, country).collect()}
    assert (out["P1"].target_beneficiaries, out["P1"].allocated_by) == (2, "sector")
    assert (out["P3"].target_beneficiaries, out["P3"].allocated_by) == (7, "country")
    assert (out["P4"].target_beneficiaries, out["P4"].allocated_by) == (0, "none")


def test_percentiles_use_average_ranks(spark):
    rows = [("A", 1.0), ("A", 2.0), ("A", 2.0), ("A", 3.0), ("B", 5.0)]
    df = spark.createDataFrame(rows, "cluster string, b2b_ratio double")
    out = PR.b2b_percentiles(df).collect()
    a = sorted((r.b2b_ratio, r.b2b_percentile) for r in out if r.cluster == "A")
    assert [p for _, p in a] == [0.25, 0.625, 0.625, 1.0]
    b = [r for r in out if r.cluster == "B"][0]
    assert (b.b2b_percentile, b.pct_outlier, b.cluster_median_b2b) == (1.0, True, 5.0)
    assert {r.cluster_median_b2b for r in out if r.cluster == "A"} == {2.0}


def test_zscore_is_zero_for_a_one_row_cluster(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 3.0), ("B", 9.0)], "cluster string, requested_funds double")
    out = {(r.cluster, r.requested_funds): r.budget_zscore for r in PR.budget_zscore(df).collect()}
    assert out[("B", 9.0)] == 0.0
    assert out[("A", 1.0)] == pytest.approx(-1 / np.sqrt(2))


def _seeded_projects(spark, n=300, seed=7):
    # made-up project economics with independent countries and clusters
    rng = np.random.default_rng(seed)
    funds = np.round(rng.lognormal(14, 1.5, n))
    ben = np.maximum(1, np.round(funds * rng.uniform(0.001, 0.1, n)))
    rows = [(int(i), f"C{rng.integers(5)}", float(f), int(b), float(b / f), float(f / b),
             float(rng.uniform(0.7, 1.3)), bool(rng.uniform() < 0.2))
            for i, (f, b) in enumerate(zip(funds, ben))]
    return spark.createDataFrame(rows, "row_key long, cluster string, requested_funds double, "
                                       "target_beneficiaries bigint, b2b_ratio double, "
                                       "cost_per_beneficiary double, budget_revision_ratio double, "
                                       "pct_outlier boolean")


def test_forest_invariants_and_partition_independence(spark):
    df = PR.budget_zscore(_seeded_projects(spark))
    a = PR.efficiency_anomalies(df, trees=50).select("row_key", "anomaly_score", "forest_outlier",
                                                     "pct_outlier", "is_outlier").toPandas()
    b = PR.efficiency_anomalies(df.repartition(7, "cluster"), trees=50).select(
        "row_key", "anomaly_score").toPandas()
    m = a.merge(b, on="row_key")
    assert np.allclose(m["anomaly_score_x"], m["anomaly_score_y"])
    assert a["anomaly_score"].between(0, 1).all()
    share = a["forest_outlier"].mean()
    assert 0.05 <= share <= 0.20
    assert a.loc[a.forest_outlier, "anomaly_score"].min() >= a.loc[~a.forest_outlier, "anomaly_score"].max()
    assert (a["is_outlier"] == (a["pct_outlier"] | a["forest_outlier"])).all()


def test_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(3)
    # made-up feature rows: a tight cloud and a few far-away points
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.normal(0, 1, (400, 2)))]
    rows += [(1000 + i, 12.0 + i, -12.0 - i) for i in range(8)]
    df = spark.createDataFrame(rows, "row_key long, f1 double, f2 double")
    scored, _ = PR.forest_flags(df, ["f1", "f2"], trees=100)
    planted = scored.filter(F.col("row_key") >= 1000).select("forest_outlier").collect()
    assert all(r[0] for r in planted)


def test_budget_anomalies_label_a_tenth(spark):
    rng = np.random.default_rng(11)
    # made-up legacy project rows
    rows = [(f"P{i}", i, 2024, float(rng.lognormal(12, 1)), float(rng.lognormal(12, 1)), f"C{i % 4}")
            for i in range(200)]
    df = spark.createDataFrame(rows, "project_code string, plan_id long, plan_year int, budget double, "
                                     "orig_budget double, cluster string")
    out = PR.budget_anomalies(df, trees=50).toPandas()
    n_bad = (out["anomaly_label"] == -1).sum()
    assert abs(n_bad - 20) <= 1
    assert out.loc[out.anomaly_label == -1, "anomaly_score"].min() >= \
        out.loc[out.anomaly_label == 1, "anomaly_score"].max()
    assert out["anomaly_score"].between(0, 1).all()


def test_text_blob_keeps_separators_for_missing_parts(spark):
    df = spark.createDataFrame([("N", "Health", None, None, "Land", 2024, 1234.5, 10, 0.00345, 2.675)],
                               "project_name string, cluster string, sector string, description string, "
                               "country_name string, year int, requested_funds double, "
                               "target_beneficiaries bigint, b2b_ratio double, cost_per_beneficiary double")
    t = PR.project_text(df).first().text_blob
    assert t == ("N | Health |  |  | Land | 2024 | Budget: $1,234 | Beneficiaries: 10 | "
                 "B2B ratio: 0.0034 | Cost per person: $2.67")


def test_dedupe_keeps_smallest_plan_then_earliest_fetch(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    rows = [("X", 2024, 9, t0, 1.0, 1), ("X", 2024, 3, t0 + dt.timedelta(days=1), 2.0, 2),
            ("X", 2024, 3, t0, 3.0, 3), ("Y", 2024, 1, t0, 1.0, 4)]
    df = spark.createDataFrame(rows, "project_code string, year int, plan_id long, fetched_at timestamp, "
                                     "requested_funds double, row_key long")
    out = {r.project_id: r for r in PR.dedupe_projects(df).collect()}
    assert set(out) == {"X_2024", "Y_2024"}
    assert out["X_2024"].row_key == 3


def test_long_texts_stay_apart_until_the_last_join(spark):
    projects = spark.createDataFrame(  # made-up projects
        [(1, "PABC", "long " * 200, None), (2, "PABC", "long " * 200, "aim"), (3, "PXYZ", None, "aim"), (3, "PXYZ", None, "aim")],
        "project_id long, code string, description string, objectives string")
    slim, texts = PR.texts_apart(projects)
    assert max(len(r.description or b"") for r in slim.collect()) == 32
    assert [r.description for r in texts.collect()] == [("long " * 200)[:500]]
    joined = slim.distinct().join(texts.withColumnRenamed("description", "text"), F.col("description") == F.col("digest"), "left")
    whole = {(r.project_id, r.row_key, (r.description or "")[:500]) for r in PR.row_keys(projects).collect()}
    assert sorted((r.project_id, r.row_key, r.text or "") for r in joined.collect()) == sorted(whole)


def test_b2b_times_cost_is_one(spark, sf01):
    from reliefgap.plans.projects import project_efficiency
    df = project_efficiency(spark, sf01).select((F.col("b2b_ratio") * F.col("cost_per_beneficiary")).alias("p"))
    vals = [r.p for r in df.collect()]
    assert vals and np.allclose(vals, 1.0)
