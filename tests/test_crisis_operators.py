"""Edge cases of the crisis summary steps on small made-up tables."""

import pytest
from helpers import raw, ts
from pyspark.sql import functions as F

from reliefgap.operators import funding as FU
from reliefgap.operators import serving as SV
from reliefgap.operators import summary as SU


def test_hrp_funding_sums_coverage_and_first_appeal(spark):
    rows = [
        # made-up funding rows: two appeals in one country-year, one all-NULL country
        dict(location_code=" aaa", appeal_code="A2", appeal_type="Humanitarian response plan",
             requirements_usd=100.0, funding_usd=150.0, reference_period_start=ts(2024, 1)),
        dict(location_code="AAA", appeal_code="A1", appeal_type="Humanitarian response plan ",
             requirements_usd=None, funding_usd=None, reference_period_start=ts(2024, 1)),
        dict(location_code="BBB", appeal_code=None, appeal_type="humanitarian response plan",
             requirements_usd=None, funding_usd=None, reference_period_start=ts(2024, 3)),
        dict(location_code="CCC", appeal_code="C1", appeal_type="Flash appeal",
             requirements_usd=5.0, funding_usd=1.0, reference_period_start=ts(2024, 3)),
    ]
    out = {r["iso3"]: r for r in FU.hrp_funding(raw(spark, "funding_flows", rows)).collect()}
    assert set(out) == {"AAA", "BBB"}
    a = out["AAA"]
    assert (a.appeal_code, a.requirements_usd, a.funding_usd, a.funding_gap_usd) == ("A1", 100.0, 150.0, -50.0)
    assert a.funding_coverage_pct == pytest.approx(1.5)
    b = out["BBB"]
    assert (b.requirements_usd, b.funding_usd, b.funding_coverage_pct, b.appeal_code) == (0.0, 0.0, None, None)


def test_people_in_need_takes_one_value_at_the_coarsest_level(spark):
    rows = [dict(location_code="AAA", population_status="INN", admin_level=0, sector_code="Intersectoral",
                 sector_name="Intersectoral", population=p, reference_period_start=ts(2024))
            for p in (10, 30)]
    rows.append(dict(location_code="AAA", population_status="INN", admin_level=1, sector_code="Intersectoral",
                     sector_name="Intersectoral", population=99, reference_period_start=ts(2024)))
    out = FU.people_in_need(raw(spark, "needs_figures", rows)).collect()
    assert [(r.iso3, r.people_in_need) for r in out] == [("AAA", 30)]


def test_cross_sector_preference_is_decided_once_for_all_countries(spark):
    rows = [dict(location_code="AAA", population_status="TGT", admin_level=0, sector_code="Intersectoral",
                 sector_name="intersectoral ", population=5, reference_period_start=ts(2024)),
            dict(location_code="BBB", population_status="TGT", admin_level=0, sector_code="HEA",
                 sector_name="Health", population=7, reference_period_start=ts(2024))]
    out = FU.country_targets(raw(spark, "needs_figures", rows)).collect()
    assert [(r.iso3, r.target_beneficiaries) for r in out] == [("AAA", 5)]


def _facts(spark):
    crises = spark.createDataFrame(
        [("C1", "AAA", 2024, 1, 4.0), ("C2", "BBB", 2024, 1, 3.0), ("C3", "CCC", 2024, 1, 2.0),
         ("C4", "DDD", 2024, 1, 5.0)],
        "crisis_id string, iso3 string, year int, month int, acaps_severity double")
    hrp = spark.createDataFrame(
        [("AAA", 2024, True, "T", "X", 10.0, 5.0, 0.5, 5.0),
         ("BBB", 2024, True, "T", "Y", 10.0, 9.0, 0.9, 1.0),
         ("CCC", 2024, True, "T", "Z", 10.0, 2.0, 0.2, 8.0)],
        "iso3 string, year int, has_hrp boolean, appeal_type string, appeal_code string, "
        "requirements_usd double, funding_usd double, funding_coverage_pct double, funding_gap_usd double")
    need = spark.createDataFrame([("AAA", 2024, 100), ("CCC", 2024, 10)],
                                 "iso3 string, year int, people_in_need bigint")
    b2b = spark.createDataFrame([("CCC", 2024, 20, 10.0, 1)],
                                "iso3 string, year int, target_beneficiaries bigint, b2b_ratio double, project_count int")
    thr = spark.createDataFrame([(0.5,)], "b2b_threshold double")
    return SU.classify(SU.join_crisis_facts(crises, hrp, need, b2b), thr)


def test_funding_states_and_oversight(spark):
    out = {r.crisis_id: r for r in _facts(spark).collect()}
    # coverage exactly 0.5 is not underfunded; funded without targets has B2B 0 -> INEFFICIENT
    assert out["C1"].funding_state == "INEFFICIENT"
    assert out["C2"].funding_state == "INEFFICIENT"
    assert out["C3"].funding_state == "UNDERFUNDED"
    d = out["C4"]
    assert (d.funding_state, d.has_hrp, d.people_in_need, d.project_count, d.requirements_usd) == \
        ("NO_HRP", False, None, 0, 0.0)
    assert out["C3"].coverage_ratio == 1.0 and out["C3"].oversight_score == 0.0
    assert out["C1"].coverage_ratio == 0.0 and out["C1"].oversight_score == 4.0


def test_rank_cap_keeps_eight_per_country_month(spark):
    rows = [(f"C{i:02d}", "AAA", 2024, 3, 4.5 - 0.3 * i, "n") for i in range(9)]
    rows.append(("Z", "AAA", 2024, None, 9.0, "n"))
    df = spark.createDataFrame(rows, "crisis_id string, iso3 string, year int, month int, "
                                     "acaps_severity double, crisis_name string")
    out = SU.rank_crises(df).orderBy("crisis_rank").collect()
    assert [r.crisis_rank for r in out] == list(range(1, 9))
    assert out[0].crisis_id == "C00" and out[0].year_month == "2024-03"
    assert "C08" not in {r.crisis_id for r in out}


def test_snapshot_rejects_bad_parameters(spark):
    df = spark.createDataFrame([], "year int, month int, iso3 string, crisis_id string")
    for kwargs in ({"year": 2030}, {"year": 2024, "month": 13}, {"year": 2024, "iso3": "AB1"}):
        with pytest.raises(ValueError):
            SV.latest_snapshot(df, **kwargs)


def test_global_kpis_count_country_figures_once(spark):
    snap = spark.createDataFrame(
        [("AAA", 2024, 100, 50.0, 1.0), ("AAA", 2024, 100, 50.0, 3.0), ("BBB", 2024, None, None, None)],
        "iso3 string, year int, people_in_need bigint, funding_gap_usd double, oversight_score double")
    r = SV.global_kpis(snap).first()
    assert (r.total_countries, r.active_crises, r.total_people_in_need, r.total_gap) == (2, 3, 100, 50.0)
    assert r.avg_oversight == pytest.approx(4.0 / 3)
    r2 = SV.global_kpis(snap, dedupe=False).first()
    assert (r2.total_people_in_need, r2.total_gap) == (200, 100.0)
    empty = SV.global_kpis(snap.filter(F.lit(False))).first()
    assert (empty.active_crises, empty.avg_oversight) == (0, 0.0)


def test_leaderboard_is_a_top_k_with_tie_breaks(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", None), ("d", 1.0)], "id string, v double")
    out = [(r.position, r.id) for r in SV.leaderboard(df, "v", 2, ["id"]).collect()]
    assert out == [(1, "a"), (2, "b")]
    plan = SV.leaderboard(df, "v", 2, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "Limit" in plan


def test_funding_report_counts_each_country_year_once(spark):
    rows = [("AAA", "Land", 2024, 1, 1, 10.0, 5.0, 15.0), ("AAA", "Land", 2024, 1, 2, 10.0, 5.0, 15.0),
            ("BBB", "Isle", 2024, 1, 1, 4.0, 0.0, 9.0)]
    df = spark.createDataFrame(rows, "iso3 string, country_name string, year int, month int, crisis_rank int, "
                                     "funding_usd double, funding_gap_usd double, requirements_usd double")
    once = {r.iso3: r for r in SV.funding_report(df).collect()}
    assert (once["AAA"].funding, once["AAA"].gap, once["AAA"].requested) == (10.0, 5.0, 15.0)
    assert (once["BBB"].gap, once["BBB"].percent_covered) == (5.0, pytest.approx(100 * 4 / 9))
    summed = {r.iso3: r for r in SV.funding_report(df, dedupe=False).collect()}
    assert (summed["AAA"].funding, summed["AAA"].gap) == (20.0, 10.0)
