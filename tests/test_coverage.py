"""Plan coverage: matching, overlooked crises, row ids, population and impact."""

from helpers import raw, ts
from pyspark.sql import functions as F

from reliefgap.operators import coverage as CV
from reliefgap.plans import coverage as P


def _plans(spark):
    # made-up plans: a two-country plan funded for AAA only, and a zero-requirement plan
    plans = raw(spark, "response_plans", [
        dict(plan_id=1, request_year=2023, code="RAB", plan_name="r", location_codes="AAA | BBB | AAA",
             years="2023|2024", locations=[]),
        dict(plan_id=2, request_year=2024, code="HCC", plan_name="c", location_codes="CCC", years="2024",
             locations=[]),
    ])
    pf = raw(spark, "plan_funding", [
        dict(country_code="AAA", plan_id=1, code="RAB", year=2023, requirements=10.0, funding=4.0,
             name="x", type_id=1, type_name="t"),
        dict(country_code="CCC", plan_id=2, code="HCC", year=2024, requirements=0.0, funding=1.0,
             name="y", type_id=1, type_name="t"),
        dict(country_code="AAA", plan_id=1, code="RAB", year=2024, requirements=None, funding=None,
             name="Not specified", type_id=1, type_name="t"),
    ])
    return CV.join_plan_funding(CV.expand_plan_years(plans), CV.clean_plan_funding(pf))


def _crises(spark):
    rows = [("K1", 2023, 3, "AAA"), ("K1", 2024, 3, "AAA"), ("K2", 2023, 3, "BBB"), ("K3", 2024, 1, "CCC"),
            (None, 2024, 2, None)]
    df = spark.createDataFrame(rows, "crisis_id string, crisis_year int, crisis_month int, iso3 string")
    return CV.with_crisis_key(df.withColumn("country", F.lit("n")).withColumn("crisis_name", F.lit("n")))


def test_expand_plan_years(spark):
    plans = raw(spark, "response_plans", [
        dict(plan_id=1, request_year=2023, code=" X ", location_codes=" A | B |A||", years="2021|2023| 2024 |x"),
        dict(plan_id=1, request_year=2024, code=" X ", location_codes=" A | B |A||", years="2021|2023| 2024 |x"),
        dict(plan_id=2, request_year=2023, code="Y", location_codes=None, years=""),
        dict(plan_id=3, request_year=2025, code="Z", location_codes=None, years="2025"),
    ])
    out = sorted((r.plan_id, r.code, r.year, tuple(r.locations)) for r in CV.expand_plan_years(plans).collect())
    assert out == [(1, "X", 2023, ("A", "B", "A")), (1, "X", 2024, ("A", "B", "A")), (3, "Z", 2025, ())]


def test_covered_and_overlooked_partition_the_crises(spark):
    pf = _plans(spark)
    crises = _crises(spark)
    covered = CV.covered_crises(crises, pf)
    got = sorted((r.crisis_id, r.crisis_year, r.hrp_code) for r in covered.collect())
    # AAA 2023 is covered once although the plan lists it twice; BBB has no funding row;
    # the zero-requirement plan covers nothing; 2024 AAA funding is a placeholder
    assert got == [("K1", 2023, "RAB")]
    over = CV.overlooked_crises(crises, covered)
    assert sorted((r.crisis_id or "", r.crisis_year) for r in over.collect()) == \
        [("", 2024), ("K1", 2024), ("K2", 2023), ("K3", 2024)]
    legacy = CV.overlooked_crises(crises, covered, match_year=False)
    assert "K1" not in {r.crisis_id for r in legacy.collect()}


def test_row_ids_run_one_to_n(spark):
    df = spark.range(0, 1000).withColumn("row_key", F.col("id") * 7 % 13)
    ids = sorted(r.row_id for r in CV.with_row_ids(df, ["row_key", "id"], partitions=5).collect())
    assert ids == list(range(1, 1001))


def test_affected_population_rules(spark):
    rows = spark.createDataFrame(
        [(1, "K1", 2024, 1, "AAA", 50.0), (2, "K2", 2024, 1, "AAA", 50.0), (3, "K3", 2024, 1, "AAA", None),
         (4, "K4", 2024, 1, "BBB", 5.0)],
        "row_id long, crisis_id string, crisis_year int, crisis_month int, iso3 string, funding double")
    pop = spark.createDataFrame([(2024, "AAA", 1000)], "year int, iso3 string, population bigint")
    imp = spark.createDataFrame([("2024-01", "K1", 120.0), ("2024-01", "K2", 0.0), ("2024-01", "K3", 10.0)],
                                "year_month string, crisis_id string, percent_affected_pop double")
    out = {r.row_id: r for r in CV.affected_population(rows, pop, imp).collect()}
    assert (out[1].total_affected, out[1].b2b_ratio) == (1000.0, 0.05)
    assert (out[2].total_affected, out[2].b2b_ratio) == (0.0, None)
    assert (out[3].total_affected, out[3].b2b_ratio) == (100.0, None)
    assert (out[4].population, out[4].total_affected) == (None, None)


def test_carry_population_only_fills_wholly_absent_years(spark):
    pop = raw(spark, "population_counts", [dict(year=2023, iso3="AAA", population=1),
                                           dict(year=2024, iso3=" aaa", population=2),
                                           dict(year=2024, iso3="BBB", population=None),
                                           dict(year=2025, iso3="CCC", population=3)])
    out = sorted((r.year, r.iso3, r.population) for r in CV.carry_population(pop).collect())
    assert [r for r in out if r[0] >= 2025] == [(2025, "CCC", 3), (2026, "CCC", 3)]
    out = sorted((r.year, r.iso3, r.population)
                 for r in CV.carry_population(pop.filter("year < 2025")).collect())
    assert [r for r in out if r[0] >= 2025] == [(2025, "AAA", 2), (2025, "BBB", None),
                                                (2026, "AAA", 2), (2026, "BBB", None)]


def test_impact_merge_latest_fetch_wins_per_kind(spark):
    imp = raw(spark, "crisis_impact", [
        dict(fetched_at=ts(2024, 2), year_month="Jan2024", kind="impact", crisis_id=" K1 ", percent_affected_pop=1.0),
        dict(fetched_at=ts(2024, 3), year_month="2024-01", kind="impact", crisis_code="K1", percent_affected_pop=None),
        dict(fetched_at=ts(2024, 2), year_month="2024-01", kind="conditions", record_key="K1",
             people_in_minimal=5.0),
        dict(fetched_at=ts(2024, 2), year_month="2024-01", kind="conditions", record_key="K1",
             people_in_minimal=7.0),
        dict(fetched_at=ts(2024, 2), year_month="bad", kind="impact", crisis_id="K2", percent_affected_pop=1.0),
        dict(fetched_at=ts(2024, 2), year_month="2024-02", kind="impact", crisis_id="  ", percent_affected_pop=1.0),
    ])
    out = CV.merge_impact(imp).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.year_month, r.crisis_id, r.percent_affected_pop, r.people_in_minimal) == ("2024-01", "K1", None, 7.0)


def test_no_crisis_month_is_lost(spark, sf01):
    from reliefgap.sources.tables import Tables
    p = P.parts(Tables(spark, sf01))
    assert P.lost_crisis_months(p).count() == 0
    n = p.union.count()
    assert sorted(r.row_id for r in p.union.select("row_id").collect()) == list(range(1, n + 1))
    both = p.union.groupBy("match_key").agg(F.countDistinct("has_hrp").alias("k")).filter("k > 1")
    assert both.count() == 0
