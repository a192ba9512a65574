"""Worked cases of the comparisons; all rows are made up."""

from reliefgap.plans.comparisons import costs_by_kind, profile_projects


def test_costs_are_compared_within_year_class_and_driver(spark):
    merged = spark.createDataFrame([
        ("a", 2024, "AAA", 3.5, 10.0), ("a", 2024, "AAA", 3.2, 20.0), ("b", 2024, "BBB", 3.1, 45.0), ("c", 2024, "CCC", 3.9, 30.0),
        ("b", 2023, "BBB", 3.1, 7.0), ("d", 2024, "DDD", 1.5, 9.0), ("a", 2024, "AAA", None, 99.0), ("b", 2024, "BBB", 3.0, None)],
        "crisis_id string, crisis_year int, iso3 string, inform_severity_index double, b2b_ratio double")
    feed = spark.createDataFrame([("a", '["Flood", "Conflict"]'), ("a", '["Flood"]'), ("b", '["Flood"]'), ("c", '["Flood"]'), ("c", "[broken"), ("d", '["Flood"]')],
                                 "crisis_id string, drivers string")
    got = sorted(tuple(r) for r in costs_by_kind(merged, feed).collect())
    assert got == [(2024, "High", "Flood", c, n, cost, 3, 30.0, cost / 30) for c, n, cost in (("AAA", 2, 15.0), ("BBB", 1, 45.0), ("CCC", 1, 30.0))]


def test_profile_of_projects(spark):
    rows = [("AAA", "Health", 2022, True, 1.0), ("AAA", "health", 2024, False, 2.0), ("BBB", None, 2023, None, 4.0), (None, "Health", 2023, False, None)]
    df = spark.createDataFrame(rows, "iso3 string, cluster string, year int, is_outlier boolean, b2b_ratio double")
    r = profile_projects(df).first()
    assert tuple(r[:7]) == (4, 2, 2, 2022, 2024, 1, 3)
    assert (r.b2b_min, r.b2b_p25, r.b2b_p50, r.b2b_p75, r.b2b_max) == (1, 1.5, 2, 3, 4)
    assert tuple(profile_projects(df.limit(0)).first()) == (0, 0, 0, None, None, 0, 0, *[None] * 7)
    assert profile_projects(df.limit(1)).first().b2b_stddev is None
