"""Linked crises and the severity forecast; rows written here are made up."""

import random

import pytest
from pyspark.sql import functions as F

from reliefgap.operators import funding as FU
from reliefgap.operators.forecast import forecast_severity
from reliefgap.operators.links import linked_groups
from reliefgap.plans.crisis import severity_feed_clean
from reliefgap.plans.emergencies import emergencies, linked_crises, severity_forecast
from reliefgap.sources.tables import Tables

CRISIS = "crisis_id string, iso3 string, year int, month int, acaps_severity double, connected_crises array<string>"


def smallest_reachable(links):
    near, root = {}, {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    for start in sorted(near):
        todo = [start]
        while todo:
            if (node := todo.pop()) not in root:
                root[node] = start
                todo.extend(near[node])
    return root


def test_groups_are_whole_for_chains_hubs_and_chance_links(spark):
    rng = random.Random(5)
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(300)]
    rng.shuffle(chain)
    links = chain + [("hub", f"spoke{i}") for i in range(500)] + [(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(220)] + [("self", "self")]
    got = linked_groups(spark.createDataFrame(links + links[:9], "a string, b string").repartition(4)).collect()
    assert len(got) == len({r.node for r in got}) and {r.node: r.root for r in got} == smallest_reachable(links)
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_emergencies_join_crises_of_one_month(spark):
    crises = spark.createDataFrame([
        ("B1", "BBB", 2024, 1, 2.0, [" A1 ", "gone"]), ("A1", "AAA", 2024, 1, None, None), ("C1", "CCC", 2024, 1, 4.0, ["B1", "c9"]), ("C9", "CCC", 2024, 1, 5.0, ["C9"]),
        ("B1", "BBB", 2024, 2, 2.0, ["A1"]), ("X1", "XXX", 2023, 1, None, ["X2"]), ("X2", "XXX", 2023, 1, None, [])], CRISIS)
    funding = spark.createDataFrame([("AAA", 2024, 10.0, 5.0), ("CCC", 2024, 30.0, 5.0), ("XXX", 2024, 1.0, 1.0)], "iso3 string, year int, requirements_usd double, funding_usd double")
    got = sorted(tuple(r) for r in emergencies(crises, funding).collect())
    assert got == [(2023, 1, "X1", 2, ["XXX"], None, 0.0, 0.0, None), (2024, 1, "A1", 3, ["AAA", "BBB", "CCC"], 4.0, 40.0, 10.0, 0.25)]


def test_emergencies_of_the_feed_match_a_plain_search(spark, sf01):
    rows = severity_feed_clean(spark, sf01).where("year between 2022 and 2026").collect()
    money = {(r.iso3, r.year): r for r in FU.hrp_funding(Tables(spark, sf01).funding_flows).collect()}
    there = {(r.year, r.month, r.crisis_id) for r in rows}
    links = [((r.year, r.month, r.crisis_id), other) for r in rows for c in r.connected_crises or [] if c and (other := (r.year, r.month, c.strip())) in there]
    groups = {}
    for node, root in smallest_reachable(links).items():
        groups.setdefault(root, set()).add(node)
    got = {(r.year, r.month, r.group_id): r for r in linked_crises(spark, sf01).collect()}
    assert got.keys() == groups.keys()
    for root, nodes in groups.items():
        mine, r = [x for x in rows if (x.year, x.month, x.crisis_id) in nodes], got[root]
        paid = [money[k] for k in {(x.iso3, x.year) for x in mine} if k in money]
        assert (r.crises, r.countries) == (len(nodes), sorted({x.iso3 for x in mine}))
        assert r.peak_severity == max((x.acaps_severity for x in mine if x.acaps_severity is not None), default=None)
        assert r.funding_usd == pytest.approx(sum(p.funding_usd for p in paid)) and r.requirements_usd == pytest.approx(sum(p.requirements_usd for p in paid))


def test_forecasts_beat_the_last_value_and_never_look_ahead(spark, sf01):
    key = lambda r: (r.crisis_id, r.iso3, r.year_month)
    every = {key(r): r for r in severity_forecast(spark, sf01).collect()}
    scored = [r for r in every.values() if r.actual_severity is not None]
    error = lambda c: sum(abs(r[c] - r.actual_severity) for r in scored) / len(scored)
    assert len(scored) > 1000 and error("predicted_severity") < 0.9 * error("previous_severity")
    assert all(0.5 <= r.predicted_severity <= 5 for r in every.values())
    feed = severity_feed_clean(spark, sf01).where("year between 2022 and 2026")
    # later severities are replaced, and part of them left out
    changed = feed.withColumn("acaps_severity", F.when(F.col("year") >= 2024, F.lit(0.5)).otherwise(F.col("acaps_severity"))).where("year < 2024 or month % 2 = 0")
    early = [r for r in forecast_severity(changed).collect() if r.year_month <= "2024-01"]
    assert len(early) > 300 and all(r.predicted_severity == every[key(r)].predicted_severity for r in early if key(r) in every)


def test_forecast_rows_of_a_crisis_with_gaps(spark):
    rows = [("a", "AAA", 2023, 11, 2.0, None), ("a", "AAA", 2023, 11, 3.0, None), ("a", "AAA", 2024, 2, 4.0, None), ("a", "AAA", 2024, 1, None, None), ("b", "BBB", 2026, 12, 5.0, None)]
    got = sorted(tuple(r) for r in forecast_severity(spark.createDataFrame(rows, CRISIS)).collect())
    assert [(r[0], r[2], r[3], r[5]) for r in got] == [("a", "2024-02", 2.5, 4.0), ("a", "2024-03", 4.0, None), ("b", "2027-01", 5.0, None)]
    assert got[0][4] == 2.5 and got[2][4] <= 5
    assert forecast_severity(spark.createDataFrame([], CRISIS)).count() == 0
