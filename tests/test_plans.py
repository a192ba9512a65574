"""Plan shape: pushdown, broadcast of bounded facts, no row-at-a-time Python,
no single-partition window over fact rows."""

import re

import pytest

from reliefgap.plans import coverage, crisis, projects


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_broadcasts_country_year_facts_and_pushes_filters(spark, sf001):
    plan = _plan(crisis.crisis_summary(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scans = [ln for ln in plan.splitlines() if "severity_feed.parquet" in ln]
    assert scans and all("PushedFilters: [" in ln and "PushedFilters: []" not in ln for ln in scans)


@pytest.mark.parametrize("job", [projects.b2b_percentiles, projects.budget_shares, projects.project_dedupe,
                                 projects.cluster_benchmarks, projects.project_benchmarked])
def test_no_single_partition_window_over_project_rows(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), plan
    assert "BatchEvalPython" not in plan


def test_coverage_union_numbers_rows_per_partition(spark, sf001):
    from reliefgap.operators import coverage as CV
    df = spark.range(100)
    plan = _plan(CV.with_row_ids(df, ["id"], partitions=4))
    assert "monotonically_increasing_id" in plan
    # the only unpartitioned window runs over the per-partition counts
    for m in re.finditer(r"Window \[[^\n]*\], \[\], \[", plan):
        assert "__cnt" in plan[m.start():m.start() + 400]
    assert "BatchEvalPython" not in _plan(coverage.crisis_plan_coverage(spark, sf001))
