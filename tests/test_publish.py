"""Published tables: partitioning, quarantine, CSV export and reports."""

import os

from reliefgap.plans import coverage, crisis
from reliefgap.plans.publishing import publish_outputs
from reliefgap.sources.sinks import current_version_path, read_table


def test_summary_is_written_partitioned_by_year(spark, sf001, tmp_path):
    out = str(tmp_path / "crisis_summary")
    n = crisis.publish_crisis_summary(spark, sf001, out)
    assert n == crisis.crisis_summary(spark, sf001).count()
    assert any(d.startswith("year=") for d in os.listdir(current_version_path(spark, out)))
    back = read_table(spark, out)
    assert back.count() == n and "year" in back.columns
    # a rerun publishes a new current version instead of appending
    assert crisis.publish_crisis_summary(spark, sf001, out) == n
    assert read_table(spark, out).count() == n


def test_ingest_splits_valid_and_quarantined_rows(spark, sf001, tmp_path):
    for publish, clean in ((crisis.publish_severity_feed, crisis.severity_feed_clean),
                           (crisis.publish_funding_flows, crisis.funding_flows_clean),
                           (crisis.publish_needs_figures, crisis.needs_figures_clean)):
        good, bad = str(tmp_path / f"{publish.__name__}_ok"), str(tmp_path / f"{publish.__name__}_bad")
        counts = publish(spark, sf001, good, bad)
        assert counts["valid"] == clean(spark, sf001).count()
        q = read_table(spark, bad)
        assert q.count() == counts["quarantined"]
        assert q.filter("reason IS NULL").count() == 0


def test_coverage_csv_and_reports(spark, sf001, tmp_path):
    out = str(tmp_path / "coverage_csv")
    report = coverage.publish_crisis_plan_coverage(spark, sf001, out)
    assert report["crisis_months_lost"] == 0
    assert report["audit"]["flags_opposite"][0] == 0
    back = read_table(spark, out, fmt="csv", header=True)
    assert back.columns == coverage.MERGED_COLUMNS
    assert back.count() == report["rows"]


def test_report_counts_what_the_files_hold(spark, sf001, tmp_path):
    first, again = ({(r.output, r.year): r for r in publish_outputs(spark, sf001, str(tmp_path)).collect()} for _ in range(2))
    assert {k: r[2:4] for k, r in first.items()} == {k: r[2:4] for k, r in again.items()}
    assert {k[0] for k in first} == {"crisis_summary", "crisis_hrp_funding", "severity_quarantine", "funding_quarantine", "needs_quarantine"}
    rows = [r.asDict() for r in crisis.crisis_summary(spark, sf001).collect()]
    for (output, year), r in first.items():
        assert r.path != again[output, year].path
        if output == "crisis_summary":
            own = [x for x in rows if x["year"] == year]
            assert r.row_count == len(own) == spark.read.parquet(r.path).count()
            assert r.filled_cells == sum(v is not None and v != "" for x in own for v in x.values())
        elif output.endswith("quarantine"):
            assert r.filled_cells is None and spark.read.parquet(r.path).where("coalesce(reason, '') = ''").isEmpty()
    merged = [tuple(r) for r in coverage.crisis_plan_coverage(spark, sf001).collect()]
    assert first["crisis_hrp_funding", None][2:4] == (len(merged), sum(v is not None and v != "" for r in merged for v in r))
