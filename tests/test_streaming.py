"""Incremental jobs: restart, replay and equality with a full rebuild."""

import os

from helpers import raw
from pyspark.sql import functions as F

from reliefgap.operators.coverage import merge_impact
from reliefgap.sources.tables import SCHEMAS
from reliefgap.streaming import embeddings_sync as ES
from reliefgap.streaming import impact_history as IH
from reliefgap.streaming import severity_alerts as SA


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_embedding_sync_matches_rebuild_and_survives_restart(spark, sf001, tmp_path):
    changes = spark.read.schema(SCHEMAS["project_changes"]).parquet(os.path.join(sf001, "project_changes.parquet"))
    src = str(tmp_path / "changes")
    state = str(tmp_path / "state")
    # land the feed in three arrivals, one of which is delivered twice
    parts = [changes.filter(F.col("change_seq") % 3 == i) for i in range(3)]
    cols = [c for c in ES.OUTPUT_COLUMNS if c != "embedding"]
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(src)
        if i == 1:
            part.coalesce(1).write.mode("append").parquet(src)
        ES.sync(spark, src, state)
    first = _rows(ES.read_current(spark, state), cols)
    ES.sync(spark, src, state)
    assert _rows(ES.read_current(spark, state), cols) == first
    assert first == _rows(ES.rebuild(changes), cols)
    latest = changes.groupBy("project_key").agg(F.max_by("op", "change_seq").alias("op"))
    live = latest.filter(F.col("op") != "delete").count()
    assert len(first) == live


def test_impact_history_is_idempotent_and_equals_one_merge(spark, sf001, tmp_path):
    impact = spark.read.schema(SCHEMAS["crisis_impact"]).parquet(os.path.join(sf001, "crisis_impact.parquet"))
    hist = str(tmp_path / "history")
    stage = str(tmp_path / "staging")
    keys = IH.arrival_batches(impact)
    for k in keys:
        IH.append_batch(spark, IH.batch_of(impact, k), hist, stage)
    once = _rows(IH.current(spark, hist), IH.OUTPUT_COLUMNS)
    IH.append_batch(spark, IH.batch_of(impact, keys[0]), hist, stage)
    IH.append_batch(spark, IH.batch_of(impact, keys[-1]), hist, stage)
    assert _rows(IH.current(spark, hist), IH.OUTPUT_COLUMNS) == once
    assert once == _rows(merge_impact(impact), IH.OUTPUT_COLUMNS)


def test_history_opens_current_files_only(spark, sf001, tmp_path):
    impact = spark.read.schema(SCHEMAS["crisis_impact"]).parquet(os.path.join(sf001, "crisis_impact.parquet"))
    hist, stage = str(tmp_path / "history"), str(tmp_path / "staging")
    IH.append_batch(spark, impact, hist, stage)
    before = _rows(IH.current(spark, hist), IH.OUTPUT_COLUMNS)
    month = before[0][0]
    IH.append_batch(spark, impact.filter(IH.month_label("year_month") == month), hist, stage)
    read = IH.read_history(spark, hist)
    folders = {tuple(f.split("/")[-3:-1]) for f in read.inputFiles()}
    assert {m: s for s, m in folders} == {f"year_month={r[0]}": f"seq={2 if r[0] == month else 1}" for r in before}
    assert len(folders) == len({r[0] for r in before}) and _rows(IH.current(spark, hist), IH.OUTPUT_COLUMNS) == before
    # a batch that was written but never listed changes nothing
    done = tmp_path / "history" / "_current" / "seq=2"
    (done / "_SUCCESS").unlink()
    assert {f.split("/")[-3] for f in IH.read_history(spark, hist).inputFiles()} == {"seq=1"}
    IH.append_batch(spark, impact, hist, stage)
    assert _rows(IH.current(spark, hist), IH.OUTPUT_COLUMNS) == before


def test_alerts_survive_restarts_late_and_repeated_rows(spark, tmp_path):
    # made-up feed rows: (month, severity) of one crisis, and one that never gets high
    def land(rows):
        feed = [{"crisis_id": c, "iso3": '["AAA"]', "crisis_name": f"{c}{m}", "year": 2024, "month": m, "inform_severity_index": s} for c, m, s in rows]
        raw(spark, "severity_feed", feed).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))

    geo = raw(spark, "country_geo", [{"iso3": "AAA", "centroid_lat": 1.0, "centroid_lng": 2.0}])
    steps = [([("x", 5, 3.5), ("y", 5, 2.9)], ("2024-05", 3.5, 3.5)), ([("x", 5, 3.5), ("x", 7, 4.5)], ("2024-05", 3.5, 4.5)),
             ([("x", 3, 3.0), ("x", 3, 3.2), ("x", 1, 2.0)], ("2024-03", 3.2, 4.5)), ([], ("2024-03", 3.2, 4.5))]
    for rows, wanted in steps:
        if rows:
            land(rows)
        SA.watch(spark, str(tmp_path / "feed"), str(tmp_path / "state"))
        [alert] = SA.placed_alerts(spark, str(tmp_path / "state"), geo).collect()
        assert tuple(alert) == ("x", "AAA", *wanted, f"x{int(wanted[0][-2:])}", 1.0, 2.0)
    whole = SA.merge_alerts(SA.high_rows(spark.read.schema(SCHEMAS["severity_feed"]).parquet(str(tmp_path / "feed")))).collect()
    assert [tuple(r) for r in whole] == [tuple(alert)[:6]]
