"""Geometry, risk-reply and data-quality jobs, each a function of
(spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reliefgap.operators import crises as CR
from reliefgap.operators import geo as GE
from reliefgap.operators import quality as QA
from reliefgap.operators import risks as RK
from reliefgap.operators import serving as SV
from reliefgap.plans.crisis import summary_frame
from reliefgap.sources import sinks
from reliefgap.sources.tables import Tables

SUMMARY_NUMERIC = ["acaps_severity", "oversight_score", "coverage_ratio", "funding_usd"]
SUMMARY_CATEGORICAL = ["funding_state", "severity_class"]


def polygon_centroids(spark: SparkSession, root: str) -> DataFrame:
    return GE.polygon_centroids(Tables(spark, root).country_geo)


def map_metrics(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    t = Tables(spark, root)
    metrics = SV.country_metrics(SV.latest_snapshot(summary_frame(t), year))
    return GE.map_metrics(t.country_geo, metrics)


def risk_frame(t: Tables) -> DataFrame:
    return RK.risk_table(RK.parse_replies(t.risk_replies), t.country_geo)


def risk_table(spark: SparkSession, root: str) -> DataFrame:
    return risk_frame(Tables(spark, root))


def unreadable_replies(spark: SparkSession, root: str) -> DataFrame:
    return RK.unreadable_replies(RK.parse_replies(Tables(spark, root).risk_replies))


def publish_risk_table(spark: SparkSession, root: str, out_path: str, rejects_path: str) -> dict:
    parsed = RK.parse_replies(Tables(spark, root).risk_replies)
    rows = sinks.write_table(RK.risk_table(parsed, Tables(spark, root).country_geo), out_path,
                             columns=RK.RISK_COLUMNS, name="risk_rows")
    bad = sinks.write_table(RK.unreadable_replies(parsed), rejects_path, name="unreadable_replies")
    return {"rows": rows, "unreadable": bad}


def nearest_country(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    t = Tables(spark, root)
    points = risk_frame(t)
    candidates = SV.nest_crises(SV.latest_snapshot(summary_frame(t), year))
    return GE.nearest_country(points, candidates, ["reply_id", "item_index"])


def audit_crisis_values(spark: SparkSession, root: str) -> DataFrame:
    return QA.audit_crisis_values(Tables(spark, root).severity_feed)


def audit_crisis_keys(spark: SparkSession, root: str) -> DataFrame:
    return QA.audit_crisis_keys(CR.crisis_months(Tables(spark, root).severity_feed))


def coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    return QA.coverage_matrix(CR.crisis_months(Tables(spark, root).severity_feed))


def crisis_drivers(spark: SparkSession, root: str) -> DataFrame:
    return QA.crisis_drivers(Tables(spark, root).severity_feed)


def summary_profile(spark: SparkSession, root: str) -> DataFrame:
    return QA.profile(summary_frame(Tables(spark, root)), SUMMARY_NUMERIC, SUMMARY_CATEGORICAL)
