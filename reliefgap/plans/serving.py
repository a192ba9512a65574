"""Snapshot, roll-up and report jobs over the crisis summary.

Each function takes (spark, tables_dir).  The summary is derived from
the raw tables in the same plan; ``snapshot_of`` and friends accept an
already published summary as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reliefgap.operators import serving as SV
from reliefgap.plans.crisis import summary_frame
from reliefgap.sources.tables import Tables

YEAR = 2024


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return summary_frame(Tables(spark, root))


def snapshot_of(summary: DataFrame, year: int = YEAR, month: int | None = None,
                iso3: str | None = None) -> DataFrame:
    return SV.latest_snapshot(summary, year, month, iso3)


def _snapshot(spark, root, year=YEAR):
    return snapshot_of(_summary(spark, root), year)


def latest_snapshot(spark: SparkSession, root: str, year: int = YEAR,
                    month: int | None = None, iso3: str | None = None) -> DataFrame:
    return snapshot_of(_summary(spark, root), year, month, iso3).select(*SV.SNAPSHOT_COLUMNS)


def top_overlooked_crises(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return SV.top_overlooked(_snapshot(spark, root, year))


def country_metrics(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return SV.country_metrics(_snapshot(spark, root, year))


def country_totals(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return SV.country_totals(_snapshot(spark, root, year))


def global_kpis(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return SV.global_kpis(_snapshot(spark, root, year))


def funding_report(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return SV.funding_report(_summary(spark, root), year)


def overlooked_rank(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return SV.overlooked_rank(_snapshot(spark, root, year))


def top_crisis_gaps(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return SV.top_crisis_gaps(_snapshot(spark, root, year))


def top_funding_gaps(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return SV.top_funding_gaps(SV.funding_report(_summary(spark, root), year))


def severity_need_points(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return SV.severity_need_points(_snapshot(spark, root, year))


def countries_by_need(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return SV.countries_by_need(SV.country_totals(_snapshot(spark, root, year)))


def lowest_coverage_crises(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return SV.lowest_coverage(_snapshot(spark, root, year))


def countries_many_crises(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return SV.countries_many_crises(_snapshot(spark, root, year))


def nest_crises(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    return SV.nest_crises(_snapshot(spark, root, year))
