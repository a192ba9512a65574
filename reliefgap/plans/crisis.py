"""Crisis summary jobs: each function takes (spark, tables_dir) and returns
a lazy DataFrame; ``publish_*`` functions also write the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reliefgap.operators import crises as CR
from reliefgap.operators import funding as FU
from reliefgap.operators import summary as SU
from reliefgap.sources import sinks
from reliefgap.sources.tables import Tables

AS_OF_YEAR = 2026


def crisis_filter(spark: SparkSession, root: str) -> DataFrame:
    return CR.crisis_filter(Tables(spark, root).severity_feed)


def severity_classify(spark: SparkSession, root: str) -> DataFrame:
    return CR.severity_classify(Tables(spark, root).severity_feed)


def hrp_funding_by_country_year(spark: SparkSession, root: str,
                                as_of_year: int = AS_OF_YEAR) -> DataFrame:
    return FU.hrp_funding(Tables(spark, root).funding_flows, as_of_year)


def people_in_need_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    return FU.people_in_need(Tables(spark, root).needs_figures)


def country_targets(spark: SparkSession, root: str) -> DataFrame:
    return FU.country_targets(Tables(spark, root).needs_figures)


def sector_targets(spark: SparkSession, root: str) -> DataFrame:
    return FU.sector_targets(Tables(spark, root).needs_figures)


def _b2b(t: Tables, as_of_year: int):
    hrp = FU.hrp_funding(t.funding_flows, as_of_year)
    b2b = FU.country_b2b(hrp, FU.country_targets(t.needs_figures))
    return hrp, b2b


def country_b2b(spark: SparkSession, root: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    return _b2b(Tables(spark, root), as_of_year)[1]


def b2b_threshold(spark: SparkSession, root: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    return FU.b2b_threshold(_b2b(Tables(spark, root), as_of_year)[1])


def _states(t: Tables, as_of_year: int) -> DataFrame:
    """Filtered crisis-months with country-year facts, state and oversight."""
    crises = CR.crisis_filter(t.severity_feed)
    hrp, b2b = _b2b(t, as_of_year)
    need = FU.people_in_need(t.needs_figures)
    facts = SU.join_crisis_facts(crises, hrp, need, b2b)
    return SU.classify(facts, FU.b2b_threshold(b2b))


def crisis_funding_state(spark: SparkSession, root: str,
                         as_of_year: int = AS_OF_YEAR) -> DataFrame:
    return _states(Tables(spark, root), as_of_year).select(*SU.STATE_COLUMNS)


def crisis_rank_cap(spark: SparkSession, root: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    ranked = SU.rank_crises(_states(Tables(spark, root), as_of_year))
    return ranked.select("crisis_id", "iso3", "year", "month", "year_month",
                         "acaps_severity", "funding_state", "oversight_score",
                         "crisis_rank")


def crisis_centroids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SU.crisis_centroids(CR.crisis_filter(t.severity_feed), t.country_geo)


def summary_frame(t: Tables, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    ranked = SU.rank_crises(_states(t, as_of_year))
    return SU.attach_centroids(ranked, t.country_geo).select(*SU.SUMMARY_COLUMNS)


def crisis_summary(spark: SparkSession, root: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The monthly crisis summary: one row per kept, ranked crisis-month."""
    return summary_frame(Tables(spark, root), as_of_year)


def publish_crisis_summary(spark: SparkSession, root: str, out_path: str,
                           as_of_year: int = AS_OF_YEAR) -> int:
    """Write the crisis summary partitioned by year, replacing data and
    schema; returns the row count."""
    return sinks.write_table(crisis_summary(spark, root, as_of_year), out_path,
                             columns=SU.SUMMARY_COLUMNS, partition_by=["year"],
                             name="crisis_summary_rows")


def severity_feed_clean(spark: SparkSession, root: str) -> DataFrame:
    """Valid, typed crisis rows of the severity feed."""
    valid, _ = sinks.split_valid(CR.validate_feed(Tables(spark, root).severity_feed))
    return valid


def publish_severity_feed(spark: SparkSession, root: str, out_path: str,
                          quarantine_path: str) -> dict:
    return sinks.write_with_quarantine(CR.validate_feed(Tables(spark, root).severity_feed),
                                       out_path, quarantine_path, partition_by=["year"])


def funding_flows_clean(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = sinks.split_valid(FU.validate_funding(Tables(spark, root).funding_flows))
    return valid


def publish_funding_flows(spark: SparkSession, root: str, out_path: str,
                          quarantine_path: str) -> dict:
    return sinks.write_with_quarantine(FU.validate_funding(Tables(spark, root).funding_flows),
                                       out_path, quarantine_path, partition_by=["year"])


def needs_figures_clean(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = sinks.split_valid(FU.validate_needs(Tables(spark, root).needs_figures))
    return valid


def publish_needs_figures(spark: SparkSession, root: str, out_path: str,
                          quarantine_path: str) -> dict:
    return sinks.write_with_quarantine(FU.validate_needs(Tables(spark, root).needs_figures),
                                       out_path, quarantine_path, partition_by=["year"])


def crisis_countries(spark: SparkSession, root: str) -> DataFrame:
    return CR.crisis_countries(Tables(spark, root).severity_feed)

