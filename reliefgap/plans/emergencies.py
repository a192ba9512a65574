"""Crises that belong together, and what to expect of them next month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgap.functions import columns as C
from reliefgap.operators import funding as FU
from reliefgap.operators.crises import in_years
from reliefgap.operators.forecast import forecast_severity
from reliefgap.operators.links import linked_groups
from reliefgap.plans.crisis import AS_OF_YEAR, severity_feed_clean
from reliefgap.session import checkpoint
from reliefgap.sources.tables import Tables


def emergencies(crises: DataFrame, funding: DataFrame) -> DataFrame:
    """Per month, the groups of crises that name each other, directly or
    through others, with their countries, severity and plan funding.

    ``crises``: valid crisis rows; ``funding``: a row per country and year.
    """
    # the month stands in front of the id, so groups never span months
    node = lambda c: F.concat(C.year_month_text("year", "month"), F.lit(" "), c)
    rows = checkpoint(crises.select("crisis_id", "iso3", "year", "month", "acaps_severity", "connected_crises", node(F.col("crisis_id")).alias("node")))
    named = rows.select(F.col("node").alias("a"), "year", "month", F.explode("connected_crises").alias("other"))
    links = named.select("a", node(C.strip_ws("other")).alias("b")).distinct().join(rows.select(F.col("node").alias("b")).distinct(), "b", "left_semi")
    groups = rows.join(linked_groups(links), "node").groupBy("year", "month", "root").agg(
        F.min("crisis_id").alias("group_id"), F.count_distinct("crisis_id").alias("crises"),
        F.array_sort(F.collect_set("iso3")).alias("countries"), F.max("acaps_severity").alias("peak_severity"))
    money = (groups.select("root", "year", F.explode("countries").alias("iso3")).join(funding, ["iso3", "year"])
             .groupBy("root").agg(F.sum("requirements_usd").alias("asked"), F.sum("funding_usd").alias("given")))
    asked, given = (F.coalesce(c, F.lit(0.0)) for c in ("asked", "given"))
    return groups.join(money, "root", "left").select(
        "year", "month", "group_id", "crises", "countries", "peak_severity", asked.alias("requirements_usd"), given.alias("funding_usd"),
        F.try_divide(given, asked).alias("funding_coverage_pct"))


def linked_crises(spark: SparkSession, root: str) -> DataFrame:
    """Shared emergencies, often across borders."""
    return emergencies(severity_feed_clean(spark, root).where(in_years("year")), FU.hrp_funding(Tables(spark, root).funding_flows, AS_OF_YEAR))


def severity_forecast(spark: SparkSession, root: str) -> DataFrame:
    """An early warning: next month's severity of every crisis, and how good
    past predictions were."""
    return forecast_severity(severity_feed_clean(spark, root).where(in_years("year")))
