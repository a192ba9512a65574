"""What plans spend per person on crises of one kind, how two funding sources
agree, and a profile of the
project economics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgap.functions import columns as C
from reliefgap.operators import ranking
from reliefgap.operators.crises import YEARS, severity_class
from reliefgap.plans.coverage import merged_frame
from reliefgap.plans.crisis import funding_flows_clean
from reliefgap.plans.projects import embeddings_frame
from reliefgap.session import checkpoint
from reliefgap.sources.tables import Tables


def costs_by_kind(merged: DataFrame, feed: DataFrame) -> DataFrame:
    """Each country's median plan dollars per affected person beside the
    median of all countries with such crises.

    A kind of crisis is a year, a severity class and a driver; a crisis with
    several drivers counts under each.  Kinds that a single country has are
    left out.
    """
    drivers = feed.select("crisis_id", F.explode(C.json_string_array("drivers")).alias("driver")).where("driver is not null").distinct()
    rows = merged.where("b2b_ratio is not null and inform_severity_index is not null and iso3 is not null").select(
        "crisis_id", "crisis_year", severity_class("inform_severity_index").alias("severity_class"), "iso3", "b2b_ratio")
    kind = ["crisis_year", "severity_class", "driver"]
    costs = checkpoint(ranking.quantiles(rows.join(drivers, "crisis_id"), [*kind, "iso3"], "b2b_ratio", {"cost_per_person": (0.5, "linear")}))
    typical = costs.groupBy(*kind).agg(F.count("*").alias("countries"), F.median("cost_per_person").alias("typical_cost")).where("countries > 1")
    return ranking.null_safe_join(costs, typical, kind).select(
        *kind, "iso3", F.col("n").alias("row_count"), "cost_per_person", "countries", "typical_cost",
        F.when(F.col("typical_cost") != 0, F.col("cost_per_person") / F.col("typical_cost")).alias("cost_ratio"))


def similar_crisis_costs(spark: SparkSession, root: str) -> DataFrame:
    """Where the same kind of crisis costs far more than elsewhere."""
    t = Tables(spark, root)
    return costs_by_kind(merged_frame(t), t.severity_feed)


def profile_projects(projects: DataFrame) -> DataFrame:
    """One row: counts, years, outliers and the spread of B2B ratios."""
    quarters = {"b2b_p25": (0.25, "linear"), "b2b_p50": (0.5, "linear"), "b2b_p75": (0.75, "linear")}
    found = ranking.quantiles(projects, [], "b2b_ratio", quarters).first()
    b2b = F.col("b2b_ratio")
    return projects.agg(
        F.count("*").alias("projects"), F.count_distinct("iso3").alias("countries"), F.count_distinct("cluster").alias("clusters"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count_if(F.coalesce("is_outlier", F.lit(False))).alias("outliers"),
        F.count(b2b).alias("b2b_count"), F.avg(b2b).alias("b2b_mean"), F.stddev_samp(b2b).alias("b2b_stddev"), F.min(b2b).alias("b2b_min"),
        *[F.lit(found[q] if found else None).cast("double").alias(q) for q in quarters], F.max(b2b).alias("b2b_max"))


def project_profile(spark: SparkSession, root: str) -> DataFrame:
    """A profile of the project economics table."""
    columns = ["iso3", "cluster", "year", "is_outlier", "b2b_ratio"]
    return profile_projects(checkpoint(embeddings_frame(Tables(spark, root)).select(*columns)))


def compare_funding(feed: DataFrame, plans: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """What two funding sources say of each appeal, per country and year.

    ``feed``: valid funding rows; ``plans``: funding of response plans by
    country.  A source that knows an appeal but no amount counts as 0.
    """
    code = lambda c: F.coalesce(C.strip_ws(c), F.lit("")).alias("appeal_code")
    one = feed.select(F.col("location_code").alias("iso3"), "year", code("appeal_code"), F.lit("feed").alias("side"), F.col("requirements_usd").alias("asked"), F.col("funding_usd").alias("given"))
    two = (plans.where(F.col("name").isNull() | (F.col("name") != "Not specified"))
           .select(C.country_code("country_code").alias("iso3"), "year", code("code"), F.lit("plans").alias("side"), F.col("requirements").alias("asked"), F.col("funding").alias("given")))
    here = lambda side: F.count_if(F.col("side") == side) > 0
    total = lambda side, c: F.when(here(side), F.coalesce(F.sum(F.when(F.col("side") == side, F.col(c))), F.lit(0.0)))
    rows = one.unionByName(two).where(F.col("year").between(*years)).groupBy("iso3", "year", "appeal_code").agg(
        F.when(here("feed") & here("plans"), "both").when(here("feed"), "feed").otherwise("plans").alias("found_in"),
        *[total(side, c).alias(f"{side}_{c}") for side in ("feed", "plans") for c in ("asked", "given")])
    found = [[F.col(f"feed_{c}").alias(f"feed_{name}_usd"), F.col(f"plans_{c}").alias(f"plan_{name}_usd"), (F.col(f"feed_{c}") - F.col(f"plans_{c}")).alias(f"{name}_diff_usd")]
             for c, name in (("asked", "requirements"), ("given", "funding"))]
    return rows.select("iso3", "year", "appeal_code", "found_in", *found[0], *found[1])


def funding_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Appeals that only one funding source knows, or with other amounts."""
    return compare_funding(funding_flows_clean(spark, root), Tables(spark, root).plan_funding)
