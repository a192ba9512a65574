"""Where money is missing: countries short of funding for years, gaps by aid
cluster and province, where more money reaches most people, and the countries
and crises at the top."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliefgap.functions import columns as C
from reliefgap.operators import crises as CR
from reliefgap.operators import funding as FU
from reliefgap.operators import projects as PR
from reliefgap.operators.serving import positioned
from reliefgap.plans.crisis import AS_OF_YEAR, needs_figures_clean, summary_frame
from reliefgap.plans.projects import anomalies_frame, beneficiary_allocation, projects_flat
from reliefgap.sources.tables import Tables


def longest_runs(funding: DataFrame, crises: DataFrame, enough: float = 0.5) -> DataFrame:
    """Per country, its longest run of years with less than the share
    ``enough`` of the money asked for; the later of two equal runs.

    ``funding``: a row per country and year; ``crises``: crisis-months with
    their severity.
    """
    short = F.coalesce(F.col("funding_coverage_pct") < enough, F.lit(True))
    totals = funding.groupBy("iso3").agg(F.count("*").alias("plan_years"), F.count_if(short).alias("underfunded_years"))
    # within a run, the year and its place among the short years grow alike
    place = F.row_number().over(Window.partitionBy("iso3").orderBy("year"))
    runs = (funding.where(short).withColumn("run", F.col("year") - place).groupBy("iso3", "run")
            .agg(F.count("*").cast("int").alias("longest_run"), F.min("year").alias("run_start"), F.sum("funding_gap_usd").alias("run_gap_usd")))
    best = runs.groupBy("iso3").agg(F.max_by(F.struct("longest_run", "run_start", "run_gap_usd"), F.struct("longest_run", "run_start")).alias("r")).select("iso3", "r.*")
    severity = crises.groupBy("iso3", "year").agg(F.sum("acaps_severity").alias("sum"), F.count("acaps_severity").alias("n"))
    during = best.join(severity, "iso3").where(F.col("year").between(F.col("run_start"), F.col("run_start") + F.col("longest_run") - 1))
    during = during.groupBy("iso3").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).select("iso3", F.when(F.col("n") > 0, F.col("sum") / F.col("n")).alias("mean_severity"))
    return totals.join(best, "iso3").join(during, "iso3", "left").select(
        "iso3", "plan_years", "underfunded_years", "longest_run", "run_start", "run_gap_usd", "mean_severity")


def chronic_underfunding(spark: SparkSession, root: str) -> DataFrame:
    """Countries whose plans stay underfunded year after year."""
    t = Tables(spark, root)
    return longest_runs(FU.hrp_funding(t.funding_flows, AS_OF_YEAR), CR.crisis_filter(t.severity_feed))


def gaps_by_cluster(funding: DataFrame, shares: DataFrame) -> DataFrame:
    """Each country-year's missing money, divided among aid clusters as its
    project budgets are; without budgets it is ``Unassigned``."""
    gaps = funding.where(F.col("funding_gap_usd") > 0).select("iso3", "year", "funding_gap_usd")
    parts = shares.groupBy("iso3", "year", "cluster").agg(F.sum("budget_share").alias("share"))
    divided = gaps.join(parts, ["iso3", "year"], "left").select(
        "year", "iso3", F.when(F.col("share").isNull(), "Unassigned").otherwise(F.col("cluster")).alias("cluster"),
        (F.col("funding_gap_usd") * F.coalesce("share", F.lit(1.0))).alias("part"))
    found = divided.groupBy("year", "cluster").agg(F.sum("part").alias("funding_gap_usd"), F.count_distinct("iso3").alias("countries"))
    return found.withColumn("share_of_year", F.col("funding_gap_usd") / F.sum("funding_gap_usd").over(Window.partitionBy("year")))


def cluster_funding_gap(spark: SparkSession, root: str) -> DataFrame:
    """The funding gap by aid cluster and year."""
    t = Tables(spark, root)
    return gaps_by_cluster(FU.hrp_funding(t.funding_flows, AS_OF_YEAR), PR.budget_shares(projects_flat(t)))


def gaps_by_province(needs: DataFrame, years: tuple[int, int] = CR.YEARS) -> DataFrame:
    """People in need and people targeted per province and year, beside the
    coverage of the whole country.

    ``needs``: valid needs figures.  A province's newest figures count, and
    of these the ones of the coarsest level, so districts are added up only
    where the province itself has no figure.
    """
    code, period = F.upper(C.strip_ws("admin1_code")), ["iso3", "admin1_code", "year"]
    rows = needs.where(F.col("year").between(*years) & (F.col("sector_code") == "Intersectoral") & (F.col("admin_level") >= 1) & F.col("population").isNotNull()
                       & F.col("population_status").isin("INN", "TGT") & (code != ""))
    sums = (rows.groupBy(F.col("location_code").alias("iso3"), code.alias("admin1_code"), "year", "population_status", "reference_period_start", "admin_level")
            .agg(F.sum("population").alias("people")))
    newest = lambda status: F.max_by("people", F.when(F.col("population_status") == status, F.struct("reference_period_start", -F.col("admin_level"))))
    found = sums.groupBy(*period).agg(newest("INN").alias("people_in_need"), F.coalesce(newest("TGT"), F.lit(0)).alias("people_targeted")).where("people_in_need is not null")
    of_country = lambda c: F.sum(c).over(Window.partitionBy("iso3", "year"))
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    need, target = F.col("people_in_need"), F.col("people_targeted")
    return found.select(
        *period, need, target, F.greatest(need - target, F.lit(0)).alias("people_untargeted"), F.least(ratio(target, need), F.lit(1.0)).alias("coverage_ratio"),
        F.least(ratio(of_country(target), of_country(need)), F.lit(1.0)).alias("country_coverage_ratio"), ratio(need, of_country(need)).alias("need_share"))


def province_need_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Provinces left behind inside their countries."""
    return gaps_by_province(needs_figures_clean(spark, root))


def by_people_reached(allocated: DataFrame, funding: DataFrame) -> DataFrame:
    """Each year's unfunded needs by country and cluster, those that reach
    most people per dollar first, with running totals.

    Projects are added up first, so the order of a year runs over one row
    per country and cluster.
    """
    groups = allocated.groupBy("iso3", "year", "cluster").agg(F.sum("requested_funds").alias("budget"), F.sum("target_beneficiaries").alias("people"))
    missing = 1 - F.coalesce(C.clip("funding_coverage_pct", 0.0, 1.0), F.lit(0.0))
    rows = groups.join(funding.select("iso3", "year", "funding_coverage_pct"), ["iso3", "year"], "left").select(
        "year", "iso3", "cluster", (F.col("budget") * missing).alias("unfunded_usd"), (F.col("people") * missing).alias("people_unreached"),
        (F.col("people") / F.col("budget")).alias("people_per_dollar")).where("unfunded_usd > 0 and people_unreached > 0")
    order = Window.partitionBy("year").orderBy(F.desc("people_per_dollar"), "iso3", "cluster")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("year", F.row_number().over(order).alias("position"), "iso3", "cluster", "unfunded_usd", "people_unreached", "people_per_dollar",
                       F.sum("unfunded_usd").over(upto).alias("cumulative_usd"), F.sum("people_unreached").over(upto).alias("cumulative_people"))


def extra_funding_plan(spark: SparkSession, root: str) -> DataFrame:
    """Where extra money would reach the most people."""
    return by_people_reached(beneficiary_allocation(spark, root), FU.hrp_funding(Tables(spark, root).funding_flows, AS_OF_YEAR))


def top_severity_crises(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most severe crisis-months with their funding."""
    order = [F.col("acaps_severity").desc(), F.col("year_month").desc(), F.col("iso3"), F.col("crisis_rank")]
    return positioned(summary_frame(Tables(spark, root)), k, order).select(
        "position", "iso3", "country_name", "year_month", "crisis_id", "crisis_name", "acaps_severity", "funding_state", "funding_coverage_pct")


def top_funded_countries(spark: SparkSession, root: str, k: int = 10, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The countries that received most in the latest year with funding."""
    rows = Tables(spark, root).funding_flows.withColumn("year", C.utc_year("reference_period_start")).where(F.col("year") <= as_of_year)
    rows = rows.join(rows.agg(F.max("year").alias("year")), "year").distinct()
    found = rows.groupBy(F.upper(C.strip_ws("location_code")).alias("iso3")).agg(
        F.coalesce(F.sum("funding_usd"), F.lit(0.0)).alias("total_funding"), F.coalesce(F.sum("requirements_usd"), F.lit(0.0)).alias("total_requirements"),
        F.avg("funding_pct").alias("avg_funding_pct"), F.count("*").alias("appeal_count"))
    return positioned(found, k, [F.col("total_funding").desc(), F.col("iso3")]).select(
        "position", "iso3", "total_funding", "total_requirements", "avg_funding_pct", "appeal_count")


def top_anomalous_projects(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most unusual project budgets, for review."""
    order = [F.col("anomaly_score").desc(), F.col("project_code"), F.col("plan_id"), F.col("plan_year")]
    return positioned(anomalies_frame(Tables(spark, root)), k, order).select(
        "position", "project_code", "plan_id", "plan_year", "iso3", "cluster", "budget", "budget_zscore", "anomaly_score")
