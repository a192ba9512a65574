"""Plan coverage jobs, each a function of (spark, tables_dir)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgap.operators import coverage as CV
from reliefgap.operators import crises as CR
from reliefgap.operators import summary as SU
from reliefgap.session import checkpoint
from reliefgap.sources import sinks
from reliefgap.sources.tables import Tables

MERGED_COLUMNS = [
    "row_id", "crisis_year", "crisis_month", "iso3", "country", "crisis_id", "crisis_name",
    "inform_severity_index", "people_in_need", "population", "percent_affected_pop",
    "people_in_minimal", "people_in_stressed", "people_in_moderate", "people_in_severe",
    "people_in_extreme", "total_affected", "b2b_ratio", "has_hrp", "overlooked_crisis",
    "hrp_code", "hrp_name", "hrp_type_name", "hrp_locations", "hrp_year", "requirements",
    "funding", "percent_funding",
]
UNION_COLUMNS = [
    "row_id", "crisis_id", "crisis_year", "crisis_month", "iso3", "country", "crisis_name",
    "has_hrp", "overlooked_crisis", "hrp_code", "hrp_name", "hrp_year", "requirements", "funding",
]


@dataclass
class CoverageParts:
    crises: DataFrame
    plan_funding: DataFrame
    covered: DataFrame
    overlooked: DataFrame

    @cached_property
    def union(self) -> DataFrame:
        """Both kinds with their row numbers, written when first needed."""
        return checkpoint(CV.union_coverage(self.covered, self.overlooked))


def parts(t: Tables, match_year: bool = True) -> CoverageParts:
    crises = CV.with_crisis_key(CR.crisis_months(t.severity_feed))
    pf = CV.join_plan_funding(CV.expand_plan_years(t.response_plans),
                              CV.clean_plan_funding(t.plan_funding))
    covered = CV.covered_crises(crises, pf)
    overlooked = CV.overlooked_crises(crises, covered, match_year)
    return CoverageParts(crises, pf, covered, overlooked)


def merged_frame(t: Tables, p: CoverageParts | None = None) -> DataFrame:
    p = p or parts(t)
    pop = CV.carry_population(t.population_counts)
    return CV.affected_population(p.union, pop, CV.merge_impact(t.crisis_impact))


def crisis_months(spark: SparkSession, root: str) -> DataFrame:
    return CR.crisis_months(Tables(spark, root).severity_feed)


def plan_years_expand(spark: SparkSession, root: str) -> DataFrame:
    return CV.expand_plan_years(Tables(spark, root).response_plans)


def plan_funding_clean(spark: SparkSession, root: str) -> DataFrame:
    return CV.clean_plan_funding(Tables(spark, root).plan_funding)


def plan_funding_join(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return CV.join_plan_funding(CV.expand_plan_years(t.response_plans),
                                CV.clean_plan_funding(t.plan_funding))


def covered_crises(spark: SparkSession, root: str) -> DataFrame:
    return parts(Tables(spark, root)).covered.select(
        "crisis_id", "crisis_year", "crisis_month", "iso3", "hrp_code", "hrp_year",
        "requirements", "funding", "has_hrp", "overlooked_crisis")


def overlooked_crises(spark: SparkSession, root: str) -> DataFrame:
    return parts(Tables(spark, root)).overlooked.select(
        "crisis_id", "crisis_year", "crisis_month", "iso3", "has_hrp", "overlooked_crisis")


def coverage_union(spark: SparkSession, root: str) -> DataFrame:
    return parts(Tables(spark, root)).union.select(*UNION_COLUMNS)


def population_carry_forward(spark: SparkSession, root: str) -> DataFrame:
    return CV.carry_population(Tables(spark, root).population_counts)


def impact_months_merge(spark: SparkSession, root: str) -> DataFrame:
    return CV.merge_impact(Tables(spark, root).crisis_impact)


def crisis_affected_population(spark: SparkSession, root: str) -> DataFrame:
    return merged_frame(Tables(spark, root)).select(
        "row_id", "crisis_id", "crisis_year", "crisis_month", "hrp_code", "population",
        *CV.IMPACT_VALUES, "total_affected", "b2b_ratio")


def crisis_plan_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every crisis-month with its covering plans (or once as overlooked),
    population, impact shares, people affected and dollars per person."""
    return merged_frame(Tables(spark, root)).select(*MERGED_COLUMNS)


def publish_crisis_plan_coverage(spark: SparkSession, root: str, csv_path: str) -> dict:
    """Write the coverage table as CSV and report the audit and lost keys."""
    t = Tables(spark, root)
    p = parts(t)
    merged = checkpoint(merged_frame(t, p).select(*MERGED_COLUMNS))
    rows = sinks.write_csv(merged, csv_path, MERGED_COLUMNS)
    audit = {r["check"]: (r["failing"], r["total"]) for r in CV.coverage_checks(merged).collect()}
    lost = lost_crisis_months(p).count()
    return {"rows": rows, "audit": audit, "crisis_months_lost": lost}


def plan_affected(spark: SparkSession, root: str) -> DataFrame:
    return CV.plan_affected(merged_frame(Tables(spark, root)))


def crises_by_plan(spark: SparkSession, root: str) -> DataFrame:
    p = parts(Tables(spark, root))
    return CV.crises_by_plan(p.union, p.plan_funding)


def coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    return CV.coverage_checks(merged_frame(Tables(spark, root)))


def lost_crisis_months(p: CoverageParts) -> DataFrame:
    rows = p.crises.filter(F.col("crisis_id").isNotNull())
    gone = rows.join(p.union.select("match_key").distinct(), "match_key", "left_anti")
    return gone.select(F.lit("crisis_month_lost").alias("check"),
                       F.concat_ws("|", "crisis_id", F.col("crisis_year").cast("string"),
                                   F.col("crisis_month").cast("string")).alias("key"))


def lost_keys(t: Tables) -> DataFrame:
    p = parts(t)
    filtered = CR.crisis_filter(t.severity_feed)
    codes = p.crises.select("iso3").filter(F.col("iso3").isNotNull()).distinct()
    dropped = codes.join(filtered.select("iso3").distinct(), "iso3", "left_anti").select(
        F.lit("country_filtered_out").alias("check"), F.col("iso3").alias("key"))
    no_centroid = SU.crisis_centroids(filtered, t.country_geo).filter(~F.col("known")).select(
        F.lit("country_without_centroid").alias("check"), F.col("iso3").alias("key"))
    return lost_crisis_months(p).unionByName(dropped).unionByName(no_centroid).distinct()


def lost_keys_report(spark: SparkSession, root: str) -> DataFrame:
    return lost_keys(Tables(spark, root))
