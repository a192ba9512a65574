"""Country-year funding, need and target aggregates.

All of these reduce a growing fact table to at most one row per country
and year (or country, year and cluster), so Spark's partial aggregation
combines rows map-side before the shuffle and a hot country costs no more
than one pre-aggregated row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgap.functions import columns as C
from reliefgap.operators.crises import YEARS

# Sector names mapped exactly (case and spaces count) onto the 13 clusters.
# Every cluster name maps to itself; these are the extra aliases.
CLUSTERS = [
    "Health", "Protection", "Nutrition", "Education", "Early Recovery",
    "Logistics", "Emergency Telecommunications", "Multi-Sector",
    "Food Security", "Water Sanitation Hygiene", "Emergency Shelter and NFI",
    "Camp Coordination and Camp Management", "Coordination and Common Services",
]
CLUSTER_ALIASES = {
    "Food Security & Livelihoods": "Food Security",
    "WASH": "Water Sanitation Hygiene",
    "Water, Sanitation and Hygiene": "Water Sanitation Hygiene",
    "Shelter/NFI": "Emergency Shelter and NFI",
    "Shelter and Non-Food Items": "Emergency Shelter and NFI",
    "Camp Coordination / Management": "Camp Coordination and Camp Management",
    "Coordination": "Coordination and Common Services",
}


def sector_cluster_map():
    """Literal map column: sector name -> cluster."""
    pairs = [(c, c) for c in CLUSTERS] + list(CLUSTER_ALIASES.items())
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


def _distinct_rows(df: DataFrame, cond=None) -> DataFrame:
    """Exact repeats once, keeping only rows that pass ``cond``.

    ``cond`` reads the row's own columns only, so filtering before the
    de-duplication gives the same rows and shuffles fewer of them.
    """
    if cond is not None:
        df = df.filter(cond)
    return (df.distinct()
            .withColumn("iso3", C.country_code("location_code"))
            .withColumn("year", C.utc_year("reference_period_start")))


def prepare_funding(funding: DataFrame, cond=None) -> DataFrame:
    """Distinct funding rows (optionally pre-filtered) with ``iso3`` and ``year``."""
    return _distinct_rows(funding, cond)


def prepare_needs(needs: DataFrame, cond=None) -> DataFrame:
    """Distinct needs rows (optionally pre-filtered) with ``iso3`` and ``year``."""
    return _distinct_rows(needs, cond)


def is_intersectoral(c="sector_name"):
    return F.coalesce(F.lower(C.col(c)).contains("intersector"), F.lit(False))


PLANNING_STATUSES = ("INN", "TGT")


def needs_rows(needs: DataFrame, years=YEARS) -> DataFrame:
    """Distinct people-in-need and targeted rows of the year range.

    The row filter runs before the de-duplication (a filter on a row's own
    values commutes with removing exact repeats), so only these rows are
    shuffled; every aggregate below derives from this one plan, which Spark
    then computes once and reuses.
    """
    year = C.utc_year("reference_period_start")
    return _distinct_rows(needs, F.col("population_status").isin(*PLANNING_STATUSES)
                          & year.between(years[0], years[1]))


def prefer_intersectoral(rows: DataFrame, flag_rows: DataFrame | None = None) -> DataFrame:
    """Keep only cross-sector rows if any row of the whole input is one.

    The decision is a scalar subquery, evaluated once, so it is not made per
    country.  Whether any such row exists does not depend on repeats, so it
    can be taken from ``flag_rows``, a column-pruned view of the raw rows.
    """
    src = rows if flag_rows is None else flag_rows
    any_inter = src.agg(F.max(is_intersectoral().cast("int"))).scalar()
    return rows.filter(is_intersectoral() | (F.coalesce(any_inter, F.lit(0)) == 0))


def _raw_flags(needs: DataFrame, cond, years=YEARS) -> DataFrame:
    year = C.utc_year("reference_period_start")
    return needs.select("population_status", "admin_level", "sector_name", "reference_period_start") \
        .filter(cond & year.between(years[0], years[1]))


def hrp_funding(funding: DataFrame, as_of_year: int = 2026, years=YEARS) -> DataFrame:
    """Humanitarian-plan requirements and funding per country and year."""
    last = min(as_of_year, years[1])
    f = prepare_funding(funding, C.utc_year("reference_period_start").between(years[0], last)
                        & F.coalesce(F.lower("appeal_type").contains("humanitarian"), F.lit(False)))
    order = F.struct(F.col("reference_period_start"), F.col("appeal_code").isNull(),
                     F.col("appeal_code"), F.col("appeal_type").isNull(), F.col("appeal_type"))
    g = f.groupBy("iso3", "year").agg(
        F.min_by("appeal_code", F.when(F.col("appeal_code").isNotNull(), order)).alias("appeal_code"),
        F.min_by("appeal_type", order).alias("appeal_type"),
        F.coalesce(F.sum("requirements_usd"), F.lit(0.0)).alias("requirements_usd"),
        F.coalesce(F.sum("funding_usd"), F.lit(0.0)).alias("funding_usd"))
    return g.select(
        "iso3", F.col("year").cast("int").alias("year"),
        F.lit(True).alias("has_hrp"), "appeal_type", "appeal_code",
        "requirements_usd", "funding_usd",
        F.when(F.col("requirements_usd") != 0,
               F.col("funding_usd") / F.col("requirements_usd")).alias("funding_coverage_pct"),
        (F.col("requirements_usd") - F.col("funding_usd")).alias("funding_gap_usd"))


def people_in_need(needs: DataFrame, years=YEARS) -> DataFrame:
    """One people-in-need figure per country-year from the coarsest level."""
    inn = F.col("population_status") == "INN"
    n = prefer_intersectoral(needs_rows(needs, years).filter(inn), _raw_flags(needs, inn, years))
    n = n.filter(F.col("population").isNotNull())
    order = F.struct(F.coalesce(F.col("admin_level"), F.lit(0)), -F.col("population"))
    return n.groupBy("iso3", F.col("year").cast("int").alias("year")).agg(
        F.min_by("population", order).cast("bigint").alias("people_in_need"))


def country_targets(needs: DataFrame, years=YEARS) -> DataFrame:
    """National people targeted per country-year, preferring cross-sector rows."""
    tgt = (F.col("population_status") == "TGT") & (F.col("admin_level") == 0)
    n = prefer_intersectoral(needs_rows(needs, years).filter(tgt), _raw_flags(needs, tgt, years))
    return n.groupBy("iso3", F.col("year").cast("int").alias("year")).agg(
        F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("target_beneficiaries"))


def country_b2b(hrp: DataFrame, targets: DataFrame) -> DataFrame:
    """People targeted per funding dollar where both are positive."""
    j = hrp.select("iso3", "year", "funding_usd").join(targets, ["iso3", "year"], "inner")
    j = j.filter((F.col("funding_usd") > 0) & (F.col("target_beneficiaries") > 0))
    return j.select(
        "iso3", "year", "target_beneficiaries", "funding_usd",
        (F.col("target_beneficiaries") / F.col("funding_usd")).alias("b2b_ratio"),
        F.lit(1).cast("int").alias("project_count"))


def b2b_threshold(b2b: DataFrame, q: float = 0.25) -> DataFrame:
    """Interpolated quantile of country-year B2B; 0 with no rows.

    The input has at most one row per country-year, a set bounded by the
    country code space and the year range, so an exact percentile is cheap.
    """
    return b2b.agg(F.coalesce(F.percentile("b2b_ratio", q), F.lit(0.0))
                   .alias("b2b_threshold"))


def sector_targets(needs: DataFrame, years=YEARS) -> DataFrame:
    """People targeted per country, year and cluster from national rows."""
    n = needs_rows(needs, years).filter(
        (F.col("population_status") == "TGT") & (F.col("admin_level") == 0)
        & ~F.coalesce(F.col("sector_code") == "Intersectoral", F.lit(False)))
    n = n.withColumn("cluster", F.try_element_at(sector_cluster_map(), F.col("sector_name")))
    n = n.filter(F.col("cluster").isNotNull())
    return n.groupBy("iso3", F.col("year").cast("int").alias("year"), "cluster").agg(
        F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("sector_target"))


def intersector_country_targets(needs: DataFrame, years=YEARS) -> DataFrame:
    """National cross-sector targets per country-year, without fallback."""
    n = needs_rows(needs, years).filter(
        (F.col("population_status") == "TGT") & (F.col("admin_level") == 0) & is_intersectoral())
    return n.groupBy("iso3", F.col("year").cast("int").alias("year")).agg(
        F.sum("population").cast("bigint").alias("country_tgt"))


def validate_funding(funding: DataFrame) -> DataFrame:
    """Typed funding rows with a ``reason`` (NULL when valid)."""
    f = funding.distinct().select(
        C.country_code("location_code").alias("location_code"), "location_name",
        C.strip_ws("appeal_code").alias("appeal_code"), "appeal_name",
        C.strip_ws("appeal_type").alias("appeal_type"), "requirements_usd",
        "funding_usd", "funding_pct", "reference_period_start",
        "reference_period_end",
        C.utc_year("reference_period_start").cast("int").alias("year"))
    reason = (F.when(~C.is_three_letters("location_code"), F.lit("location_code not three letters"))
              .when(F.col("reference_period_start").isNull(), F.lit("period start missing")))
    return f.withColumn("reason", reason)


def validate_needs(needs: DataFrame) -> DataFrame:
    """Typed needs rows with a ``reason`` (NULL when valid)."""
    n = needs.distinct().select(
        C.country_code("location_code").alias("location_code"), "location_name",
        "admin1_code", "admin2_code", "admin_level",
        C.strip_ws("sector_code").alias("sector_code"), "sector_name",
        C.strip_ws("population_status").alias("population_status"), "population",
        "reference_period_start",
        C.utc_year("reference_period_start").cast("int").alias("year"))
    reason = (F.when(~C.is_three_letters("location_code"), F.lit("location_code not three letters"))
              .when(F.col("reference_period_start").isNull(), F.lit("period start missing"))
              .when(F.col("population") < 0, F.lit("negative population")))
    return n.withColumn("reason", reason)
