"""Crisis summary: funding state, oversight score, ranking and centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefgap.functions import columns as C

RANK_CAP = 8

SUMMARY_COLUMNS = [
    "iso3", "country_name", "lat", "lng", "year", "month", "year_month",
    "crisis_id", "crisis_name", "acaps_severity", "severity_class", "has_hrp",
    "appeal_type", "appeal_code", "funding_state", "people_in_need",
    "target_beneficiaries", "requirements_usd", "funding_usd",
    "funding_gap_usd", "funding_coverage_pct", "coverage_ratio",
    "oversight_score", "b2b_ratio", "project_count", "crisis_rank",
]

STATE_COLUMNS = [
    "crisis_id", "iso3", "year", "month", "acaps_severity", "has_hrp",
    "appeal_type", "appeal_code", "requirements_usd", "funding_usd",
    "funding_gap_usd", "funding_coverage_pct", "people_in_need",
    "target_beneficiaries", "b2b_ratio", "project_count", "funding_state",
    "coverage_ratio", "oversight_score",
]


def join_crisis_facts(crises: DataFrame, hrp: DataFrame, need: DataFrame,
                      b2b: DataFrame) -> DataFrame:
    """Left-join country-year facts onto crisis-months and fill the gaps.

    The three fact tables hold one row per country-year after map-side
    aggregation.  No broadcast is forced: adaptive execution measures them
    after their aggregation stage and broadcasts them when they are under
    the broadcast threshold (so the crisis table is not shuffled), and
    falls back to a shuffle join when dirty codes make them large.
    """
    keys = ["iso3", "year"]
    j = (crises
         .join(hrp, keys, "left")
         .join(need, keys, "left")
         .join(b2b.select(*keys, "target_beneficiaries", "b2b_ratio", "project_count"), keys, "left"))
    return j.withColumns({
        "has_hrp": F.coalesce("has_hrp", F.lit(False)),
        "requirements_usd": F.coalesce("requirements_usd", F.lit(0.0)),
        "funding_usd": F.coalesce("funding_usd", F.lit(0.0)),
        "funding_gap_usd": F.coalesce("funding_gap_usd", F.lit(0.0)),
        "funding_coverage_pct": F.coalesce("funding_coverage_pct", F.lit(0.0)),
        "target_beneficiaries": F.coalesce("target_beneficiaries", F.lit(0)).cast("bigint"),
        "b2b_ratio": F.coalesce("b2b_ratio", F.lit(0.0)),
        "project_count": F.coalesce("project_count", F.lit(0)).cast("int"),
    })


def funding_state(threshold) -> "F.Column":
    """First match wins: NO_HRP, UNDERFUNDED, INEFFICIENT, ADEQUATE."""
    return (F.when(~F.col("has_hrp"), F.lit("NO_HRP"))
            .when(F.col("funding_coverage_pct").isNull() | (F.col("funding_coverage_pct") < 0.5),
                  F.lit("UNDERFUNDED"))
            .when((threshold > 0) & (F.col("b2b_ratio") < threshold), F.lit("INEFFICIENT"))
            .otherwise(F.lit("ADEQUATE")))


def score_oversight(df: DataFrame) -> DataFrame:
    """coverage_ratio = targeted / in need clipped to [0, 1] (0 unless need > 0);
    oversight_score = severity x (1 - coverage_ratio)."""
    need = F.col("people_in_need")
    cov = F.when(need > 0, C.clip(F.col("target_beneficiaries") / need, 0.0, 1.0)).otherwise(F.lit(0.0))
    return (df.withColumn("coverage_ratio", cov)
            .withColumn("oversight_score", F.col("acaps_severity") * (1 - F.col("coverage_ratio"))))


def classify(df: DataFrame, threshold_df: DataFrame) -> DataFrame:
    """Funding state with the B2B threshold taken as a scalar subquery."""
    threshold = threshold_df.select("b2b_threshold").scalar()
    return score_oversight(df.withColumn("funding_state", funding_state(threshold)))


def rank_crises(df: DataFrame, cap: int = RANK_CAP) -> DataFrame:
    """Number crises per country-month by severity and keep the first ``cap``.

    Ties go to the smaller crisis id (NULL last), then the crisis name and
    the remaining columns so that the numbering is deterministic.  Spark
    plans the filter as a per-partition group limit before the window.
    """
    df = df.filter(F.col("month").isNotNull())
    extra = [F.col(c).asc_nulls_last() for c in ("country_name", "appeal_code", "oversight_score")
             if c in df.columns]
    w = Window.partitionBy("iso3", "year", "month").orderBy(
        F.col("acaps_severity").desc_nulls_last(), F.col("crisis_id").asc_nulls_last(),
        F.col("crisis_name").asc_nulls_last(), *extra)
    return (df.withColumn("crisis_rank", F.row_number().over(w))
            .filter(F.col("crisis_rank") <= cap)
            .withColumn("year_month", C.year_month_text("year", "month")))


def centroid_lookup(geo: DataFrame) -> DataFrame:
    """One centroid per exact iso3 among rows with a non-NULL centroid."""
    g = geo.filter(F.col("centroid_lat").isNotNull() & F.col("centroid_lng").isNotNull())
    return g.groupBy("iso3").agg(
        F.min_by(F.struct("centroid_lat", "centroid_lng"),
                 F.struct("name", "centroid_lat", "centroid_lng")).alias("c")
    ).select("iso3", F.col("c.centroid_lat").alias("lat"), F.col("c.centroid_lng").alias("lng"))


def crisis_centroids(crises: DataFrame, geo: DataFrame) -> DataFrame:
    """Map position of every country with filtered crises; (0, 0) if unknown."""
    codes = crises.select("iso3").filter(F.col("iso3").isNotNull()).distinct()
    j = codes.join(centroid_lookup(geo), "iso3", "left")
    return j.select(
        "iso3",
        F.coalesce("lat", F.lit(0.0)).alias("lat"),
        F.coalesce("lng", F.lit(0.0)).alias("lng"),
        F.col("lat").isNotNull().alias("known"))


def attach_centroids(df: DataFrame, geo: DataFrame) -> DataFrame:
    """lat/lng by iso3 from the centroid dimension; (0, 0) when absent.

    The dimension has one row per code; adaptive execution broadcasts it
    after measuring it."""
    j = df.join(centroid_lookup(geo), "iso3", "left")
    return j.withColumns({"lat": F.coalesce("lat", F.lit(0.0)),
                          "lng": F.coalesce("lng", F.lit(0.0))})
