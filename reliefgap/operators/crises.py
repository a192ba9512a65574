"""Crisis severity feed: normalisation, filtering and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgap.functions import columns as C

YEARS = (2022, 2026)

# Severity classes by upper bound of the index, lowest first.
SEVERITY_CLASSES = [(1, "Very Low"), (2, "Low"), (3, "Medium"), (4, "High")]
TOP_CLASS = "Very High"
CLASS_NAMES = ["Very Low", "Low", "Medium", "High", "Very High"]


def severity_class(index) -> "F.Column":
    """Class of a numeric severity index; NULL gives 'Unknown'."""
    index = C.col(index)
    expr = F.when(index.isNull(), F.lit("Unknown"))
    for bound, name in SEVERITY_CLASSES:
        expr = expr.when(index < bound, F.lit(name))
    return expr.otherwise(F.lit(TOP_CLASS))


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Distinct feed rows with unwrapped codes and a resolved year and month.

    Adds ``iso3_n`` (first array element, trimmed, upper-cased),
    ``country_n`` and ``year_n``/``month_n`` (from the columns, else from
    ``filter_date``).
    """
    fy, fm = C.date_text_parts("filter_date")
    return (feed.distinct()
            .withColumn("iso3_n", C.crisis_code("iso3"))
            .withColumn("country_n", C.json_first("country"))
            .withColumn("year_n", F.coalesce(F.col("year"), fy))
            .withColumn("month_n", F.coalesce(F.col("month"), fm)))


def in_years(c, years=YEARS):
    return C.col(c).between(years[0], years[1])


def crisis_filter(feed: DataFrame, years=YEARS) -> DataFrame:
    """Country-level, individual crisis-months with a severity score."""
    n = normalize_feed(feed)
    kept = n.filter(
        in_years("year_n", years)
        & (F.lower(C.strip_ws("regional_or_country")) == "country")
        & (C.strip_ws("individual_aggregated") == "Individual")
        & F.col("inform_severity_index").isNotNull())
    return kept.select(
        "crisis_id",
        F.col("iso3_n").alias("iso3"),
        F.col("country_n").alias("country_name"),
        "crisis_name",
        F.col("year_n").cast("int").alias("year"),
        F.col("month_n").cast("int").alias("month"),
        F.col("inform_severity_index").alias("acaps_severity"),
        F.col("inform_severity_category").alias("severity_class"))


def crisis_months(feed: DataFrame, years=YEARS) -> DataFrame:
    """Crisis-months for plan matching: normalised, years only, no other filter."""
    n = normalize_feed(feed)
    return n.filter(in_years("year_n", years)).select(
        "crisis_id",
        F.col("year_n").cast("int").alias("crisis_year"),
        F.col("month_n").cast("int").alias("crisis_month"),
        F.col("iso3_n").alias("iso3"),
        F.col("country_n").alias("country"),
        "crisis_name",
        "inform_severity_index",
        "people_in_need")


def severity_classify(feed: DataFrame) -> DataFrame:
    """Derived severity class per distinct feed row and agreement with the
    published category."""
    d = feed.distinct().withColumn("derived_class", severity_class("inform_severity_index"))
    cat = C.strip_ws("inform_severity_category")
    return d.select(
        "crisis_id", "year", "month",
        F.col("inform_severity_index").alias("acaps_severity"),
        "derived_class",
        F.when(cat.isNotNull(), F.lower(cat) == F.lower(F.col("derived_class")))
        .alias("agrees"))


def validate_feed(feed: DataFrame) -> DataFrame:
    """Typed crisis rows with a ``reason`` column: NULL for valid rows,
    otherwise the first rule the row breaks."""
    n = normalize_feed(feed).withColumn("crisis_id_t", C.strip_ws("crisis_id"))
    sev = F.col("inform_severity_index")
    reason = (F.when(F.coalesce(F.length("crisis_id_t"), F.lit(0)) == 0, F.lit("crisis_id missing"))
              .when(~C.is_three_letters("iso3_n"), F.lit("iso3 not three letters"))
              .when(F.col("year_n").isNull() | F.col("month_n").isNull(), F.lit("year or month missing"))
              .when(~F.col("month_n").between(1, 12), F.lit("month out of range"))
              .when(sev.isNotNull() & ~sev.between(0.5, 5.0), F.lit("severity out of range")))
    return n.select(
        F.col("crisis_id_t").alias("crisis_id"),
        F.col("iso3_n").alias("iso3"),
        F.col("country_n").alias("country_name"),
        "crisis_name",
        F.col("year_n").cast("int").alias("year"),
        F.col("month_n").cast("int").alias("month"),
        sev.alias("acaps_severity"),
        C.strip_ws("inform_severity_category").alias("severity_class"),
        F.col("people_in_need").alias("people_in_need_score"),
        C.strip_ws("regional_or_country").alias("scope"),
        C.strip_ws("individual_aggregated").alias("level"),
        C.json_string_array("connected_crises").alias("connected_crises"),
        C.json_string_array("drivers").alias("drivers"),
        "published_at",
        reason.alias("reason"))


def crisis_countries(feed: DataFrame) -> DataFrame:
    """Distinct three-letter country codes named by crisis ids."""
    cid = C.strip_ws("crisis_id")
    code = F.upper(F.when(F.instr(cid, "-") > 0, F.substring_index(cid, "-", 1))
                   .otherwise(F.substring(cid, 1, 3)))
    return (feed.filter(F.col("crisis_id").isNotNull())
            .select(code.alias("iso3"))
            .filter(C.is_three_letters("iso3"))
            .distinct())
