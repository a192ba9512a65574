"""Views the map, dashboards and reports read from the crisis summary.

The summary holds at most eight crises per country-month, so the
snapshot and everything derived from it are bounded by the number of
countries; the global orderings below run over country-level rows only.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefgap.functions import columns as C

SNAPSHOT_COLUMNS = [
    "iso3", "crisis_id", "year", "month", "crisis_name", "acaps_severity",
    "funding_state", "people_in_need", "funding_usd", "funding_gap_usd",
    "coverage_ratio", "oversight_score", "crisis_rank",
]

# Fields of each nested crisis, in order.
NESTED_FIELDS = [
    "crisis_id", "crisis_name", "acaps_severity", "severity_class", "has_hrp",
    "appeal_type", "funding_state", "people_in_need", "target_beneficiaries",
    "requirements_usd", "funding_usd", "funding_gap_usd", "funding_coverage_pct",
    "coverage_ratio", "oversight_score", "b2b_ratio", "crisis_rank",
]


def check_period(year: int, month: int | None = None, iso3: str | None = None) -> None:
    """Reject years outside 2022-2026, months outside 1-12 and codes that are
    not three letters."""
    if not isinstance(year, int) or not 2022 <= year <= 2026:
        raise ValueError(f"year must be 2022-2026, got {year!r}")
    if month is not None and (not isinstance(month, int) or not 1 <= month <= 12):
        raise ValueError(f"month must be 1-12, got {month!r}")
    if iso3 is not None and not re.fullmatch(r"[A-Za-z]{3}", str(iso3)):
        raise ValueError(f"country code must be three letters, got {iso3!r}")


def slice_period(summary: DataFrame, year: int, month: int | None = None,
                 iso3: str | None = None) -> DataFrame:
    """Summary rows of one year (and month or country when given).

    The summary is stored partitioned by year, so the year filter prunes
    partitions at the scan.
    """
    check_period(year, month, iso3)
    cond = F.col("year") == year
    if month is not None:
        cond = cond & (F.col("month") == month)
    if iso3 is not None:
        cond = cond & (F.col("iso3") == iso3.upper())
    return summary.filter(cond)


def latest_snapshot(summary: DataFrame, year: int = 2024, month: int | None = None,
                    iso3: str | None = None) -> DataFrame:
    """Each crisis's row from its latest month of the period (all columns).

    A grouped ``max_by`` keeps this a hash aggregate with map-side
    combining rather than a sorted window.  Ranks are carried, not
    recomputed.
    """
    rows = slice_period(summary, year, month, iso3).filter(
        F.col("crisis_id").isNotNull() & (F.col("crisis_id") != ""))
    cols = [c for c in rows.columns]
    order = F.struct(F.col("month"), -F.col("crisis_rank"), F.col("crisis_name"))
    g = rows.groupBy("iso3", "crisis_id").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in cols if c not in ("iso3", "crisis_id")]),
                 order).alias("r"))
    return g.select("iso3", "crisis_id", "r.*").select(*cols)


def positioned(df: DataFrame, k: int | None, order) -> DataFrame:
    """Rows in ``order`` with ``position`` 1..n, keeping the first ``k``.

    With ``k`` the plan is a top-k (``TakeOrderedAndProject``); the
    numbering then runs over at most ``k`` rows.
    """
    if k is not None:
        df = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return df.withColumn("position", F.row_number().over(w))


def country_metrics(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("iso3").agg(
        F.avg(F.coalesce("acaps_severity", F.lit(0.0))).alias("severity"),
        F.avg(F.coalesce("oversight_score", F.lit(0.0))).alias("oversight_score"),
        C.clip(1 - F.avg(F.coalesce("coverage_ratio", F.lit(1.0))), 0.0, 1.0).alias("funding_gap"))


def country_totals(snapshot: DataFrame) -> DataFrame:
    """Counts and country-level maxima (the figures repeat on each crisis row)."""
    return snapshot.groupBy("iso3").agg(
        F.count(F.lit(1)).alias("crisis_count"),
        F.greatest(F.max(F.coalesce("funding_usd", F.lit(0.0))), F.lit(0.0)).alias("total_funding"),
        F.greatest(F.max(F.coalesce("people_in_need", F.lit(0))), F.lit(0)).cast("bigint")
        .alias("total_people_in_need"))


def global_kpis(snapshot: DataFrame, dedupe: bool = True) -> DataFrame:
    """Headline figures; with ``dedupe`` each country-year amount counts once."""
    per = snapshot.groupBy("iso3", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.coalesce("people_in_need", F.lit(0))).alias("pin_max"),
        F.max(F.coalesce("funding_gap_usd", F.lit(0.0))).alias("gap_max"),
        F.sum(F.coalesce("people_in_need", F.lit(0))).alias("pin_sum"),
        F.sum(F.coalesce("funding_gap_usd", F.lit(0.0))).alias("gap_sum"),
        F.sum(F.coalesce("oversight_score", F.lit(0.0))).alias("ov_sum"))
    pin, gap = ("pin_max", "gap_max") if dedupe else ("pin_sum", "gap_sum")
    return per.agg(
        F.count_distinct("iso3").alias("total_countries"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("active_crises"),
        F.coalesce(F.sum(pin), F.lit(0)).cast("bigint").alias("total_people_in_need"),
        F.coalesce(F.sum(gap), F.lit(0.0)).cast("double").alias("total_gap"),
        F.coalesce(F.sum("ov_sum") / F.sum("n"), F.lit(0.0)).alias("avg_oversight"))


def funding_report(summary: DataFrame, year: int = 2024, dedupe: bool = True) -> DataFrame:
    """Per-country funding, gap, requested and percent covered for a year.

    With ``dedupe`` each country-year is taken once from one of its rows,
    since the country figures repeat on every crisis row; without it the
    amounts are summed over the crisis rows.
    """
    check_period(year)
    rows = summary.filter((F.col("year") == year) & F.col("iso3").isNotNull()
                          & F.col("country_name").isNotNull() & (F.col("country_name") != ""))
    if dedupe:
        one = rows.groupBy("iso3").agg(F.min_by(
            F.struct("country_name", "funding_usd", "funding_gap_usd", "requirements_usd"),
            F.struct("country_name", "month", "crisis_rank")).alias("r"))
    else:
        funding = F.coalesce(F.col("funding_usd"), F.lit(0.0))
        gap_row = F.when(F.coalesce(F.col("funding_gap_usd"), F.lit(0.0)) == 0,
                         F.coalesce(F.col("requirements_usd"), F.lit(0.0)) - funding).otherwise(F.col("funding_gap_usd"))
        sums = rows.groupBy("iso3").agg(F.min("country_name").alias("country_name"),
                                        F.sum(funding).alias("f"), F.sum(gap_row).alias("g"))
        # requirements carried as funding + gap, so the gap fallback below keeps the summed gap
        one = sums.select("iso3", F.struct(
            F.col("country_name"), F.col("f").alias("funding_usd"), F.col("g").alias("funding_gap_usd"),
            (F.col("f") + F.col("g")).alias("requirements_usd")).alias("r"))
    funding = F.coalesce(F.col("r.funding_usd"), F.lit(0.0))
    gap0 = F.col("r.funding_gap_usd")
    gap = F.when(gap0.isNull() | (gap0 == 0),
                 F.coalesce(F.col("r.requirements_usd"), F.lit(0.0)) - funding).otherwise(gap0)
    out = one.select("iso3", F.col("r.country_name").alias("country_name"),
                     funding.alias("funding"), gap.alias("gap"))
    out = out.withColumn("requested", F.col("funding") + F.col("gap"))
    return out.withColumn(
        "percent_covered",
        F.when(F.col("requested") > 0, F.col("funding") / F.col("requested") * 100).otherwise(F.lit(0.0)))


def overlooked_rank(snapshot: DataFrame) -> DataFrame:
    per = snapshot.groupBy("iso3").agg(
        F.avg(F.coalesce("oversight_score", F.lit(0.0))).alias("avg_oversight"))
    w = Window.orderBy(F.col("avg_oversight").desc(), F.col("iso3").asc_nulls_last())
    return (per.withColumn("rank", F.row_number().over(w))
            .withColumn("total", F.count(F.lit(1)).over(Window.partitionBy()).cast("int")))


def top_overlooked(snapshot: DataFrame, k: int = 10) -> DataFrame:
    rows = snapshot.filter(F.col("oversight_score").isNotNull())
    order = [F.col("oversight_score").desc(), F.col("iso3").asc_nulls_last(),
             F.col("crisis_id").asc_nulls_last()]
    return positioned(rows, k, order).select(
        "position", "iso3", "crisis_id", "crisis_name", "acaps_severity",
        "oversight_score", "funding_state")


def top_crisis_gaps(snapshot: DataFrame, k: int = 6) -> DataFrame:
    rows = snapshot.filter(F.col("funding_gap_usd").isNotNull())
    order = [F.col("funding_gap_usd").desc(), F.col("iso3").asc_nulls_last(),
             F.col("crisis_name").asc_nulls_last(), F.col("crisis_id").asc_nulls_last()]
    trend = F.round(F.coalesce("acaps_severity", F.lit(0.0)) / 5 * 100).cast("int")
    return positioned(rows, k, order).select(
        "position", "iso3", "country_name", F.col("crisis_name").alias("label"),
        "funding_gap_usd", trend.alias("trend"))


def top_funding_gaps(report: DataFrame, k: int = 5) -> DataFrame:
    rows = report.filter(F.col("gap") > 0)
    order = [F.col("gap").desc(), F.col("iso3").asc_nulls_last()]
    line = F.concat(F.lit("- "), F.col("country_name"), F.lit(": $"), C.grouped("gap", 2),
                    F.lit(" shortfall"))
    return positioned(rows, k, order).select("position", "iso3", "country_name", "gap",
                                             line.alias("line"))


def severity_need_points(snapshot: DataFrame) -> DataFrame:
    pts = snapshot.select(
        "iso3", "crisis_id", "country_name",
        F.coalesce("acaps_severity", F.lit(0.0)).alias("severity"),
        F.coalesce("people_in_need", F.lit(0)).cast("bigint").alias("need"),
        F.coalesce("funding_gap_usd", F.lit(0.0)).alias("gap"))
    return pts.filter((F.col("severity") > 0) & (F.col("need") > 0))


def countries_by_need(totals: DataFrame) -> DataFrame:
    order = [F.col("total_people_in_need").desc(), F.col("iso3").asc_nulls_last()]
    return positioned(totals, None, order).select("position", "iso3", "total_people_in_need")


def lowest_coverage(snapshot: DataFrame, k: int = 10) -> DataFrame:
    rows = snapshot.filter(F.col("coverage_ratio").isNotNull())
    order = [F.col("coverage_ratio").asc(), F.col("iso3").asc_nulls_last(),
             F.col("crisis_id").asc_nulls_last()]
    return positioned(rows, k, order).select("position", "iso3", "crisis_id", "crisis_name",
                                             "coverage_ratio")


def countries_many_crises(snapshot: DataFrame, more_than: int = 5) -> DataFrame:
    return (snapshot.groupBy("iso3").agg(F.count(F.lit(1)).alias("crisis_count"))
            .filter(F.col("crisis_count") > more_than))


def nest_crises(snapshot: DataFrame) -> DataFrame:
    """One row per country with its crises as an array of structs ordered
    by rank (NULL or 0 last); coverage shown as a percent to 1 decimal."""
    pct = F.format_number(F.coalesce("funding_coverage_pct", F.lit(0.0)) * 100, 1)
    fields = [F.col(c) if c != "funding_coverage_pct"
              else F.regexp_replace(pct, ",", "").cast("double").alias(c)
              for c in NESTED_FIELDS]
    rank_key = F.when(F.coalesce("crisis_rank", F.lit(0)) == 0, F.lit(1 << 30)).otherwise(F.col("crisis_rank"))
    item = F.struct(rank_key.alias("_k"), F.col("crisis_id").alias("_id"), *fields)
    g = snapshot.groupBy("iso3").agg(
        F.min(F.when(F.col("country_name") != "", F.col("country_name"))).alias("country_name"),
        F.max("lat").alias("lat"),
        F.max("lng").alias("lng"),
        F.array_sort(F.collect_list(item)).alias("items"))
    crises = F.transform("items", lambda s: F.struct(*[s[c].alias(c) for c in NESTED_FIELDS]))
    return g.select("iso3", F.coalesce("country_name", "iso3").alias("country_name"),
                    "lat", "lng", crises.alias("crises"))


def leaderboard(df: DataFrame, metric: str, k: int = 10, key: list[str] | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``metric`` (NULL excluded), ties by the
    ``key`` columns, with ``position`` 1..k; a top-k, not a full sort."""
    key = key or []
    order = [F.col(metric).desc()] + [F.col(c).asc_nulls_last() for c in key]
    return positioned(df.filter(F.col(metric).isNotNull()), k, order)
