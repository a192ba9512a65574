"""Plan coverage of crisis-months: which funded plans cover which crises,
which crises are overlooked, and the people affected per plan dollar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefgap.functions import columns as C
from reliefgap.operators.crises import YEARS

PLAN_COLUMNS = ["hrp_code", "hrp_name", "hrp_type_name", "hrp_locations", "hrp_year",
                "requirements", "funding", "percent_funding"]
IMPACT_VALUES = ["percent_affected_pop", "people_in_minimal", "people_in_stressed",
                 "people_in_moderate", "people_in_severe", "people_in_extreme"]
CONDITION_VALUES = IMPACT_VALUES[1:]
PLACEHOLDER_NAME = "Not specified"


def split_pipes(c) -> "F.Column":
    """Pipe-separated text to trimmed parts (a literal '|', not a regex)."""
    return F.transform(F.split(C.col(c), "[|]"), lambda x: C.strip_ws(x))


def expand_plan_years(plans: DataFrame, years=YEARS) -> DataFrame:
    """One row per plan and covered year, with its location codes as a list.

    A plan's rows should differ only in the requested year; where they
    differ in more, each field takes its first non-NULL value by year.
    """
    def first(c):
        return F.min_by(c, F.when(F.col(c).isNotNull(), F.struct("request_year", c))).alias(c)

    one = plans.groupBy("plan_id").agg(
        F.struct(*[first(c) for c in ("code", "plan_name", "years", "location_codes")]).alias("p"))
    parts = split_pipes("p.years")
    ys = F.array_distinct(F.transform(
        F.filter(parts, lambda x: x.rlike("^[0-9]+$")), lambda x: x.try_cast("int")))
    ys = F.filter(ys, lambda y: y.between(years[0], years[1]))
    locs = F.when(F.col("p.location_codes").isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(split_pipes("p.location_codes"), lambda x: x != ""))
    e = one.select("plan_id", C.strip_ws("p.code").alias("code"), F.col("p.plan_name").alias("plan_name"),
                   F.explode(ys).alias("year"), locs.alias("locations"))
    return e.select("plan_id", "code", "plan_name", F.col("year").cast("int").alias("year"), "locations")


def clean_plan_funding(pf: DataFrame, years=YEARS) -> DataFrame:
    """Per-country plan funding without placeholders, bad years or codes."""
    code = C.strip_ws("code")
    keep = (F.col("name").isNull() | (F.col("name") != PLACEHOLDER_NAME)) \
        & F.col("year").between(years[0], years[1]) & code.isNotNull() & (code != "")
    return pf.filter(keep).select(
        C.country_code("country_code").alias("country_code"), "plan_id",
        code.alias("hrp_code"), F.col("year").alias("hrp_year"), "name", "type_name",
        "requirements", "funding", "percent_funded")


def join_plan_funding(plan_years: DataFrame, funding: DataFrame) -> DataFrame:
    """Plan-years matched to their funding rows on (code, year)."""
    j = plan_years.join(funding.drop("plan_id"),
                        (plan_years["code"] == funding["hrp_code"]) & (plan_years["year"] == funding["hrp_year"]),
                        "inner")
    return j.select(
        "plan_id", "hrp_code", "hrp_year", "country_code",
        F.col("name").alias("hrp_name"), F.col("type_name").alias("hrp_type_name"),
        "locations", F.array_join("locations", " | ").alias("hrp_locations"),
        "requirements", "funding", F.col("percent_funded").alias("percent_funding"),
        F.coalesce(F.col("requirements") > 0, F.lit(False)).alias("hrp_funds_available"))


def with_crisis_key(crises: DataFrame) -> DataFrame:
    """Adds ``row_key`` (identity of the source row) and ``match_key``:
    (crisis_id, year, month), or the row itself when the id is NULL."""
    k = crises.withColumn("row_key", F.xxhash64(*[F.col(c) for c in crises.columns]))
    mk = F.when(F.col("crisis_id").isNotNull(), F.concat_ws(
        "\u0001", F.col("crisis_id"), F.coalesce(F.col("crisis_year").cast("string"), F.lit("")),
        F.coalesce(F.col("crisis_month").cast("string"), F.lit("")))).otherwise(
        F.concat(F.lit("#"), F.col("row_key").cast("string")))
    return k.withColumn("match_key", mk)


def covered_crises(crises: DataFrame, plan_funding: DataFrame) -> DataFrame:
    """Each crisis-month paired with every funded plan row covering it.

    An equi-join on (country, year) with a containment filter, so a plan
    listing a location twice still matches once.  The funded plan rows are
    a dimension of the plan catalogue; adaptive execution broadcasts them
    when their measured size allows, so the crisis side is not shuffled.
    """
    funded = plan_funding.filter(F.col("hrp_funds_available"))
    j = crises.join(funded,
                    (crises["iso3"] == funded["country_code"]) & (crises["crisis_year"] == funded["hrp_year"]),
                    "inner")
    j = j.filter(F.array_contains("locations", F.col("iso3")))
    return j.withColumns({"has_hrp": F.lit(True), "overlooked_crisis": F.lit(False)})


def overlooked_crises(crises: DataFrame, covered: DataFrame, match_year: bool = True) -> DataFrame:
    """Crisis-months that no covered row matches, flagged as overlooked.

    With ``match_year=False`` the match ignores year and month, so a crisis
    covered in any period is never overlooked.
    """
    if match_year:
        hit = covered.select("match_key").distinct()
        rows = crises.join(hit, "match_key", "left_anti")
    else:
        hit = covered.select("crisis_id").filter(F.col("crisis_id").isNotNull()).distinct()
        rows = crises.join(hit, "crisis_id", "left_anti")
    return rows.withColumns({"has_hrp": F.lit(False), "overlooked_crisis": F.lit(True)})


def with_row_ids(df: DataFrame, order_cols: list[str], name: str = "row_id",
                 partitions: int | None = None) -> DataFrame:
    """Number rows 1..n without gaps and without a single-partition window.

    Rows are hash-partitioned and sorted on ``order_cols`` so each
    partition's content and order are the same on every evaluation; each
    partition then gets a running offset from a table of per-partition
    counts (one row per partition).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = (df.repartition(n, *order_cols).sortWithinPartitions(*order_cols)
             .withColumn("__pid", F.spark_partition_id())
             .withColumn("__mid", F.monotonically_increasing_id()))
    counts = parts.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__cnt").over(w), F.lit(0))).drop("__cnt")
    j = parts.join(F.broadcast(offsets), "__pid")
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return j.withColumn(name, (F.col("__off") + local + 1).cast("bigint")).drop("__pid", "__mid", "__off")


def union_coverage(covered: DataFrame, overlooked: DataFrame) -> DataFrame:
    """Covered and overlooked rows in one table with a 1..n ``row_id``."""
    both = covered.unionByName(overlooked, allowMissingColumns=True)
    return with_row_ids(both, ["row_key", "hrp_code", "country_code", "plan_id"])


def carry_population(pop: DataFrame, targets=(2025, 2026)) -> DataFrame:
    """Copy the latest year's rows into each target year that is wholly absent.

    The latest year and the presence of each target year are scalar
    subqueries; no per-country fill happens.
    """
    p = pop.select("year", C.country_code("iso3").alias("iso3"), "population").distinct()
    latest = p.agg(F.max("year")).scalar()
    out = p
    for y in targets:
        present = p.agg(F.max(F.when(F.col("year") == y, F.lit(1)))).scalar()
        copies = (p.filter((F.col("year") == latest) & F.coalesce(present, F.lit(0)).eqNullSafe(0))
                  .withColumn("year", F.lit(y).cast("int")))
        out = out.unionByName(copies)
    return out


def month_label(c) -> "F.Column":
    """'YYYY-MM' from 'YYYY-MM' or a 'Jan2024'-style label; NULL if unreadable."""
    t = C.strip_ws(c)
    iso = F.try_to_timestamp(t, F.lit("yyyy-MM"))
    lab = F.try_to_timestamp(t, F.lit("MMMyyyy"))
    ts = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}$"), iso).otherwise(lab)
    return F.date_format(ts, "yyyy-MM")


def merge_impact(impact: DataFrame) -> DataFrame:
    """One row per (month, crisis): impact share from the latest 'impact'
    fetch, condition shares from the latest 'conditions' fetch; on equal
    fetch times the larger value wins per column."""
    rows = impact.withColumns({
        "year_month": month_label("year_month"),
        "crisis_id": C.strip_ws(F.coalesce("crisis_id", "crisis_code", "record_key"))})
    rows = rows.filter(F.col("year_month").isNotNull() & F.col("crisis_id").isNotNull()
                       & (F.col("crisis_id") != ""))

    def latest(value, kind):
        order = F.when(F.col("kind") == kind, F.struct(F.col("fetched_at"), F.col(value)))
        return F.max_by(F.col(value), order).alias(value)

    return rows.groupBy("year_month", "crisis_id").agg(
        latest("percent_affected_pop", "impact"),
        *[latest(v, "conditions") for v in CONDITION_VALUES])


def affected_population(rows: DataFrame, population: DataFrame, impact: DataFrame) -> DataFrame:
    """Population and impact shares per coverage row; people affected and
    plan dollars per affected person."""
    pop = population.select(F.col("year").alias("crisis_year"), "iso3", "population")
    j = rows.join(pop, ["crisis_year", "iso3"], "left")
    j = j.withColumn("__ym", C.year_month_text("crisis_year", "crisis_month"))
    imp = impact.withColumnRenamed("year_month", "__ym")
    j = j.join(imp, ["__ym", "crisis_id"], "left").drop("__ym")
    pct, popc = F.col("percent_affected_pop"), F.col("population")
    total = F.when(pct >= 100, popc.cast("double")).otherwise(pct / 100 * popc)
    j = j.withColumn("total_affected", total)
    return j.withColumn("b2b_ratio", F.when(F.col("total_affected") != 0,
                                            F.col("funding") / F.col("total_affected")))


def plan_affected(affected: DataFrame) -> DataFrame:
    """People affected per plan, country and month, and funding per person."""
    cov = affected.filter(F.col("has_hrp"))
    g = cov.groupBy("hrp_code", "iso3", "crisis_year", "crisis_month").agg(
        F.count(F.lit(1)).alias("crisis_count"),
        F.max(F.coalesce(F.col("percent_affected_pop") >= 100, F.lit(False))).alias("__all"),
        F.max("population").alias("__pop"),
        F.sum("total_affected").alias("__sum"),
        F.max("funding").alias("funding"))
    total = F.when(F.col("__all"), F.col("__pop").cast("double")).otherwise(F.col("__sum"))
    g = g.withColumn("total_affected", total)
    return g.select("hrp_code", "iso3", "crisis_year", "crisis_month", "crisis_count",
                    "total_affected", "funding",
                    F.when(F.col("total_affected") != 0, F.col("funding") / F.col("total_affected"))
                    .alias("funding_per_affected"))


def crises_by_plan(union: DataFrame, plan_funding: DataFrame) -> DataFrame:
    """Crises under each plan-year with funding per covered crisis, and the
    overlooked crises per year."""
    cov = union.filter(F.col("has_hrp") & F.col("crisis_id").isNotNull()) \
        .select("hrp_code", "hrp_year", "crisis_id").distinct()
    counts = cov.groupBy("hrp_code", "hrp_year").agg(F.count(F.lit(1)).alias("covered_crisis_count"))
    money = plan_funding.filter(F.col("hrp_funds_available")).groupBy("hrp_code", "hrp_year").agg(
        F.sum("funding").alias("__f"))
    c = cov.join(counts, ["hrp_code", "hrp_year"]).join(money, ["hrp_code", "hrp_year"], "left")
    covered = c.select(F.lit("covered").alias("status"), "hrp_code", "hrp_year", "crisis_id",
                       F.col("hrp_year").alias("crisis_year"), "covered_crisis_count",
                       (F.col("__f") / F.col("covered_crisis_count")).alias("funding_per_crisis"))
    over = (union.filter(F.col("overlooked_crisis") & F.col("crisis_id").isNotNull())
            .select("crisis_id", "crisis_year").distinct()
            .select(F.lit("overlooked").alias("status"), F.lit(None).cast("string").alias("hrp_code"),
                    F.lit(None).cast("int").alias("hrp_year"), "crisis_id", "crisis_year",
                    F.lit(None).cast("bigint").alias("covered_crisis_count"),
                    F.lit(None).cast("double").alias("funding_per_crisis")))
    return covered.unionByName(over)


def coverage_checks(merged: DataFrame) -> DataFrame:
    """One row per check with failing and total row counts (one pass)."""
    cov, over = F.col("has_hrp"), F.col("overlooked_crisis")
    code = F.col("hrp_code")
    checks = [
        ("flags_opposite", F.count_if(F.col("has_hrp").eqNullSafe(F.col("overlooked_crisis"))), F.count(F.lit(1))),
        ("covered_has_code", F.count_if(cov & (code.isNull() | (code == ""))), F.count_if(cov)),
        ("covered_has_requirements", F.count_if(cov & F.col("requirements").isNull()), F.count_if(cov)),
        ("overlooked_no_code", F.count_if(over & code.isNotNull()), F.count_if(over)),
        ("no_placeholder_name", F.count_if(F.coalesce(F.col("hrp_name") == PLACEHOLDER_NAME, F.lit(False))),
         F.count(F.lit(1))),
        ("funding_null", F.count_if(cov & F.col("funding").isNull()), F.count_if(cov)),
        ("population_matched", F.count_if(F.col("population").isNull()), F.count(F.lit(1))),
        ("impact_matched", F.count_if(F.col("percent_affected_pop").isNull()), F.count(F.lit(1))),
    ]
    aggs = []
    for i, (_, fail, tot) in enumerate(checks):
        aggs += [fail.cast("bigint").alias(f"f{i}"), tot.cast("bigint").alias(f"t{i}")]
    one = merged.agg(*aggs)
    items = F.array(*[F.struct(F.lit(name).alias("check"), F.col(f"f{i}").alias("failing"),
                               F.col(f"t{i}").alias("total")) for i, (name, _, _) in enumerate(checks)])
    return one.select(F.inline(items))
