"""Data-quality reports as tables: one pass of conditional counts each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgap.functions import columns as C
from reliefgap.operators.crises import CLASS_NAMES, severity_class

# Checks judged by share (passed when failing / total < 0.10); the others
# pass only with no failing row.
SHARE_CHECKS = ("severity_null", "class_mismatch")


def unpivot_checks(one_row: DataFrame, names: list[str]) -> DataFrame:
    items = F.array(*[F.struct(F.lit(n).alias("check"), F.col(f"f_{n}").alias("failing"),
                               F.col("__total").alias("total")) for n in names])
    return one_row.select(F.inline(items))


def audit_crisis_values(feed: DataFrame) -> DataFrame:
    rows = feed.distinct()
    iso3 = C.crisis_code("iso3")
    country = C.json_first("country")
    scope = F.lower(C.strip_ws("regional_or_country"))
    sev = F.col("inform_severity_index")
    cat = F.col("inform_severity_category")
    iso_arr = F.when(C.strip_ws("iso3").startswith("["), F.from_json(C.strip_ws("iso3"), C.ARRAY_OF_STRINGS))
    links = F.col("connected_crises")
    brackets = iso3.rlike(r"[\[\]]") | country.rlike(r"[\[\]]")
    checks = {
        "id_missing": F.col("crisis_id").isNull() | (C.strip_ws("crisis_id") == ""),
        "iso3_format": ~iso3.rlike(C.THREE_LETTERS),
        "stray_brackets": brackets,
        "scope_invalid": ~scope.isin("country", "regional"),
        "scope_count": (scope == "country") & iso_arr.isNotNull() & (F.size(iso_arr) != 1),
        "severity_range": ~sev.between(0.5, 5.0),
        "severity_null": sev.isNull(),
        "class_invalid": ~cat.isin(*CLASS_NAMES),
        "class_mismatch": cat.isNotNull() & sev.isNotNull() & (cat != severity_class(sev)),
        "class_without_score": cat.isNotNull() & sev.isNull(),
        "links_invalid": links.isNotNull() & C.json_string_array(links).isNull(),
    }
    one = rows.agg(F.count(F.lit(1)).alias("__total"),
                   *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"f_{n}") for n, cond in checks.items()])
    out = unpivot_checks(one, list(checks))
    share = F.col("failing") / F.col("total")
    passed = F.when(F.col("check").isin(*SHARE_CHECKS), F.coalesce(share < 0.10, F.lit(True))) \
        .otherwise(F.col("failing") == 0)
    return out.withColumn("passed", passed)


def audit_crisis_keys(months: DataFrame) -> DataFrame:
    rows = months.filter(F.col("crisis_id").isNotNull())
    dup = (rows.groupBy("crisis_id", "crisis_year", "crisis_month").count()
           .agg(F.count_if(F.col("count") > 1).alias("duplicate_keys")))
    multi = (rows.filter(F.col("iso3").isNotNull()).groupBy("crisis_id")
             .agg(F.count_distinct("iso3").alias("n"))
             .agg(F.count_if(F.col("n") > 1).alias("multi_country_crises")))
    crowd = (rows.groupBy("iso3", "crisis_year", "crisis_month").agg(F.count_distinct("crisis_id").alias("n"))
             .agg(F.count_if(F.col("n") > 8).alias("country_months_over_8"),
                  F.count_if(F.col("n") > 30).alias("country_months_over_30")))
    return dup.select(
        F.col("duplicate_keys").cast("bigint").alias("duplicate_keys"),
        multi.select("multi_country_crises").scalar().cast("bigint").alias("multi_country_crises"),
        crowd.select("country_months_over_8").scalar().cast("bigint").alias("country_months_over_8"),
        crowd.select("country_months_over_30").scalar().cast("bigint").alias("country_months_over_30"))


def coverage_matrix(months: DataFrame) -> DataFrame:
    cells = [F.count_if(F.col("crisis_month") == m).cast("bigint").alias(f"m{m:02d}") for m in range(1, 13)]
    g = months.groupBy("crisis_year").agg(*cells, F.count_distinct("iso3").cast("bigint").alias("countries"))
    empty = sum(F.when(F.col(f"m{m:02d}") == 0, F.lit(1)).otherwise(F.lit(0)) for m in range(1, 13))
    return g.select("crisis_year", *[f"m{m:02d}" for m in range(1, 13)],
                    empty.cast("int").alias("empty_months"), "countries")


def crisis_drivers(feed: DataFrame) -> DataFrame:
    rows = feed.distinct().withColumn("__d", C.json_string_array("drivers"))
    has = F.coalesce(F.size("__d") > 0, F.lit(False))
    share = rows.agg((F.count_if(has) / F.count(F.lit(1))).alias("s")).scalar()
    cats = rows.filter(has).select(F.explode(F.array_distinct("__d")).alias("category"))
    return (cats.filter(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("share_with_drivers", share.cast("double")))


def profile(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Counts, ranges, mean, deviation and quartiles of numeric columns, and
    value frequencies of categorical ones, as (column, stat, value) rows.

    Quartiles use Spark's exact ``percentile``; the profiled table (the
    crisis summary) is bounded by countries x months x the rank cap.
    """
    stats = []
    for c in numeric:
        x = F.col(c).cast("double")
        stats += [("count", F.count(x)), ("distinct", F.count_distinct(x)), ("min", F.min(x)),
                  ("max", F.max(x)), ("mean", F.avg(x)), ("stddev", F.stddev_samp(x)),
                  ("p25", F.percentile(x, 0.25)), ("p50", F.percentile(x, 0.5)),
                  ("p75", F.percentile(x, 0.75))]
    aggs, items = [], []
    i = 0
    for c in numeric:
        for name, _ in stats[i:i + 9]:
            items.append((c, name, f"s{i}"))
            i += 1
    aggs = [expr.cast("double").alias(f"s{j}") for j, (_, expr) in enumerate(stats)]
    aggs.append(F.count(F.lit(1)).cast("double").alias("__rows"))
    one = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(s).alias("stat"), F.col(a).alias("value"))
                    for c, s, a in items],
                  F.struct(F.lit("*").alias("column"), F.lit("rows").alias("stat"), F.col("__rows").alias("value")))
    out = one.select(F.inline(arr))
    for c in categorical:
        freq = df.groupBy(F.coalesce(F.col(c).cast("string"), F.lit("NULL")).alias("v")).count()
        out = out.unionByName(freq.select(F.lit(c).alias("column"), F.concat(F.lit("freq:"), F.col("v")).alias("stat"),
                                          F.col("count").cast("double").alias("value")))
    return out
