"""Plans and projects: flattening, budget shares, beneficiary allocation,
efficiency, z-scores, percentiles, anomaly scores and text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgap.functions import columns as C
from reliefgap.operators import forest, ranking
from reliefgap.session import checkpoint

NAME_LEN, TEXT_LEN, LEGACY_NAME_LEN, BLOB_LEN = 300, 500, 200, 2000
EFFICIENCY_FEATURES = ["b2b_ratio", "cost_per_beneficiary", "budget_zscore", "budget_revision_ratio"]


def flatten_plans(plans: DataFrame) -> DataFrame:
    """One row per plan and requested year with its resolved country."""
    p = plans.distinct()
    first = F.get(F.col("locations"), 0)
    code = first.getField("iso3")
    has_code = first.isNotNull() & code.isNotNull() & (code != "")
    name = F.col("plan_version.name")
    before_year = F.regexp_extract(name, r"(?s)^(.*?)[0-9]{4}", 1)
    from_name = F.regexp_replace(before_year, r"[ :-]+$", "")
    return p.select(
        "plan_id", F.col("request_year").alias("year"),
        F.when(has_code, F.upper(code)).alias("iso3"),
        F.when(has_code, first.getField("name")).otherwise(from_name).alias("country_name"),
        name.alias("name"), F.col("plan_version.id").alias("version_id"),
        F.col("revised_requirements").alias("requirements"),
        F.col("total_funding").alias("funding"), "categories")


def row_keys(projects: DataFrame) -> DataFrame:
    return projects.withColumn("row_key", F.xxhash64(*[F.col(c) for c in projects.columns]))


def texts_apart(projects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The projects with digests in place of their long texts, and the
    descriptions by digest, so that joins don't move the texts."""
    digests = {c: F.unhex(F.sha2(c, 256)) for c in ("description", "objectives")}
    texts = projects.filter(F.col("description").isNotNull()).groupBy(digests["description"].alias("digest")).agg(
        F.first(F.substring("description", 1, TEXT_LEN)).alias("description"))
    return row_keys(projects).withColumns(digests), texts


def flatten_projects(projects: DataFrame, plans_flat: DataFrame) -> DataFrame:
    """Typed project rows with country, first cluster and sector and numbers.

    Exact repeats count once; a project listed under several plans, years or
    fetches keeps each row.  ``row_key`` identifies the source row.
    """
    p = (projects if "row_key" in projects.columns else row_keys(projects)).distinct()
    plan = plans_flat.select("plan_id", "year", F.col("iso3").alias("plan_iso3"),
                             F.col("country_name").alias("plan_country"))
    j = p.join(plan, ["plan_id", "year"], "left")
    code3 = F.upper(F.substring("code", 2, 3))
    return j.select(
        "row_key", "project_id", F.col("code").alias("project_code"), "plan_id", "year",
        F.when(C.is_three_letters(code3), code3).otherwise(F.col("plan_iso3")).alias("iso3"),
        F.coalesce(F.get(F.col("global_clusters"), 0).getField("name"), F.lit("Unknown")).alias("cluster"),
        F.coalesce(F.get(F.col("sectors"), 0).getField("name"), F.lit("")).alias("sector"),
        C.plain_number("current_requested_funds").alias("requested_funds"),
        C.plain_number("orig_requested_funds").alias("orig_requested_funds"),
        F.substring("name", 1, NAME_LEN).alias("project_name"),
        F.substring("description", 1, TEXT_LEN).alias("description"),
        F.substring("objectives", 1, TEXT_LEN).alias("objectives"),
        "fetched_at", F.col("plan_country").alias("country_name"))


def budget_shares(flat: DataFrame) -> DataFrame:
    """Share of the (iso3, year, cluster) and (iso3, year) budgets.

    Group totals come from map-side-combined aggregates joined back, not
    from a window, so a hot country-year is never sorted in one task.
    """
    rows = flat.filter((F.col("requested_funds") > 0) & F.col("iso3").isNotNull())
    cy = rows.groupBy("iso3", "year", "cluster").agg(F.sum("requested_funds").alias("cluster_year_budget"))
    c = rows.groupBy("iso3", "year").agg(F.sum("requested_funds").alias("country_year_budget"))
    j = rows.join(cy, ["iso3", "year", "cluster"]).join(c, ["iso3", "year"])
    return j.withColumns({
        "cluster_budget_share": F.col("requested_funds") / F.col("cluster_year_budget"),
        "budget_share": F.col("requested_funds") / F.col("country_year_budget")})


def allocate_beneficiaries(shares: DataFrame, sector_tgt: DataFrame, country_tgt: DataFrame) -> DataFrame:
    """Targets spread over projects in proportion to budget, half-even rounded."""
    j = (shares.join(sector_tgt.withColumnRenamed("sector_target", "sector_tgt"),
                     ["iso3", "year", "cluster"], "left")
         .join(country_tgt, ["iso3", "year"], "left"))
    by_sector = F.col("sector_tgt") > 0
    by_country = F.coalesce(F.col("country_tgt"), F.lit(0)) > 0
    value = F.when(by_sector, F.rint(F.col("sector_tgt") * F.col("cluster_budget_share"))).otherwise(
        F.rint(F.coalesce(F.col("country_tgt"), F.lit(0)) * F.col("budget_share")))
    return j.withColumns({
        "target_beneficiaries": value.cast("bigint"),
        "allocated_by": F.when(by_sector, F.lit("sector")).when(by_country, F.lit("country"))
        .otherwise(F.lit("none"))})


def efficiency(alloc: DataFrame) -> DataFrame:
    """B2B, cost per beneficiary and revision ratio for allocated projects."""
    rows = alloc.filter(F.col("target_beneficiaries") > 0)
    return rows.withColumns({
        "b2b_ratio": F.col("target_beneficiaries") / F.col("requested_funds"),
        "cost_per_beneficiary": F.col("requested_funds") / F.col("target_beneficiaries"),
        "budget_revision_ratio": F.when(F.col("orig_requested_funds") > 0,
                                        F.col("requested_funds") / F.col("orig_requested_funds"))
        .otherwise(F.lit(1.0))})


def budget_zscore(rows: DataFrame, value: str = "requested_funds", out: str = "budget_zscore",
                  group: str = "cluster") -> DataFrame:
    """(value - group mean) / group sample deviation; 0 if that is 0 or undefined.

    Group statistics are a small aggregate joined back to the rows.
    """
    stats = rows.groupBy(group).agg(F.avg(value).alias("__mean"), F.stddev_samp(value).alias("__sd"))
    j = rows.join(stats, group, "left")
    z = F.when(F.col("__sd") > 0, (F.col(value) - F.col("__mean")) / F.col("__sd")).otherwise(F.lit(0.0))
    return j.withColumn(out, z).drop("__mean", "__sd")


def b2b_percentiles(rows: DataFrame) -> DataFrame:
    """Average-rank percentile of B2B within its cluster, the cluster median
    and the extreme-tenths flag."""
    ranks = ranking.value_ranks(rows, ["cluster"], "b2b_ratio")
    med = ranking.quantiles_from(ranks, ["cluster"], "b2b_ratio", {"cluster_median_b2b": (0.5, "linear")})
    r = ranking.attach_ranks(rows, ["cluster"], "b2b_ratio", ranks=ranks)
    r = r.withColumn("b2b_percentile", ranking.average_rank() / F.col("n")).drop("lt", "eq", "n")
    r = r.join(med.drop("n"), "cluster", "left")
    return r.withColumn("pct_outlier", (F.col("b2b_percentile") < 0.10) | (F.col("b2b_percentile") > 0.90))


def _strangest(scored: DataFrame, key: str, cut: float, contamination: float):
    """Whether a row is among the share with the highest scores.

    Rows that tie at the cut are taken by the hash of their key.
    """
    score = F.col("iso_score")
    n, above, ties = scored.agg(F.count("*"), F.count_if(score > cut), F.count_if(score == cut)).first()
    need = min(round(contamination * n) - above, ties)
    if need <= 0 or ties < 2:
        return score > cut
    place = F.shiftrightunsigned(F.xxhash64(key), 11).cast("double")
    share = min((need - 0.5) / (ties - 1), 1.0)
    last = ranking.quantiles(scored.where(score == cut).select(place.alias("place")), [], "place", {"last": (share, "linear")}).first()["last"]
    return (score > cut) | ((score == cut) & (place <= last))


def forest_flags(rows: DataFrame, features: list[str], key: str = "row_key", trees: int = 200,
                 contamination: float = 0.1, seed: int = 42):
    """Isolation-forest score ``iso_score`` and ``forest_outlier`` (score above
    its exact (1 - contamination) quantile).

    The input is checkpointed once before the forest reads it.  Returns the
    scored rows and the (cut, min, max) of the scores, three numbers taken
    from one aggregate over the checkpointed scores.
    """
    clean = rows.withColumns({f"__f_{f}": e for f, e in forest.clean_features(features).items()})
    feats = [f"__f_{f}" for f in features]
    clean = checkpoint(clean)
    model = forest.fit(clean, key, feats, trees=trees, seed=seed)
    scored = checkpoint(forest.score(clean, model, feats).drop(*feats))
    got = ranking.quantiles(scored.select("iso_score"), [], "iso_score", {
        "cut": (1 - contamination, "linear"), "lo": (0.0, "linear"), "hi": (1.0, "linear")}).first()
    if got is None or got["cut"] is None:
        return scored.withColumn("forest_outlier", F.lit(False)), (0.0, 0.0, 0.0)
    flagged = scored.withColumn("forest_outlier", _strangest(scored, key, float(got["cut"]), contamination))
    return flagged, (float(got["cut"]), float(got["lo"]), float(got["hi"]))


def efficiency_anomalies(rows: DataFrame, trees: int = 200, seed: int = 42) -> DataFrame:
    """Forest over unscaled efficiency features; score 1 - minmax(d), where d
    (lower stranger) is the negated forest score; OR-ed with the percentile flag."""
    scored, (_, smin, smax) = forest_flags(rows, EFFICIENCY_FEATURES, trees=trees, seed=seed)
    score = 1 - (F.lit(smax) - F.col("iso_score")) / F.lit(smax - smin + 1e-10)
    return (scored.withColumn("anomaly_score", score)
            .withColumn("is_outlier", F.col("pct_outlier") | F.col("forest_outlier")))


def project_text(rows: DataFrame) -> DataFrame:
    """Searchable text: ten ' | '-separated parts, cut to 2,000 characters."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(""))
             for c in ("project_name", "cluster", "sector", "description", "country_name", "year")]
    parts += [F.concat(F.lit("Budget: $"), C.grouped("requested_funds", 0)),
              F.concat(F.lit("Beneficiaries: "), C.grouped("target_beneficiaries", 0)),
              F.concat(F.lit("B2B ratio: "), C.ungrouped("b2b_ratio", 4)),
              F.concat(F.lit("Cost per person: $"), C.ungrouped("cost_per_beneficiary", 2))]
    return rows.withColumn("text_blob", F.substring(F.concat_ws(" | ", *parts), 1, BLOB_LEN))


def dedupe_projects(rows: DataFrame) -> DataFrame:
    """One row per ``project_code + '_' + year``: smallest plan_id, then the
    earliest fetch, then the smallest budget (a grouped ``min_by``)."""
    rows = rows.withColumn("project_id", F.concat(F.col("project_code"), F.lit("_"),
                                                  F.col("year").cast("string")))
    cols = rows.columns
    order = F.struct(F.col("plan_id"), F.col("fetched_at"), F.col("requested_funds"), F.col("row_key"))
    g = rows.groupBy("project_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols if c != "project_id"]), order).alias("r"))
    return g.select("project_id", "r.*").select(*cols)


# Legacy project table feeding the budget anomaly and benchmark jobs.

def legacy_projects(projects: DataFrame) -> DataFrame:
    """Latest fetch per (code, plan_id, year), budget > 0, legacy text rules."""
    p = projects.distinct().withColumns({
        "budget": C.plain_number("current_requested_funds"),
        "orig_budget": C.plain_number("orig_requested_funds")})
    order = F.struct(F.col("fetched_at"), F.col("budget"), F.xxhash64(*[F.col(c) for c in projects.columns]))
    latest = p.groupBy("code", "plan_id", "year").agg(F.max_by(F.struct(*p.columns), order).alias("r"))
    r = latest.select("r.*").filter(F.col("budget") > 0)
    return r.select(
        F.col("code").alias("project_code"), "plan_id", F.col("year").alias("plan_year"),
        F.substring("name", 1, LEGACY_NAME_LEN).alias("project_name"),
        "budget", "orig_budget",
        F.coalesce(F.get(F.col("global_clusters"), 0).getField("name"), F.lit("Unknown")).alias("cluster"),
        F.substring("code", 2, 3).alias("iso3"))


def standardize(df: DataFrame, features: list[str], suffix: str = "_std") -> DataFrame:
    """Zero mean and unit population deviation per feature; constant -> 0."""
    stats = df.agg(*[F.avg(f).alias(f"m_{f}") for f in features],
                   *[F.stddev_pop(f).alias(f"s_{f}") for f in features])
    out = df
    for f in features:
        m = stats.select(f"m_{f}").scalar()
        s = stats.select(f"s_{f}").scalar()
        out = out.withColumn(f + suffix, F.when(s > 0, (F.col(f) - m) / s).otherwise(F.lit(0.0)))
    return out


def budget_anomalies(legacy: DataFrame, trees: int = 200, contamination: float = 0.1,
                     seed: int = 42) -> DataFrame:
    """Revision ratio, cluster z-score and a forest over the standardized
    budget features; label -1 for the strangest tenth, score min-max scaled."""
    rows = legacy.withColumn(
        "budget_revision_ratio",
        F.when(F.col("orig_budget") > 0, F.col("budget") / F.col("orig_budget")).otherwise(F.lit(1.0)))
    rows = budget_zscore(rows, "budget", "budget_zscore")
    feats = ["budget", "budget_zscore", "budget_revision_ratio"]
    rows = standardize(rows, feats).withColumn(
        "row_key", F.xxhash64("project_code", "plan_id", "plan_year"))
    scored, (_, smin, smax) = forest_flags(rows, [f + "_std" for f in feats], trees=trees,
                                           contamination=contamination, seed=seed)
    score = ((F.col("iso_score") - F.lit(smin)) / F.lit(smax - smin)) if smax > smin else F.lit(0.0)
    return scored.withColumns({
        "anomaly_label": F.when(F.col("forest_outlier"), F.lit(-1)).otherwise(F.lit(1)),
        "anomaly_score": score})
