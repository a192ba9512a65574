"""Project economics, anomaly and benchmark jobs, each a function of
(spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliefgap.functions import columns as C
from reliefgap.operators import funding as FU
from reliefgap.operators import projects as PR
from reliefgap.operators import ranking
from reliefgap.operators.serving import positioned
from reliefgap.session import checkpoint
from reliefgap.sources import sinks
from reliefgap.sources.tables import Tables

EMBEDDING_COLUMNS = [
    "project_id", "project_code", "project_name", "iso3", "country_name", "year",
    "cluster", "sector", "requested_funds", "orig_requested_funds",
    "target_beneficiaries", "b2b_ratio", "cost_per_beneficiary", "budget_zscore",
    "budget_revision_ratio", "anomaly_score", "b2b_percentile", "is_outlier",
    "cluster_median_b2b", "description", "objectives", "text_blob",
]
ANOMALY_COLUMNS = [
    "project_code", "plan_id", "plan_year", "project_name", "budget", "orig_budget",
    "cluster", "iso3", "budget_revision_ratio", "budget_zscore", "anomaly_label",
    "anomaly_score",
]
BENCHMARK_COLUMNS = [
    "cluster", "project_count", "avg_budget", "std_budget", "min_budget", "max_budget",
    "p25", "median", "p75", "total_budget", "iqr", "lower_bound", "upper_bound",
]
BENCHMARKED_COLUMNS = [
    "project_code", "plan_id", "plan_year", "cluster", "budget", "avg_budget",
    "std_budget", "median", "p25", "p75", "lower_bound", "upper_bound",
    "cluster_outlier", "cluster_budget_zscore", "cluster_percentile",
]


def plans_flat(t: Tables) -> DataFrame:
    return PR.flatten_plans(t.response_plans)


def projects_flat(t: Tables) -> DataFrame:
    return PR.flatten_projects(t.aid_projects, plans_flat(t))


def _allocation(t: Tables, flat: DataFrame | None = None) -> DataFrame:
    needs = t.needs_figures
    return PR.allocate_beneficiaries(PR.budget_shares(flat or projects_flat(t)),
                                     FU.sector_targets(needs), FU.intersector_country_targets(needs))


def _efficiency(t: Tables) -> DataFrame:
    return PR.efficiency(_allocation(t))


def _efficiency_persisted(t: Tables) -> DataFrame:
    """Efficiency rows, checkpointed once: the statistics, the forest and
    the text all read them several times."""
    return checkpoint(_efficiency(t))


def economics(t: Tables, trees: int = 200, seed: int = 42) -> DataFrame:
    """Every efficiency row with z-score, percentile, forest score and text."""
    eff = PR.b2b_percentiles(PR.budget_zscore(_efficiency_persisted(t)))
    return PR.project_text(PR.efficiency_anomalies(eff, trees=trees, seed=seed))


# --- registered queries -----------------------------------------------------

def plans_flatten_ingest(spark: SparkSession, root: str) -> DataFrame:
    return plans_flat(Tables(spark, root))


def projects_flatten_ingest(spark: SparkSession, root: str) -> DataFrame:
    return projects_flat(Tables(spark, root)).select(
        "project_id", "project_code", "plan_id", "year", "iso3", "cluster", "sector",
        "requested_funds", "orig_requested_funds", "project_name", "description",
        "objectives", "fetched_at")


def budget_shares(spark: SparkSession, root: str) -> DataFrame:
    return PR.budget_shares(projects_flat(Tables(spark, root))).select(
        "project_code", "plan_id", "iso3", "year", "cluster", "requested_funds",
        "cluster_year_budget", "country_year_budget", "cluster_budget_share", "budget_share")


def beneficiary_allocation(spark: SparkSession, root: str) -> DataFrame:
    return _allocation(Tables(spark, root)).select(
        "project_code", "plan_id", "iso3", "year", "cluster", "requested_funds",
        "sector_tgt", "country_tgt", "target_beneficiaries", "allocated_by")


def project_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return _efficiency(Tables(spark, root)).select(
        "project_code", "plan_id", "iso3", "year", "cluster", "requested_funds",
        "target_beneficiaries", "b2b_ratio", "cost_per_beneficiary", "budget_revision_ratio")


def project_budget_zscore(spark: SparkSession, root: str) -> DataFrame:
    return PR.budget_zscore(_efficiency(Tables(spark, root))).select(
        "project_code", "plan_id", "year", "cluster", "requested_funds", "budget_zscore")


def b2b_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return PR.b2b_percentiles(_efficiency(Tables(spark, root))).select(
        "project_code", "plan_id", "year", "cluster", "b2b_ratio", "cluster_median_b2b",
        "b2b_percentile", "pct_outlier")


def efficiency_anomalies(spark: SparkSession, root: str) -> DataFrame:
    eff = PR.b2b_percentiles(PR.budget_zscore(_efficiency_persisted(Tables(spark, root))))
    return PR.efficiency_anomalies(eff).select(
        "project_code", "plan_id", "year", "anomaly_score", "forest_outlier",
        "pct_outlier", "is_outlier")


def project_text(spark: SparkSession, root: str) -> DataFrame:
    return PR.project_text(_efficiency(Tables(spark, root))).select(
        "project_code", "plan_id", "year", "text_blob")


def project_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return PR.dedupe_projects(_efficiency(Tables(spark, root))).select(
        "project_id", "project_code", "plan_id", "year", "iso3", "cluster",
        "requested_funds", "target_beneficiaries", "b2b_ratio")


def projects_frame(t: Tables, shown: list[str]) -> DataFrame:
    """``project_id`` and the columns ``shown`` of every project-year, as in
    ``embeddings_frame``, but without the statistics and the forest.

    Descriptions join the rows that stay, for their ``text_blob`` only.
    """
    projects, texts = PR.texts_apart(t.aid_projects)
    rows = PR.dedupe_projects(PR.efficiency(_allocation(t, PR.flatten_projects(projects, plans_flat(t)))).drop("objectives"))
    if "text_blob" in shown:
        rows = PR.project_text(rows.withColumnRenamed("description", "digest").join(texts, "digest", "left"))
    return rows.select("project_id", *shown)


def embeddings_frame(t: Tables) -> DataFrame:
    return PR.dedupe_projects(economics(t)).select(*EMBEDDING_COLUMNS)


def project_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """One row per project-year with its economics, scores and text."""
    return embeddings_frame(Tables(spark, root))


def publish_project_embeddings(spark: SparkSession, root: str, out_path: str) -> int:
    return sinks.write_table(project_embeddings(spark, root), out_path,
                             columns=EMBEDDING_COLUMNS, name="project_embeddings_rows")


def b2b_summary(emb: DataFrame) -> DataFrame:
    ok = F.col("target_beneficiaries").isNotNull() & F.col("requested_funds").isNotNull() \
        & (F.col("requested_funds") > 0)
    g = emb.groupBy("iso3", "year").agg(
        F.sum(F.when(ok, F.col("target_beneficiaries"))).alias("__t"),
        F.sum(F.when(ok, F.col("requested_funds"))).alias("__f"),
        F.count(F.lit(1)).alias("total_projects"),
        F.count_if(F.coalesce(F.col("is_outlier"), F.lit(False))).alias("outlier_count"))
    med = ranking.quantiles(emb, ["iso3", "year"], "b2b_ratio", {"median_b2b": (0.5, "linear")})
    j = ranking.null_safe_join(g, med.drop("n"), ["iso3", "year"], "left")
    return j.select("iso3", "year",
                    F.when(F.col("__f") != 0, F.col("__t") / F.col("__f")).alias("weighted_b2b"),
                    "median_b2b", "total_projects", "outlier_count")


def country_year_b2b_summary(spark: SparkSession, root: str) -> DataFrame:
    return b2b_summary(embeddings_frame(Tables(spark, root)))


def drilldown(emb: DataFrame, others: int = 10) -> DataFrame:
    """All outliers, then the best ``others`` other projects by B2B, and the
    count of the rest.  The per-group limit runs as a partial top-k before
    the shuffle (``WindowGroupLimit``)."""
    keys = ["iso3", "year"]
    out_rows = emb.filter(F.col("is_outlier")).select(
        *keys, "project_id", F.lit("outlier").alias("section"),
        F.lit(None).cast("int").alias("position"), "b2b_ratio")
    rest = emb.filter(~F.col("is_outlier"))
    w = Window.partitionBy(*keys).orderBy(F.col("b2b_ratio").desc_nulls_last(), F.col("project_id"))
    top = (rest.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= others)
           .select(*keys, "project_id", F.lit("other").alias("section"), "position", "b2b_ratio"))
    counts = rest.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    listed = out_rows.unionByName(top)
    j = ranking.null_safe_join(listed, counts, keys, "left")
    return j.select(*keys, "project_id", "section", "position", "b2b_ratio",
                    F.greatest(F.coalesce(F.col("__n"), F.lit(0)) - others, F.lit(0))
                    .cast("bigint").alias("hidden_count"))


def project_drilldown(spark: SparkSession, root: str) -> DataFrame:
    return drilldown(embeddings_frame(Tables(spark, root)))


def top_cost_projects(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    emb = projects_frame(Tables(spark, root), ["project_name", "iso3", "cluster", "cost_per_beneficiary"]).filter(F.col("cost_per_beneficiary").isNotNull())
    order = [F.col("cost_per_beneficiary").desc(), F.col("project_id")]
    return positioned(emb, k, order).select("position", "project_id", "project_name", "iso3",
                                            "cluster", "cost_per_beneficiary")


def candidates(emb: DataFrame, min_score: float = 0.8, k: int = 20, per_country: int = 3) -> DataFrame:
    """Score above ``min_score``, then the global top ``k``, then blank
    countries dropped, then the first ``per_country`` per country."""
    order = [F.col("anomaly_score").desc(), F.col("project_id")]
    top = emb.filter(F.col("anomaly_score") > min_score).orderBy(*order).limit(k)
    top = top.filter(F.col("iso3").isNotNull() & (F.col("iso3") != ""))
    w = Window.partitionBy("iso3").orderBy(*order)
    return (top.withColumn("position_in_country", F.row_number().over(w))
            .filter(F.col("position_in_country") <= per_country))


def risk_candidates(spark: SparkSession, root: str) -> DataFrame:
    return candidates(embeddings_frame(Tables(spark, root))).select(
        "iso3", "position_in_country", "project_id", "project_name", "cluster",
        "requested_funds", "b2b_ratio", "anomaly_score")


def digest(cands: DataFrame) -> DataFrame:
    """One text block per country listing its candidate projects in order."""
    line = F.concat(F.lit("- "), F.coalesce("project_name", F.lit("")), F.lit(" (Cluster: "),
                    F.coalesce("cluster", F.lit("")), F.lit("), Funds: $"),
                    C.py_float_text("requested_funds"), F.lit(", B2B Ratio: "),
                    C.py_float_text("b2b_ratio"), F.lit(", Anomaly Score: "),
                    C.py_float_text("anomaly_score"), F.lit("\n"))
    g = cands.withColumn("__line", line).groupBy("iso3").agg(
        F.min("country_name").alias("__name"),
        F.array_sort(F.collect_list(F.struct("position_in_country", "__line"))).alias("__lines"))
    return g.select("iso3", F.concat(
        F.lit("Country: "), F.coalesce("__name", F.lit("")), F.lit(" ("), F.col("iso3"),
        F.lit(")\nAnomalous Projects:\n"),
        F.array_join(F.transform("__lines", lambda s: s["__line"]), "")).alias("digest"))


def risk_digest(spark: SparkSession, root: str) -> DataFrame:
    return digest(candidates(embeddings_frame(Tables(spark, root))))


def b2b_rollup(emb: DataFrame) -> DataFrame:
    rows = emb.filter(F.col("b2b_ratio").isNotNull())
    p25 = ranking.quantiles(rows, [], "b2b_ratio", {"p25": (0.25, "linear")}).select("p25").scalar()
    g = rows.groupBy("iso3", "year").agg(F.avg("b2b_ratio").alias("mean_b2b"),
                                         F.count(F.lit(1)).alias("project_count"))
    med = ranking.quantiles(rows, ["iso3", "year"], "b2b_ratio", {"median_b2b": (0.5, "linear")})
    j = ranking.null_safe_join(g, med.drop("n"), ["iso3", "year"], "left")
    return j.select("iso3", "year", "mean_b2b", "median_b2b", "project_count",
                    p25.alias("p25"), (F.col("mean_b2b") < p25).alias("below_p25"))


def project_b2b_rollup(spark: SparkSession, root: str) -> DataFrame:
    return b2b_rollup(checkpoint(projects_frame(Tables(spark, root), ["iso3", "year", "b2b_ratio"]).drop("project_id")))


# --- legacy project table: budget anomalies and cluster benchmarks -----------

def anomalies_frame(t: Tables) -> DataFrame:
    return PR.budget_anomalies(PR.legacy_projects(t.aid_projects))


def project_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomalies_frame(Tables(spark, root)).select(*ANOMALY_COLUMNS)


def publish_project_anomalies(spark: SparkSession, root: str, out_path: str) -> int:
    return sinks.write_table(project_anomalies(spark, root), out_path,
                             columns=ANOMALY_COLUMNS, name="project_anomalies_rows")


def benchmarks(legacy: DataFrame, exact: bool = True, accuracy: int = 10000,
               ranks: DataFrame | None = None) -> DataFrame:
    """Per-cluster budget statistics, quartiles and fences.

    Exact quartiles come from the distributed rank helper; the approximate
    form uses Spark's bounded quantile sketch.
    """
    g = legacy.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("project_count"), F.avg("budget").alias("avg_budget"),
        F.stddev_samp("budget").alias("std_budget"), F.min("budget").alias("min_budget"),
        F.max("budget").alias("max_budget"), F.sum("budget").alias("total_budget"))
    if exact:
        q = ranking.quantiles_from(ranks if ranks is not None else ranking.value_ranks(legacy, ["cluster"], "budget"),
                                   ["cluster"], "budget", {
            "p25": (0.25, "discrete"), "median": (0.5, "discrete"), "p75": (0.75, "discrete")}).drop("n")
    else:
        q = legacy.groupBy("cluster").agg(
            F.percentile_approx("budget", [0.25, 0.5, 0.75], accuracy).alias("__q")).select(
            "cluster", F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("median"),
            F.col("__q")[2].alias("p75"))
    j = g.join(q, "cluster", "left").withColumn("iqr", F.col("p75") - F.col("p25"))
    j = j.withColumns({"lower_bound": F.col("p25") - 1.5 * F.col("iqr"),
                       "upper_bound": F.col("p75") + 1.5 * F.col("iqr")})
    return j.select(*BENCHMARK_COLUMNS)


def cluster_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return benchmarks(PR.legacy_projects(Tables(spark, root).aid_projects))


def cluster_benchmarks_approx(spark: SparkSession, root: str) -> DataFrame:
    return benchmarks(PR.legacy_projects(Tables(spark, root).aid_projects), exact=False)


def publish_cluster_benchmarks(spark: SparkSession, root: str, out_path: str) -> int:
    return sinks.write_table(cluster_benchmarks(spark, root), out_path,
                             columns=BENCHMARK_COLUMNS, name="cluster_benchmarks_rows")


def benchmark_budgets(legacy: DataFrame, bench: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    j = legacy.join(bench.drop("project_count", "min_budget", "max_budget", "total_budget", "iqr"),
                    "cluster", "left")
    j = ranking.attach_ranks(j, ["cluster"], "budget", ranks=ranks)
    return j.withColumns({
        "cluster_outlier": (F.col("budget") < F.col("lower_bound")) | (F.col("budget") > F.col("upper_bound")),
        "cluster_budget_zscore": F.when(F.col("std_budget") != 0,
                                        (F.col("budget") - F.col("avg_budget")) / F.col("std_budget")),
        "cluster_percentile": ranking.percent_rank()}).drop("lt", "eq", "n")


def benchmarked_frame(t: Tables) -> DataFrame:
    legacy = checkpoint(PR.legacy_projects(t.aid_projects))
    ranks = ranking.value_ranks(legacy, ["cluster"], "budget")
    return benchmark_budgets(legacy, benchmarks(legacy, ranks=ranks), ranks=ranks)


def project_benchmarked(spark: SparkSession, root: str) -> DataFrame:
    return benchmarked_frame(Tables(spark, root)).select(*BENCHMARKED_COLUMNS)


def publish_project_benchmarked(spark: SparkSession, root: str, out_path: str) -> int:
    return sinks.write_table(project_benchmarked(spark, root), out_path,
                             columns=BENCHMARKED_COLUMNS, name="project_benchmarked_rows")


def extreme_budget_outliers(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    rows = benchmarked_frame(Tables(spark, root)).filter(
        F.col("cluster_outlier") & F.col("cluster_budget_zscore").isNotNull())
    order = [F.abs("cluster_budget_zscore").desc(), F.col("project_code"), F.col("plan_id"),
             F.col("plan_year")]
    return positioned(rows, k, order).select("position", "project_code", "plan_id", "plan_year",
                                             "cluster", "budget", "cluster_budget_zscore")


def anomalies_by_cluster(spark: SparkSession, root: str) -> DataFrame:
    rows = anomalies_frame(Tables(spark, root)).filter(F.col("anomaly_label") == -1)
    return (rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("anomaly_count"))
            .orderBy(F.col("anomaly_count").desc(), F.col("cluster")))


def cluster_budget_spread(spark: SparkSession, root: str) -> DataFrame:
    b = cluster_benchmarks(spark, root)
    order = [F.col("median").desc_nulls_last(), F.col("cluster")]
    return positioned(b, None, order).select("position", "cluster", "project_count", "avg_budget",
                                             "median", "p25", "p75", "iqr")
