"""Monthly impact history kept up to date batch by batch.

The history is stored partitioned by ``year_month``.  Appending a batch
re-merges only the months the batch touches: the current rows of those
months and the batch's rows are merged (latest fetch per kind wins, the
larger value on equal fetch times) and written as a new sequence of those
months.  A short list names the folder that holds each month's current rows,
so a month present in a batch replaces that month's rows, a read opens
current files only, and nothing is ever deleted.  The merge is idempotent, so running a batch twice, or
again in a later run, leaves the current history unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliefgap.functions import columns as C
from reliefgap.operators.coverage import CONDITION_VALUES, IMPACT_VALUES, month_label
from reliefgap.sources import fs

#: Where the lists of current folders are; Spark skips names with an underscore.
LISTS = "_current"
OUTPUT_COLUMNS = ["year_month", "crisis_id", *IMPACT_VALUES]
STORED = T.StructType(
    [T.StructField("crisis_id", T.StringType()),
     T.StructField("seq", T.LongType()),
     T.StructField("impact_fetched_at", T.TimestampType()),
     T.StructField("conditions_fetched_at", T.TimestampType())]
    + [T.StructField(v, T.DoubleType()) for v in IMPACT_VALUES]
    + [T.StructField("year_month", T.StringType())])


def kind_rows(raw: DataFrame) -> DataFrame:
    """Raw impact records as (year_month, crisis_id, kind, fetched_at, values)."""
    rows = raw.withColumns({
        "year_month": month_label("year_month"),
        "crisis_id": C.strip_ws(F.coalesce("crisis_id", "crisis_code", "record_key"))})
    rows = rows.filter(F.col("year_month").isNotNull() & F.col("crisis_id").isNotNull()
                       & (F.col("crisis_id") != "") & F.col("kind").isin("impact", "conditions"))
    return rows.select("year_month", "crisis_id", "kind", "fetched_at", *IMPACT_VALUES)


def stored_as_kind_rows(history: DataFrame) -> DataFrame:
    nulls = {v: F.lit(None).cast("double") for v in IMPACT_VALUES}
    imp = history.filter(F.col("impact_fetched_at").isNotNull()).select(
        "year_month", "crisis_id", F.lit("impact").alias("kind"),
        F.col("impact_fetched_at").alias("fetched_at"),
        F.col("percent_affected_pop"), *[nulls[v].alias(v) for v in CONDITION_VALUES])
    cond = history.filter(F.col("conditions_fetched_at").isNotNull()).select(
        "year_month", "crisis_id", F.lit("conditions").alias("kind"),
        F.col("conditions_fetched_at").alias("fetched_at"),
        nulls["percent_affected_pop"].alias("percent_affected_pop"), *CONDITION_VALUES)
    return imp.unionByName(cond)


def merge_kind_rows(rows: DataFrame) -> DataFrame:
    def latest(value, kind):
        order = F.when(F.col("kind") == kind, F.struct(F.col("fetched_at"), F.col(value)))
        return F.max_by(F.col(value), order).alias(value)

    return rows.groupBy("year_month", "crisis_id").agg(
        F.max(F.when(F.col("kind") == "impact", F.col("fetched_at"))).alias("impact_fetched_at"),
        F.max(F.when(F.col("kind") == "conditions", F.col("fetched_at"))).alias("conditions_fetched_at"),
        latest("percent_affected_pop", "impact"),
        *[latest(v, "conditions") for v in CONDITION_VALUES])


def current_folders(spark: SparkSession, path: str) -> dict[str, int]:
    """The month folders that hold current rows, with their sequence.

    Each finished batch leaves a list of them, of one line a month.  A batch
    whose write was interrupted has none, or no ``_SUCCESS``, and is ignored.
    """
    lists = fs.join(path, LISTS)
    done = [int(n[4:]) for n in fs.list_dirs(spark, lists) if n.startswith("seq=") and fs.exists(spark, fs.join(lists, n, "_SUCCESS"))]
    if not done:
        return {}
    rows = spark.read.schema("folder string, seq long").json(fs.join(lists, f"seq={max(done)}"))
    return {r.folder: r.seq for r in rows.collect()}


def read_history(spark: SparkSession, path: str, months: set[str] | None = None) -> DataFrame:
    """Current rows, of all months or of ``months``; no older files are
    opened or listed."""
    folders = [fs.join(path, f"seq={seq}", name) for name, seq in sorted(current_folders(spark, path).items())
               if months is None or name.partition("=")[2] in months]
    if not folders:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).option("basePath", path).parquet(*folders)


def _next_seq(spark: SparkSession, history_path: str) -> int:
    seqs = [int(n.split("=", 1)[1]) for n in fs.list_dirs(spark, history_path)
            if n.startswith("seq=") and n.split("=", 1)[1].isdigit()]
    return (max(seqs) + 1) if seqs else 1


def append_batch(spark: SparkSession, batch: DataFrame, history_path: str, staging_root: str) -> int:
    """Merge one arrival batch into the history; returns months replaced.

    The merged months are staged first (the write must not read its own
    output), then appended as the next sequence.  They become current when
    the list of current folders is written, as the last step.
    """
    rows = kind_rows(batch)
    months = {r.year_month for r in rows.select("year_month").distinct().collect()}
    if fs.exists(spark, history_path):
        rows = rows.unionByName(stored_as_kind_rows(read_history(spark, history_path, months)))
    seq = _next_seq(spark, history_path)
    merged = merge_kind_rows(rows).withColumn("seq", F.lit(seq).cast("long")).select(*[f.name for f in STORED.fields])
    stage = fs.join(staging_root, uuid.uuid4().hex)
    merged.write.mode("errorifexists").parquet(stage)
    staged = spark.read.schema(STORED).parquet(stage)
    target = fs.join(history_path, f"seq={seq}")
    staged.drop("seq").write.mode("errorifexists").partitionBy("year_month").parquet(target)
    written = {name: seq for name in fs.list_dirs(spark, target) if name.startswith("year_month=")}
    listed = list((current_folders(spark, history_path) | written).items())
    (spark.createDataFrame(listed, "folder string, seq long").coalesce(1).write.mode("errorifexists")
     .json(fs.join(history_path, LISTS, f"seq={seq}")))
    return len(written)


def current(spark: SparkSession, history_path: str) -> DataFrame:
    return read_history(spark, history_path).select(*OUTPUT_COLUMNS)


def arrival_batches(impact: DataFrame, unit: str = "year") -> list:
    """Arrival batch keys (fetch years, or 'yyyy-MM' months), oldest first.

    The list holds one small value per batch, taken to the driver to
    schedule the runs.
    """
    key = C.utc_year("fetched_at") if unit == "year" else C.utc_month_text("fetched_at")
    return [r[0] for r in impact.select(key.alias("k")).distinct().orderBy("k").collect()]


def batch_of(impact: DataFrame, key, unit: str = "year") -> DataFrame:
    col = C.utc_year("fetched_at") if unit == "year" else C.utc_month_text("fetched_at")
    return impact.filter(col == key)
