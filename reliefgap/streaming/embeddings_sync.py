"""Keep the project embedding table in line with its change feed.

The change table is read as a file stream; each micro-batch merges its
changes into the previous snapshot and publishes a complete new snapshot
under ``snapshots/batch=<id>-<attempt>``.  Readers take the highest batch
folder that has Spark's ``_SUCCESS`` marker, so they never see a partial
one, and nothing is ever deleted: a replayed batch writes a new attempt
with the same rows.

Why this is safe to replay:
* the merge keeps, per key, the change with the largest ``change_seq``,
  which is idempotent and order-free, so a re-run batch, a change that
  arrives twice or late, or a batch run again after a restart all give
  the same state;
* deletes stay in the state as tombstones (so an older change arriving
  later cannot bring a deleted key back) and are left out when reading;
* the stream's checkpoint records which files were consumed, so a restart
  resumes where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgap.operators.retrieval import HASH_DIM, encode
from reliefgap.sources import fs
from reliefgap.sources.tables import SCHEMAS

STATE_COLUMNS = ["project_key", "op", "iso3", "year", "cluster", "requested_funds",
                 "target_beneficiaries", "text_blob", "last_change_seq", "embedding"]
OUTPUT_COLUMNS = ["project_key", "iso3", "year", "cluster", "requested_funds",
                  "target_beneficiaries", "text_blob", "last_change_seq", "embedding"]


def _snapshot_dirs(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    base = fs.join(root, "snapshots")
    out = []
    for name in fs.list_dirs(spark, base):
        if name.startswith("batch="):
            path = fs.join(base, name)
            if fs.exists(spark, fs.join(path, "_SUCCESS")):
                out.append((int(name.split("=", 1)[1].split("-", 1)[0]), path))
    return sorted(out)


def latest_snapshot_path(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    dirs = [d for d in _snapshot_dirs(spark, root) if before is None or d[0] < before]
    return dirs[-1][1] if dirs else None


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per key, the change with the largest sequence number, on its own."""
    c = changes.dropDuplicates(["change_seq"])
    best = c.groupBy("project_key").agg(F.max_by(F.struct(*c.columns), F.col("change_seq")).alias("r"))
    return best.select("r.*")


def merge(state: DataFrame | None, changes: DataFrame, encoder=None) -> DataFrame:
    """New state: previous state rows and the batch's latest changes,
    keeping the larger sequence number per key; vectors are computed for
    changed rows only."""
    latest = latest_changes(changes)
    vec = encode(latest.filter(F.col("op") != "delete"), "change_seq", "text_blob", encoder, HASH_DIM)
    fresh = latest.join(vec, "change_seq", "left").select(
        "project_key", "op", "iso3", "year", "cluster", "requested_funds", "target_beneficiaries",
        "text_blob", F.col("change_seq").alias("last_change_seq"), "embedding")
    both = fresh if state is None else state.select(*STATE_COLUMNS).unionByName(fresh)
    best = both.groupBy("project_key").agg(
        F.max_by(F.struct(*STATE_COLUMNS), F.col("last_change_seq")).alias("r"))
    return best.select("r.*")


def _process(spark: SparkSession, root: str, encoder):
    def run(batch: DataFrame, batch_id: int) -> None:
        prev = latest_snapshot_path(spark, root, before=batch_id)
        state = spark.read.parquet(prev) if prev else None
        out = fs.join(root, "snapshots", f"batch={batch_id}-{uuid.uuid4().hex[:12]}")
        merge(state, batch, encoder).write.mode("errorifexists").parquet(out)
    return run


def landed_stream(spark: SparkSession, source_path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of a raw table, in ``source_path``, as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, source_path):
        return reader.parquet(source_path)
    # A single landed file: watch its folder, limited to that file name.
    folder, name = source_path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def sync(spark: SparkSession, source_path: str, root: str, encoder=None,
         max_files_per_trigger: int | None = None) -> str | None:
    """Process what the change folder holds now, then stop; returns the
    path of the published snapshot.  ``root`` holds the checkpoint and the
    snapshots and must be on shared storage on a cluster."""
    stream = landed_stream(spark, source_path, "project_changes", max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(_process(spark, root, encoder))
         .option("checkpointLocation", fs.join(root, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_snapshot_path(spark, root)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The published table: latest complete snapshot without deleted keys."""
    path = latest_snapshot_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.parquet(path).filter(F.col("op") != "delete").select(*OUTPUT_COLUMNS)


def rebuild(changes: DataFrame, encoder=None) -> DataFrame:
    """The same table from the whole change history in one batch."""
    return merge(None, changes, encoder).filter(F.col("op") != "delete").select(*OUTPUT_COLUMNS)
