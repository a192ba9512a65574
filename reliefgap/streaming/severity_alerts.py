"""One alert per crisis and country that has reached high severity.

Each batch of the severity feed is reduced to one row per alert and merged
with the state before it, which is written as a new snapshot.  The merge
takes earliest months and largest severities, so the order of arrival and
repeated rows don't matter, and a batch that runs again after a failure
gives the same snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgap.operators.crises import validate_feed
from reliefgap.operators.summary import attach_centroids
from reliefgap.sources import fs
from reliefgap.streaming.embeddings_sync import landed_stream, latest_snapshot_path

#: Severity at which the class High begins.
HIGH = 3.0

STATE = "crisis_id string, iso3 string, first_month string, acaps_severity double, peak_severity double, crisis_name string"


def high_rows(feed: DataFrame) -> DataFrame:
    """Valid feed rows of high severity, each as the state it would make."""
    month = F.format_string("%04d-%02d", "year", "month")
    return validate_feed(feed).where(F.col("reason").isNull() & (F.col("acaps_severity") >= HIGH)).select(
        "crisis_id", "iso3", month.alias("first_month"), "acaps_severity", F.col("acaps_severity").alias("peak_severity"), "crisis_name")


def merge_alerts(rows: DataFrame) -> DataFrame:
    """Per alert the earliest month, with its largest severity, and the peak."""
    first = F.struct("acaps_severity", "crisis_name")
    # the earliest month by its number, so the largest severity in it can win
    order = F.struct(-F.regexp_replace("first_month", "-", "").cast("int"), "acaps_severity", "crisis_name")
    found = rows.groupBy("crisis_id", "iso3").agg(F.min("first_month").alias("first_month"), F.max_by(first, order).alias("f"), F.max("peak_severity").alias("peak_severity"))
    return found.select("crisis_id", "iso3", "first_month", "f.acaps_severity", "peak_severity", "f.crisis_name")


def watch(spark: SparkSession, source_path: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Processes the part of the feed that is new since the last call, then
    stops.  ``root`` holds the checkpoint and the snapshots."""
    def run(batch: DataFrame, batch_id: int) -> None:
        before = latest_snapshot_path(spark, root, before=batch_id)
        rows = high_rows(batch)
        if before:
            rows = rows.unionByName(spark.read.schema(STATE).parquet(before))
        merge_alerts(rows).write.parquet(fs.join(root, "snapshots", f"batch={batch_id}-{uuid.uuid4().hex[:12]}"))

    (landed_stream(spark, source_path, "severity_feed", max_files_per_trigger).writeStream.foreachBatch(run)
     .option("checkpointLocation", fs.join(root, "checkpoint")).trigger(availableNow=True).start().awaitTermination())


def placed_alerts(spark: SparkSession, root: str, geo: DataFrame) -> DataFrame:
    """The alerts as of the latest snapshot, with their countries' positions."""
    path = latest_snapshot_path(spark, root)
    alerts = spark.read.schema(STATE).parquet(path) if path else spark.createDataFrame([], STATE)
    return attach_centroids(alerts, geo).select(*alerts.columns, "lat", "lng")
