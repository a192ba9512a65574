"""Incremental jobs as functions of (spark, tables_dir): the change-feed
embedding sync, the severity alerts and the monthly impact history.  Their state lives in a
fresh folder under the session's ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reliefgap.session import work_dir
from reliefgap.sources import fs
from reliefgap.sources.tables import Tables, table_path
from reliefgap.streaming import embeddings_sync as ES
from reliefgap.streaming import impact_history as IH
from reliefgap.streaming import severity_alerts as SA


def embeddings_sync_stream(spark: SparkSession, root: str, encoder=None) -> DataFrame:
    """Run the change-feed stream over what is available, then read the
    published embedding table."""
    state = work_dir(spark, "embeddings-sync")
    ES.sync(spark, table_path(root, "project_changes"), state, encoder)
    return ES.read_current(spark, state)


def impact_history_append(spark: SparkSession, root: str, unit: str = "year") -> DataFrame:
    """Append the impact records batch by batch in arrival order (by fetch
    year), then read the stored history."""
    state = work_dir(spark, "impact-history")
    history = fs.join(state, "history")
    impact = Tables(spark, root).crisis_impact
    for key in IH.arrival_batches(impact, unit):
        IH.append_batch(spark, IH.batch_of(impact, key, unit), history, fs.join(state, "staging"))
    return IH.current(spark, history)


def severity_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the severity feed as a stream over what is available, then read
    the alerts with their map positions."""
    state = work_dir(spark, "severity-alerts")
    SA.watch(spark, table_path(root, "severity_feed"), state)
    return SA.placed_alerts(spark, state, Tables(spark, root).country_geo)
