"""Spark session construction and shared settings."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reliefgap",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Time zone is pinned to UTC because every feed timestamp is UTC and
    years and months are derived from them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for job state (checkpoints, snapshots, histories).

    It lives under the shared folder named by ``spark.checkpoint.dir``.
    Only a local-mode session without that setting falls back to a new
    temporary folder; on a cluster the setting is required, since a
    machine-local folder would not survive the loss of an executor.
    """
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + f"/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by the Python workers of the session.

    Jobs that run Python on executors (the isolation forest, pandas UDFs)
    need it there; the package is zipped once per application and handed
    to ``SparkContext.addPyFile``, which distributes it.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="reliefgap-pkg-"), "reliefgap.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Taken from ``spark.checkpoint.dir`` (or the context's setting).  Only
    a local-mode session without either gets a fresh temporary folder; a
    cluster session must name shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        base = tempfile.mkdtemp(prefix="reliefgap-checkpoints-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def checkpoint(df):
    """Materialise ``df`` in the reliable checkpoint folder and return it
    with its lineage cut.

    Used where a job reads the same intermediate rows many times (ranking,
    the forest, row numbering): later stages plan against a short plan, and
    a lost executor re-reads the checkpoint instead of recomputing the
    whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
