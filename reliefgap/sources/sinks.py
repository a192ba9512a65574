"""Table and file sinks.

Publishing never deletes: each publish of a table writes a new
``version=<n>`` folder under the table path, and the newest complete
version (one with Spark's ``_SUCCESS`` marker) is the current table, with
its own data and schema.  Readers use ``read_table``.  Row counts are
gathered with ``DataFrame.observe`` during the write itself, so reporting
a count never re-runs the plan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reliefgap.sources import fs

log = logging.getLogger("reliefgap")


def _versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in fs.list_dirs(spark, path):
        if name.startswith("version=") and name[8:].isdigit():
            out.append(int(name[8:]))
    return sorted(out)


def next_version_path(spark: SparkSession, path: str) -> str:
    got = _versions(spark, path)
    return fs.join(path, f"version={(got[-1] + 1) if got else 1}")


def current_version_path(spark: SparkSession, path: str) -> str:
    for v in reversed(_versions(spark, path)):
        p = fs.join(path, f"version={v}")
        if fs.exists(spark, fs.join(p, "_SUCCESS")):
            return p
    raise FileNotFoundError(f"no complete version under {path}")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The current version of a published table."""
    return spark.read.format(fmt).options(**options).load(current_version_path(spark, path))


def write_table(df: DataFrame, path: str, columns: list[str] | None = None,
                partition_by: list[str] | None = None, fmt: str = "parquet",
                name: str | None = None) -> int:
    """Project ``columns`` in order and publish them as a new version of
    the table at ``path`` (replacing the current data and schema for
    readers); return the number of rows written."""
    if columns:
        df = df.select(*columns)
    target = next_version_path(df.sparkSession, path)
    obs = Observation(name or "rows")
    df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    w = df.write.mode("errorifexists").format(fmt)
    if fmt == "parquet":
        w = w.option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(target)
    rows = int(obs.get["rows"])
    log.info("wrote %d rows to %s", rows, target)
    return rows


def write_csv(df: DataFrame, path: str, columns: list[str]) -> int:
    """CSV with a header and a fixed column order; missing values empty.
    Written as a new version under ``path``."""
    obs = Observation("csv_rows")
    out = df.select(*columns).observe(obs, F.count(F.lit(1)).alias("rows"))
    (out.write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("nullValue", "")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(next_version_path(df.sparkSession, path)))
    return int(obs.get["rows"])


def split_valid(df: DataFrame, reason_col: str = "reason"):
    """(valid rows without the reason column, invalid rows with it)."""
    valid = df.filter(F.col(reason_col).isNull()).drop(reason_col)
    bad = df.filter(F.col(reason_col).isNotNull())
    return valid, bad


def write_with_quarantine(df: DataFrame, path: str, quarantine_path: str,
                          partition_by: list[str] | None = None) -> dict:
    """Write valid rows as a typed table and invalid rows, with their
    reason, to a quarantine table; return both counts."""
    valid, bad = split_valid(df)
    n_valid = write_table(valid, path, partition_by=partition_by, name="valid_rows")
    n_bad = write_table(bad, quarantine_path, name="quarantined_rows")
    log.info("valid=%d quarantined=%d", n_valid, n_bad)
    return {"valid": n_valid, "quarantined": n_bad}
