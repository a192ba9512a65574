"""Small file-system helpers through Hadoop's FileSystem, so they work on
any storage Spark can reach (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [r.strip("/") for r in rest])


def files_by_first_line(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The data files in the folder ``path`` (or the file itself) by their
    first line; hidden and empty files are left out."""
    fs, p = _fs(spark, path)
    jvm, found = spark.sparkContext._jvm, {}
    for s in fs.listStatus(p):
        if s.isDirectory() or s.getLen() == 0 or s.getPath().getName()[0] in "._":
            continue
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(s.getPath()), "UTF-8"))
        try:
            found.setdefault(reader.readLine(), []).append(s.getPath().toString())
        finally:
            reader.close()
    return found
