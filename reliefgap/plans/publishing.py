"""Publishes the result files and reports, from the files themselves, what
they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgap.operators import crises as CR
from reliefgap.operators import funding as FU
from reliefgap.operators.summary import SUMMARY_COLUMNS
from reliefgap.plans import coverage, crisis
from reliefgap.session import work_dir
from reliefgap.sources import fs, sinks
from reliefgap.sources.tables import Tables

REPORT = ["output", "year", "row_count", "filled_cells", "path"]


def filled_cells(columns: list[str]) -> Column:
    """How many of a row's values are neither NULL nor an empty text."""
    return reduce(Column.__add__, [F.when(F.col(c).cast("string") != "", 1).otherwise(0) for c in columns])


def publish_outputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publishes the crisis summary (Parquet, by year), the plan coverage
    (CSV) and the rows that the three ingests reject, with their reasons.

    Each publish is a new version under ``out``, by default a fresh folder,
    and replaces the last one for readers.  Returns a row per output, and for
    the summary per year: rows and filled cells as read back, and the path.
    """
    out, t = out or work_dir(spark, "outputs"), Tables(spark, root)
    summary = fs.join(out, "crisis_summary")
    crisis.publish_crisis_summary(spark, root, summary)
    path = sinks.current_version_path(spark, summary)
    cells = F.coalesce(F.sum(filled_cells(SUMMARY_COLUMNS)), F.lit(0)).cast("long").alias("filled_cells")
    found = sinks.read_table(spark, summary)
    by_year = found.groupBy("year").agg(F.count("*").alias("row_count"), cells)
    if by_year.isEmpty():
        by_year = found.agg(F.lit(None).cast("int").alias("year"), F.count("*").alias("row_count"), cells)
    folder = F.coalesce(F.concat(F.lit(f"{path}/year="), F.col("year").cast("string")), F.lit(path))
    reports = [by_year.select(F.lit("crisis_summary").alias("output"), F.col("year").cast("int"), "row_count", "filled_cells", folder.alias("path"))]

    def whole(name: str, table: DataFrame, path: str, cells: Column) -> DataFrame:
        return table.agg(F.count("*").alias("row_count"), cells.cast("long").alias("filled_cells")).select(
            F.lit(name).alias("output"), F.lit(None).cast("int").alias("year"), "row_count", "filled_cells", F.lit(path).alias("path"))

    covered = fs.join(out, "crisis_hrp_funding")
    columns = coverage.MERGED_COLUMNS
    sinks.write_csv(coverage.crisis_plan_coverage(spark, root), covered, columns)
    table = sinks.read_table(spark, covered, "csv", header=True, escape='"', multiLine=True)
    reports.append(whole("crisis_hrp_funding", table, sinks.current_version_path(spark, covered), F.coalesce(F.sum(filled_cells(columns)), F.lit(0))))

    for name, checked in (("severity_quarantine", CR.validate_feed(t.severity_feed)), ("funding_quarantine", FU.validate_funding(t.funding_flows)),
                          ("needs_quarantine", FU.validate_needs(t.needs_figures))):
        path = fs.join(out, name)
        sinks.write_table(sinks.split_valid(checked)[1], path, name=name)
        reports.append(whole(name, sinks.read_table(spark, path), sinks.current_version_path(spark, path), F.lit(None)))
    return reduce(DataFrame.unionByName, reports).select(*REPORT)
