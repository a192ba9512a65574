"""Landed source files: each becomes a typed table, and a report says what
the tables hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgap.sources import files, fs, sinks
from reliefgap.sources.tables import SCHEMAS, MissingColumnError

#: Other headers of the severity index.
INDEX_NAMES = {"severity": "inform_severity_index", "inform_severity_score": "inform_severity_index"}


def read_sources(spark: SparkSession, landed: str) -> dict[str, DataFrame]:
    """The files under ``landed``: ``severity`` and ``plans`` (CSV, the
    latter with a tag line), ``funding`` and ``population`` (API pages)."""
    return {
        "severity": files.read_csv_table(spark, fs.join(landed, "severity"), SCHEMAS["severity_feed"], INDEX_NAMES),
        "plans": files.read_csv_table(spark, fs.join(landed, "plans"), SCHEMAS["plan_funding"], tag_line=True),
        "funding": files.read_page_table(spark, fs.join(landed, "funding"), SCHEMAS["funding_flows"]),
        "population": files.read_observations(spark, fs.join(landed, "population")),
    }


def contents(table: DataFrame, source: str, year: Column, code: str, total: str) -> DataFrame:
    """Rows, distinct non-empty codes and the total of a column, by year."""
    return (table.groupBy(year.cast("int").alias("year"))
            .agg(F.count("*").alias("row_count"), F.count_distinct(F.when(F.col(code) != "", F.col(code))).alias("codes"),
                 F.sum(F.col(total).cast("double")).alias("total"))
            .select(F.lit(source).alias("source"), "year", "row_count", "codes", "total"))


def ingest_landed_files(spark: SparkSession, landed: str, out: str) -> DataFrame:
    """Publishes a typed table per source under ``out`` and reports, from the
    published tables, what each holds by year.

    API pages have no header; a source whose records never have a column that
    the report needs lacks that column, which fails the job.
    """
    shown = {"severity": (F.col("year"), "crisis_id", "inform_severity_index"), "plans": (F.col("year"), "country_code", "requirements"),
             "funding": (F.year("reference_period_start"), "location_code", "requirements_usd"), "population": (F.col("year"), "iso3", "population")}
    reports = []
    for source, rows in read_sources(spark, landed).items():
        path = fs.join(out, source)
        sinks.write_table(rows, path, name=source)
        table, (year, code, total) = sinks.read_table(spark, path), shown[source]
        n, *filled = table.agg(F.count("*"), F.count(year), F.count(code), F.count(total)).first()
        if n and not all(filled):
            raise MissingColumnError(f"{source}: no record has {[c for c, f in zip(('a year', code, total), filled) if not f]}")
        reports.append(contents(table, source, year, code, total))
    return reduce(DataFrame.unionByName, reports)
