"""Readers of landed CSV files and SQL over named tables.

CSV is read with every column as text (no inference) and cast once; the
headers of the severity feed are normalised and aliased.
"""

from __future__ import annotations

import csv
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliefgap.sources import fs
from reliefgap.sources.tables import SCHEMAS, MissingColumnError, check_columns

# Header aliases of the severity feed, applied in order, each only when its
# target column is absent.
SEVERITY_ALIASES = [
    ("inform_severity_index", "acaps_severity"),
    ("inform_severity_score", "acaps_severity"),
    ("severity", "acaps_severity"),
    ("inform_severity_category", "severity_class"),
    ("country", "country_name"),
    ("people_in_need", "acaps_people_in_need_score"),
]
SEVERITY_REQUIRED = ["iso3", "crisis_id", "acaps_severity"]


def normalise_header(name: str) -> str:
    """Trim, lower-case, spaces to underscores."""
    return re.sub(r" ", "_", name.strip().lower())


def read_severity_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The first existing path, with normalised and aliased headers.

    Raises ``MissingColumnError`` when a required column is absent after
    aliasing; every column stays text, to be cast by the caller.
    """
    path = next((p for p in paths if fs.exists(spark, p)), None)
    if path is None:
        raise FileNotFoundError(f"none of {paths} exists")
    df = _text_file(spark.read).csv(path)
    df = df.toDF(*[normalise_header(c) for c in df.columns])
    for src, dst in SEVERITY_ALIASES:
        if src in df.columns and dst not in df.columns:
            df = df.withColumnRenamed(src, dst)
    missing = [c for c in SEVERITY_REQUIRED if c not in df.columns]
    if missing:
        raise MissingColumnError(f"severity feed: missing required columns {missing}")
    return df


def _text_file(reader: DataFrameReader) -> DataFrameReader:
    """CSV with every value as it stands: quotes doubled, line breaks kept.

    Only a missing value is NULL; ``""`` is an empty text, which Spark tells
    apart if no text equals its mark for missing values.
    """
    return reader.option("header", True).option("escape", '"').option("multiLine", True).option("nullValue", "\0")


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns cast to ``schema``; unreadable values and absent columns
    become NULL."""
    return df.select(*[(F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                       for f in schema.fields])


def _without_tag_line(df: DataFrame) -> DataFrame:
    """Leaves out the first record of every file, whatever it holds.

    One task reads a whole file in order, so the record is the one with the
    file's smallest row id.
    """
    rows = df.select("*", F.col("_metadata.file_path").alias("__file"), F.monotonically_increasing_id().alias("__at"))
    first = rows.groupBy("__file").agg(F.min("__at").alias("__at"))
    return rows.join(first, ["__file", "__at"], "left_anti").drop("__file", "__at")


def read_tagged_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV whose second line is a row of '#' tags.  That line is removed by
    its position; values that start with '#' are data."""
    return typed(_without_tag_line(_text_file(spark.read).csv(path)), schema)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, aliases: dict[str, str] | None = None,
                   tag_line: bool = False) -> DataFrame:
    """A folder of CSV files, whose headers may differ, as one typed table.

    Headers are compared in lower case with underscores for spaces;
    ``aliases`` maps other names to declared columns.  Columns may come in
    any order, and those that aren't declared are ignored.  A file without a
    declared column raises ``MissingColumnError``.  One task reads a file, so
    large feeds should land as several files.
    """
    parts = []
    for line, paths in sorted(fs.files_by_first_line(spark, path).items()):
        names = [normalise_header(n) for n in next(csv.reader([line.lstrip("\ufeff")]))]
        names = [(aliases or {}).get(n, n) for n in names]
        text = T.StructType([T.StructField(n, T.StringType()) for n in names])
        check_columns(text, schema, paths[0])
        rows = _text_file(spark.read).schema(text).csv(paths)
        parts.append(typed(_without_tag_line(rows) if tag_line else rows, schema))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def register_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register raw tables under ``root`` as temporary views by name."""
    from reliefgap.sources.tables import load
    names = names or list(SCHEMAS)
    done = []
    for n in names:
        if fs.exists(spark, fs.join(root, f"{n}.parquet")):
            load(spark, root, n).createOrReplaceTempView(n)
            done.append(n)
    return done


def query_tables(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Caller-supplied SQL over the registered views, with named parameters."""
    return spark.sql(sql, args=args or {})


def read_api_pages(spark: SparkSession, path: str, record_schema: str) -> DataFrame:
    """Records from landed API response files, one JSON document per file.

    A page holds its records as a bare list, under ``results``, or under
    ``data`` (a list, or one object).  Values the request carried (such as
    ``year=2024/``) come from partition folders of the landed files.
    """
    pages = spark.read.option("wholetext", True).text(path)
    body = F.trim(F.col("value"))
    arr = f"array<{record_schema}>"
    bare = F.when(body.startswith("["), F.from_json(body, arr))
    results = F.from_json(body, f"struct<results:{arr}>").getField("results")
    data_list = F.from_json(body, f"struct<data:{arr}>").getField("data")
    data_one = F.from_json(body, f"struct<data:{record_schema}>").getField("data")
    records = F.coalesce(bare, results, data_list,
                         F.when(data_one.isNotNull(), F.array(data_one)))
    extra = [c for c in pages.columns if c != "value"]
    return pages.select(*extra, F.inline(F.coalesce(records, F.array().cast(arr))))


def read_page_table(spark: SparkSession, path: str, schema: T.StructType, since: str | None = None,
                    where: Column | None = None) -> DataFrame:
    """Landed API pages as a typed table; see ``read_api_pages``.

    ``since`` keeps pages from partition folders ``fetched=<date>`` of that
    date or later, ``where`` the records that meet a condition.
    """
    record = ",".join(f"`{f.name}`:string" for f in schema.fields)
    pages = read_api_pages(spark, path, f"struct<{record}>")
    if since:
        pages = pages.where(F.col("fetched").cast("string") >= since)
    rows = typed(pages, schema)
    return rows if where is None else rows.where(where)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """(year, iso3, population) from landed pages ``[metadata,
    observations]``, one row for every observation."""
    pages = spark.read.option("wholetext", True).text(path)
    found = F.from_json(F.get_json_object("value", "$[1]"), "array<struct<countryiso3code:string,date:string,value:string>>")
    rows = pages.select(F.inline(found))
    return rows.select(F.col("date").try_cast("int").alias("year"), F.col("countryiso3code").alias("iso3"),
                       F.col("value").try_cast("long").alias("population"))


def flatten_population(spark: SparkSession, path: str) -> DataFrame:
    """(year, iso3, population) from ``[metadata, observations]`` responses
    landed under ``iso3=<code>/`` folders; unreadable years are skipped,
    NULL populations kept."""
    pages = spark.read.option("wholetext", True).text(path)
    obs = F.from_json(F.get_json_object("value", "$[1]"), "array<struct<date:string,value:bigint>>")
    rows = pages.select(F.regexp_extract(F.input_file_name(), r"iso3=([^/]+)", 1).alias("iso3"),
                        F.inline_outer(obs))
    year = F.when(F.col("date").rlike(r"^[0-9]{4}$"), F.col("date").try_cast("int"))
    return (rows.select(year.alias("year"), F.upper(F.col("iso3")).alias("iso3"),
                        F.col("value").alias("population"))
            .filter(F.col("year").isNotNull() & (F.col("iso3") != "")))
