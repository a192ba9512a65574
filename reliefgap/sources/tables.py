"""Declared schemas of the raw feeds and a loader that enforces them.

Every raw table is read with its declared ``StructType``; nothing is
inferred.  A file that lacks a required column fails the job instead of
silently yielding NULLs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NAME_STRUCT = T.ArrayType(_schema(("name", S)))

SCHEMAS: dict[str, T.StructType] = {
    "severity_feed": _schema(
        ("crisis_id", S), ("iso3", S), ("country", S), ("crisis_name", S),
        ("year", I), ("month", I), ("filter_date", S),
        ("inform_severity_index", D), ("inform_severity_category", S),
        ("people_in_need", D), ("regional_or_country", S),
        ("individual_aggregated", S), ("connected_crises", S), ("drivers", S),
        ("published_at", TS)),
    "crisis_impact": _schema(
        ("fetched_at", TS), ("year_month", S), ("kind", S), ("crisis_id", S),
        ("crisis_code", S), ("record_key", S), ("percent_affected_pop", D),
        ("people_in_minimal", D), ("people_in_stressed", D),
        ("people_in_moderate", D), ("people_in_severe", D),
        ("people_in_extreme", D)),
    "funding_flows": _schema(
        ("location_code", S), ("location_name", S), ("appeal_code", S),
        ("appeal_name", S), ("appeal_type", S), ("requirements_usd", D),
        ("funding_usd", D), ("funding_pct", D),
        ("reference_period_start", TS), ("reference_period_end", TS)),
    "needs_figures": _schema(
        ("location_code", S), ("location_name", S), ("admin1_code", S),
        ("admin1_name", S), ("admin2_code", S), ("admin2_name", S),
        ("admin_level", I), ("sector_code", S), ("sector_name", S),
        ("population_status", S), ("population", L),
        ("reference_period_start", TS), ("reference_period_end", TS)),
    "response_plans": _schema(
        ("plan_id", L), ("request_year", I), ("code", S), ("plan_name", S),
        ("plan_version", _schema(("id", L), ("name", S))), ("type_name", S),
        ("locations", T.ArrayType(_schema(("iso3", S), ("name", S)))),
        ("location_codes", S), ("years", S), ("start_date", DT),
        ("end_date", DT), ("orig_requirements", D),
        ("revised_requirements", D), ("total_funding", D), ("categories", S)),
    "plan_funding": _schema(
        ("country_code", S), ("plan_id", L), ("name", S), ("code", S),
        ("type_id", L), ("type_name", S), ("start_date", DT), ("end_date", DT),
        ("year", I), ("requirements", D), ("funding", D),
        ("percent_funded", D)),
    "aid_projects": _schema(
        ("project_id", L), ("code", S), ("plan_id", L), ("year", I),
        ("name", S), ("description", S), ("objectives", S),
        ("current_requested_funds", S), ("orig_requested_funds", S),
        ("global_clusters", NAME_STRUCT), ("sectors", NAME_STRUCT),
        ("fetched_at", TS)),
    "population_counts": _schema(("year", I), ("iso3", S), ("population", L)),
    "country_geo": _schema(
        ("iso3", S), ("name", S), ("centroid_lat", D), ("centroid_lng", D),
        ("shape_geojson", S)),
    "risk_replies": _schema(
        ("reply_id", L), ("created_at", TS), ("model_name", S),
        ("reply_text", S)),
    "project_changes": _schema(
        ("change_seq", L), ("changed_at", TS), ("op", S), ("project_key", S),
        ("iso3", S), ("year", I), ("cluster", S), ("requested_funds", D),
        ("target_beneficiaries", L), ("text_blob", S)),
    "search_questions": _schema(
        ("question_id", L), ("asked_at", TS), ("kind", S), ("question", S),
        ("project_code", S), ("k", I)),
    "project_vectors": _schema(
        ("vector_id", L), ("project_key", S), ("model_name", S),
        ("embedded_at", TS), ("embedding", T.ArrayType(T.FloatType()))),
    "embeddings": _schema(
        ("vec_id", L), ("embedding", T.ArrayType(T.FloatType())),
        ("label", I)),
}


class MissingColumnError(ValueError):
    """Raised when a landed file lacks a column its declared schema needs."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_columns(found: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"{name}: missing required columns {missing}")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema.

    The file footer is checked first so that a missing column raises
    ``MissingColumnError``; the declared schema is then applied on read,
    which keeps column pruning and filter pushdown at the scan.
    """
    path = table_path(root, name)
    declared = SCHEMAS[name]
    check_columns(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy accessor for the raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load(self.spark, self.root, name)
        raise AttributeError(name)
