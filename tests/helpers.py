"""Builders of small raw tables for tests (rows are made up for the tests)."""

import datetime as dt

from reliefgap.sources.tables import SCHEMAS


def ts(y, m=1, d=1):
    return dt.datetime(y, m, d, tzinfo=dt.timezone.utc)


def raw(spark, table, rows):
    """A DataFrame with the declared schema of ``table``; absent fields NULL."""
    schema = SCHEMAS[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
