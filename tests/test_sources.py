"""Sources and sinks: declared schemas, CSV readers, writers, SQL views."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliefgap.plans.landing import ingest_landed_files
from reliefgap.sources import files, sinks
from reliefgap.sources.tables import SCHEMAS, MissingColumnError, check_columns, load


def test_missing_required_column_fails(spark, tmp_path):
    spark.range(3).withColumnRenamed("id", "year").write.parquet(str(tmp_path / "population_counts.parquet"))
    with pytest.raises(MissingColumnError):
        load(spark, str(tmp_path), "population_counts")


def test_declared_schema_is_applied(spark, sf001):
    df = load(spark, sf001, "severity_feed")
    assert dict(df.dtypes)["published_at"] == "timestamp"
    check_columns(df.schema, df.schema, "severity_feed")


def test_write_table_reports_rows_and_partitions(spark, tmp_path):
    df = spark.range(10).withColumn("year", (F.col("id") % 2 + 2024).cast("int"))
    out = str(tmp_path / "t")
    assert sinks.write_table(df, out, columns=["year", "id"], partition_by=["year"]) == 10
    assert {"_SUCCESS", "year=2024", "year=2025"} <= set(os.listdir(os.path.join(out, "version=1")))
    assert sinks.read_table(spark, out).count() == 10
    # a second publish replaces the current table and deletes nothing
    assert sinks.write_table(df.limit(3).select("id"), out) == 3
    assert sorted(os.listdir(out)) == ["version=1", "version=2"]
    assert sinks.read_table(spark, out).columns == ["id"]


def test_csv_round_trip_keeps_order_and_empty_missing(spark, tmp_path):
    df = spark.createDataFrame([(1, None, '["a", "b"]')], "a int, b string, c string")
    out = str(tmp_path / "csv")
    assert sinks.write_csv(df, out, ["c", "a", "b"]) == 1
    cur = sinks.current_version_path(spark, out)
    text = "".join(open(os.path.join(cur, f)).read() for f in sorted(os.listdir(cur)) if f.endswith(".csv"))
    assert text.splitlines()[0] == "c,a,b"
    back = spark.read.option("header", True).option("escape", '"').csv(cur).first()
    assert (back.c, back.a, back.b) == ('["a", "b"]', "1", None)


def test_severity_csv_headers_and_aliases(spark, tmp_path):
    p = tmp_path / "sev.csv"
    # made-up severity feed rows with raw headers
    p.write_text('ISO3,Country,CRISIS ID,INFORM Severity Index,INFORM Severity category\n'
                 '"[""AAA""]","[""Land""]",AAA001,3.5,High\n')
    df = files.read_severity_csv(spark, [str(tmp_path / "absent.csv"), str(p)])
    assert df.columns == ["iso3", "country_name", "crisis_id", "acaps_severity", "severity_class"]
    assert df.first().iso3 == '["AAA"]'
    bad = tmp_path / "bad.csv"
    bad.write_text("iso3,name\nAAA,x\n")
    with pytest.raises(MissingColumnError):
        files.read_severity_csv(spark, [str(bad)])


def test_tagged_csv_drops_the_tag_row(spark, tmp_path):
    p = tmp_path / "rf.csv"
    p.write_text("countryCode,year,requirements\n#country+code,#date+year,#value\nAAA,2024,10.5\nBBB,x,\n")
    schema = T.StructType([T.StructField("countryCode", T.StringType()), T.StructField("year", T.IntegerType()),
                           T.StructField("requirements", T.DoubleType())])
    rows = [tuple(r) for r in files.read_tagged_csv(spark, str(p), schema).collect()]
    assert rows == [("AAA", 2024, 10.5), ("BBB", None, None)]


def test_sql_over_named_tables(spark, sf001):
    assert files.register_tables(spark, sf001, ["country_geo"]) == ["country_geo"]
    n = files.query_tables(spark, "SELECT count(*) AS n FROM country_geo WHERE iso3 <> :code",
                           {"code": "-99"}).first().n
    assert n > 0


def test_api_pages_accept_every_envelope(spark, tmp_path):
    # made-up response pages in the four envelope shapes
    base = tmp_path / "pages" / "year=2024"
    base.mkdir(parents=True)
    (base / "a.json").write_text('[{"id": 1, "name": "a"}, {"id": 2, "name": "b"}]')
    (base / "b.json").write_text('{"results": [{"id": 3, "name": "c"}]}')
    (base / "c.json").write_text('{"data": [{"id": 4, "name": "d"}]}')
    (base / "d.json").write_text('{"data": {"id": 5, "name": "e"}}')
    (base / "e.json").write_text('{"error": "rate limited"}')
    df = files.read_api_pages(spark, str(tmp_path / "pages"), "struct<id:bigint,name:string>")
    assert sorted((r.id, r.name, r.year) for r in df.collect()) == \
        [(1, "a", 2024), (2, "b", 2024), (3, "c", 2024), (4, "d", 2024), (5, "e", 2024)]


def test_population_responses_flatten(spark, tmp_path):
    d = tmp_path / "pop" / "iso3=aaa"
    d.mkdir(parents=True)
    # made-up population response: metadata, then observations
    d.joinpath("p.json").write_text('[{"page": 1}, [{"date": "2023", "value": 10}, '
                                    '{"date": "2022", "value": null}, {"date": "MRV", "value": 5}]]')
    out = sorted(tuple(r) for r in files.flatten_population(spark, str(tmp_path / "pop")).collect())
    assert out == [(2022, "AAA", None), (2023, "AAA", 10)]


# made-up plan rows: tags, quotes, line breaks, edge spaces and empty texts are data
PLAN_LINES = ('name,code,year,note\n#name,#code,#date+year,#note\n#name,#code,#date+year,#note\n#12,,,\n'
              '" a ""b"" ","x\r\ny",2024,""\n')


def test_only_the_tag_line_is_removed(spark, tmp_path):
    for n in range(3):
        (tmp_path / f"{n}.csv").write_text(PLAN_LINES, newline="")
    schema = T.StructType.fromDDL("year int, name string, code string, note string")
    want = [(None, "#12", None, None), (None, "#name", "#code", "#note"), (2024, ' a "b" ', "x\r\ny", "")]
    for rows in (files.read_csv_table(spark, str(tmp_path), schema, tag_line=True), files.read_tagged_csv(spark, str(tmp_path), schema)):
        assert sorted(map(tuple, rows.collect()), key=str) == sorted(want * 3, key=str)


def test_headers_may_differ_between_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("﻿Crisis ID,INFORM Severity Index\nAAA001,3.5\n")
    (tmp_path / "b.csv").write_text("Severity,extra,crisis id\n4,x,AAA002\nbad,x,AAA003\n")
    schema = T.StructType.fromDDL("crisis_id string, inform_severity_index double")
    names = {"severity": "inform_severity_index"}
    rows = files.read_csv_table(spark, str(tmp_path), schema, names).collect()
    assert sorted(map(tuple, rows)) == [("AAA001", 3.5), ("AAA002", 4.0), ("AAA003", None)]
    (tmp_path / "c.csv").write_text("crisis id\nAAA004\n")
    with pytest.raises(MissingColumnError):
        files.read_csv_table(spark, str(tmp_path), schema, names)


def test_pages_become_a_typed_table(spark, tmp_path):
    for day, text in (("2024-01-01", '[{"code": " a", "n": 7, "at": "2024-05-01 01:02:03.000004"}]'), ("2024-02-01", '{"results": [{"n": "x"}, {"code": "", "n": 1e3}]}')):
        (tmp_path / f"fetched={day}").mkdir()
        (tmp_path / f"fetched={day}" / "p.json").write_text(text)
    schema = T.StructType.fromDDL("code string, n double, at timestamp")
    rows = files.read_page_table(spark, str(tmp_path), schema).collect()
    assert {(r.code, r.n, r["at"].microsecond if r["at"] else None) for r in rows} == {(" a", 7.0, 4), (None, None, None), ("", 1000.0, None)}
    assert files.read_page_table(spark, str(tmp_path), schema, since="2024-01-15", where=F.col("n").isNotNull()).collect()[0].n == 1000


def test_landed_files_are_published_and_reported(spark, tmp_path):
    landed = tmp_path / "landed"
    pages = {"funding": '{"data": [{"location_code": "AAA", "requirements_usd": 5, "reference_period_start": "2024-01-01"}]}',
             "population": '[{"page": 1}, [{"countryiso3code": "AAA", "date": "2023", "value": 9}, {"countryiso3code": "", "date": "2023", "value": null}]]'}
    for source, text in pages.items():
        (landed / source).mkdir(parents=True)
        (landed / source / "1.json").write_text(text)
    for source, table in (("severity", "severity_feed"), ("plans", "plan_funding")):
        (landed / source).mkdir()
        names = SCHEMAS[table].names
        row = {"crisis_id": "A1", "country_code": "AAA", "year": "2024", "inform_severity_index": "2.5", "requirements": "7"}
        lines = [names, *([[f"#{n}" for n in names]] if source == "plans" else []), [row.get(n, "") for n in names]]
        (landed / source / "1.csv").write_text("".join(",".join(x) + "\n" for x in lines))
    got = ingest_landed_files(spark, str(landed), str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect())) == [("funding", 2024, 1, 1, 5.0), ("plans", 2024, 1, 1, 7.0),
                                                 ("population", 2023, 2, 1, 9.0), ("severity", 2024, 1, 1, 2.5)]
    (landed / "population" / "1.json").write_text('[{}, [{"date": "2023", "value": 9}]]')
    with pytest.raises(MissingColumnError):
        ingest_landed_files(spark, str(landed), str(tmp_path / "again"))
