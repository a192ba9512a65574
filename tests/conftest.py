import math
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = ["severity_feed", "crisis_impact", "funding_flows", "needs_figures",
          "response_plans", "plan_funding", "aid_projects", "population_counts",
          "country_geo", "risk_replies", "project_changes", "search_questions",
          "embeddings"]


def data_dir(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from reliefgap.session import build_session
    s = build_session("local[4]", shuffle_partitions=4,
                      extra={"spark.driver.memory": "4g",
                             "spark.sql.autoBroadcastJoinThreshold": "10MB"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


def duck(root: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    import datetime as dt
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    def k(x):
        if isinstance(x, float):
            x = float(f"{x:.6g}")
        return (x is None, str(type(x)), x if x is not None else 0)
    return tuple(k(x) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(spark_df, root, sql, columns=None):
    """The DataFrame holds the same multiset of rows as the SQL result."""
    names, expected = duck(root, sql)
    columns = columns or names
    assert spark_df.columns == names, (spark_df.columns, names)
    got = sorted(rows_of(spark_df, columns), key=_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert _same(g, e), (g, e)
