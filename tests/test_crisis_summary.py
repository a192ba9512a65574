import os

import pytest
from conftest import assert_same_rows

from reliefgap.plans import crisis as P
from reliefgap.plans.sql import statement


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_crisis_summary_matches_sql(spark, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same_rows(P.crisis_summary(spark, root), root, statement("crisis_summary.sql"))


def test_crisis_summary_laws(spark, sf01):
    from pyspark.sql import functions as F
    df = P.crisis_summary(spark, sf01)
    states = {r[0] for r in df.select("funding_state").distinct().collect()}
    assert states == {"NO_HRP", "UNDERFUNDED", "INEFFICIENT", "ADEQUATE"}
    per = df.groupBy("iso3", "year", "month").agg(F.count("*").alias("n"), F.max("crisis_rank").alias("mx"))
    assert per.filter((F.col("n") > 8) | (F.col("n") != F.col("mx"))).count() == 0
    bad = df.filter(F.col("acaps_severity").between(0.5, 5)
                    & ~F.col("oversight_score").between(0, 5))
    assert bad.count() == 0
