from pyspark.sql import functions as F

from reliefgap.functions import columns as C
from reliefgap.operators.coverage import month_label
from reliefgap.operators.crises import severity_class


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_json_first_unwraps_arrays_and_passes_other_text(spark):
    got = _one(spark, C.json_first, ['["AFG"]', '["NGA", "NER", "TCD"]', "[]", None, "AFG", "[broken",
                                     ' ["snm"]\t'])
    assert got == ["AFG", "NGA", None, None, "AFG", "[broken", "snm"]


def test_crisis_code_trims_and_upper_cases(spark):
    assert _one(spark, C.crisis_code, [' ["snm"]\t', "tem ", '["KCJ", "WJY"]']) == ["SNM", "TEM", "KCJ"]


def test_severity_class_boundaries(spark):
    got = _one(spark, severity_class, [0.0, 0.99, 1.0, 2.5, 3.5, 4.0, 5.0, 9.9, None], "double")
    assert got == ["Very Low", "Very Low", "Low", "Medium", "High", "Very High", "Very High",
                   "Very High", "Unknown"]


def test_plain_number_reads_only_plain_decimals(spark):
    got = _one(spark, C.plain_number, ["1069461", "170397.11", "", None, "NaN", "862,458", "0", " 12 "])
    assert got == [1069461.0, 170397.11, 0.0, 0.0, 0.0, 0.0, 0.0, 12.0]


def test_words_are_lower_cased_letter_and_digit_runs(spark):
    # made-up question text with mixed scripts
    got = _one(spark, C.words, ["WHICH  Crises in\tNarethves? HLYD22-EDU-100025 zém мпуйлб"])
    assert got == [["which", "crises", "in", "narethves", "hlyd22", "edu", "100025", "zém", "мпуйлб"]]


def test_grouped_numbers_round_the_binary_value(spark):
    df = spark.createDataFrame([(2.675, 1234.5, 0.00345)], "a double, b double, c double")
    r = df.select(C.ungrouped("a", 2), C.grouped("b", 0), C.ungrouped("c", 4)).first()
    assert tuple(r) == ("2.67", "1,234", "0.0034")


def test_python_float_text(spark):
    vals = [5.0, -0.125, 12345678.0, 1e-05, 1e16, 0.1 + 0.2, 1069461.0]
    assert _one(spark, C.py_float_text, vals, "double") == [repr(v) for v in vals]


def test_month_labels(spark):
    got = _one(spark, month_label, ["2024-01", "Jan2024", "Dec2021", "2024-13", "junk", None])
    assert got == ["2024-01", "2024-01", "2021-12", None, None, None]


def test_years_do_not_depend_on_the_session_time_zone(spark, sf001):
    from reliefgap.plans import crisis
    before = sorted(tuple(r) for r in crisis.hrp_funding_by_country_year(spark, sf001).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = sorted(tuple(r) for r in crisis.hrp_funding_by_country_year(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
