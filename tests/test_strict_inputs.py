"""Odd inputs that must neither lose rows nor be misread (made up for the tests)."""

from reliefgap.functions import columns as C
from reliefgap.operators.projects import _strangest
from reliefgap.operators.risks import parse_replies
from reliefgap.sources.files import read_tagged_csv
from reliefgap.streaming import impact_history


def test_only_arrays_of_strings_are_unwrapped(spark):
    texts = ['["a"]', '["a\\"b", "c"]', "[]", "['a']", "[1,2]", '["a"] junk', "[broken", "AEU", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", C.json_first("t").alias("v"), C.json_string_array("t").alias("a")).collect()
    assert [r.v for r in rows] == ["a", 'a"b', None, *texts[3:]]
    assert [r.a is not None for r in rows] == [True, True, True] + [False] * 6


def test_replies_with_trailing_text_or_single_quotes_are_unreadable(spark):
    texts = ['[{"iso3": "AAA"}]', "[{'iso3': 'AAA'}]", '[{"iso3": "AAA"}] and [more]']
    rows = parse_replies(spark.createDataFrame(list(enumerate(texts)), "reply_id long, reply_text string")).orderBy("reply_id").collect()
    assert [r.reason is None for r in rows] == [True, False, False]


def test_data_cells_may_start_with_a_hash(spark, tmp_path):
    (tmp_path / "x.csv").write_text("code,n\n#code,#n\n#12,3\nb,4\n")
    rows = read_tagged_csv(spark, str(tmp_path / "x.csv"), spark.createDataFrame([], "code string, n int").schema).collect()
    assert [tuple(r) for r in rows] == [("#12", 3), ("b", 4)]


def test_a_tenth_is_flagged_when_scores_tie(spark):
    for scores, cut in (([0.9] * 40 + [0.1] * 160, 0.9), ([0.5] * 200, 0.5)):
        rows = spark.createDataFrame(list(enumerate(scores)), "row_key long, iso_score double")
        assert abs(rows.where(_strangest(rows, "row_key", cut, 0.1)).count() - 20) <= 1


def test_an_interrupted_write_changes_no_history(spark, sf001, tmp_path):
    impact = spark.read.parquet(f"{sf001}/crisis_impact.parquet")
    history = str(tmp_path / "history")
    impact_history.append_batch(spark, impact, history, str(tmp_path / "staging"))
    before = impact_history.current(spark, history).count()
    month = next(p.name for p in (tmp_path / "history" / "seq=1").iterdir() if p.name.startswith("year_month="))
    (tmp_path / "history" / "seq=2" / month).mkdir(parents=True)
    part = next((tmp_path / "history" / "seq=1" / month).glob("part-*"))
    spark.read.parquet(str(part)).limit(1).write.mode("append").parquet(str(tmp_path / "half"))
    for p in (tmp_path / "half").glob("part-*"):
        (tmp_path / "history" / "seq=2" / month / p.name).write_bytes(p.read_bytes())
    assert before > 0 and impact_history.current(spark, history).count() == before
