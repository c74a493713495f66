from pyspark.sql import functions as F

from trendlens.functions.text import mention_pattern
from trendlens.operators.filters import filter_bounding_box, filter_languages, filter_tracked_terms
from trendlens.operators.lines import split_post_lines, tokenize_lines

from tests.helpers import WATCH, lines_of


def _posts(spark, texts):
    rows = [(i, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "post_id long, ingested_at timestamp, text string")


def test_split_lines_breaks_and_empties(spark):
    texts = ["a\r\nb", "a\rb\nc", "", "end\n", "\n\n", "tab\there  x", None, "one"]
    got = split_post_lines(_posts(spark, texts)).orderBy("post_id", "line_no").collect()
    want = [(i, n, line) for i, t in enumerate(texts) if t is not None for n, line in enumerate(lines_of(t))]
    assert [(r.post_id, r.line_no, r.line) for r in got] == want
    assert all("\r" not in r.line and "\n" not in r.line for r in got)


def test_tokens_split_only_at_spaces(spark):
    # Tabs, no-break and zero-width spaces stay inside tokens; empty tokens are kept.
    texts = ["Forza  #Italia", " #COVID,\t#covid x​ ", "İSTANBUL ΟΔΟΣ"]
    lines = split_post_lines(_posts(spark, texts))
    got = tokenize_lines(lines).orderBy("post_id", "token_no").collect()
    want = [(i, n, tok) for i, t in enumerate(texts) for n, tok in enumerate(t.lower().split(" "))]
    assert [(r.post_id, r.token_no, r.token) for r in got] == want


def test_tracked_terms_match_at_word_edges(spark):
    texts = ["x #COVID, y", "##covid", "#covid19", "a#covid", "#covid_x", "(#covid)", None,
             "#mercedes-amg win", "#noahorin", "#orin!", "#covidé"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id long, text string")
    kept = {r.post_id for r in filter_tracked_terms(df, ["#covid", "#mercedes-amg", "#orin"]).collect()}
    assert kept == {0, 1, 5, 7, 9}


def test_mention_pattern_quotes_terms(spark):
    df = spark.createDataFrame([("a.b",), ("axb",)], "text string")
    pattern = mention_pattern(["a.b"])
    assert [r.text for r in df.where(F.col("text").rlike(pattern)).collect()] == ["a.b"]


def test_language_and_box_filters(spark):
    rows = [(1, "en", -130.0, -20.0), (2, "EN", 0.0, 0.0), (3, "en ", 0.0, 0.0), (4, None, 0.0, 0.0),
            (5, "und", 100.0, 50.0), (6, "en", None, 10.0), (7, "en", 100.5, 0.0), (8, "en", 10.0, None)]
    df = spark.createDataFrame(rows, "post_id long, lang string, lon double, lat double")
    assert {r.post_id for r in filter_languages(df).collect()} == {1, 6, 7, 8}
    assert {r.post_id for r in filter_languages(df, ["en", "und"]).collect()} == {1, 5, 6, 7, 8}
    assert {r.post_id for r in filter_bounding_box(df).collect()} == {1, 2, 3, 4, 5}


def test_watch_list_is_sorted_and_lowercase():
    assert WATCH == sorted(WATCH) and all(t == t.lower() for t in WATCH)
