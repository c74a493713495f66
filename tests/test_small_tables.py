"""Jobs over small tables that the test writes, against results worked out by hand. All rows are made up."""

import json
import tempfile
from datetime import datetime, timedelta

import pytest

from trendlens.operators.hashtags import count_tags, tag_hits
from trendlens.plans import archive, snapshots, teams, trends
from trendlens.sources.tables import watch_terms

from tests.helpers import RULES, TOPICS, lexicon_df, topic_keywords_df

POST = ("post_id long, created_at timestamp, author_id long, author_handle string, text string, lang string, "
        "lon double, lat double, ingested_at timestamp")
DAY = datetime(2026, 5, 4, 12)

#: Day, author, text and language of each post.
POSTS = [
    (0, 1, "#Covid #covid old", "en"),
    (7, 1, "#covid #covid #COVID\n#new ferrari sainz good", "en"),
    (7, 2, "#new ferrari is not good", "en"),
    (7, 2, "#covid", "it"),
    (8, 3, "Leclerc and ferrari: terrible! hamilton", "en"),
    (8, 3, None, "en"),
    (8, None, "", "en"),
]


def _message(i, text, late=0, **other):
    posted = DAY + timedelta(hours=i)
    value = {"id": i, "text": text, "lang": "en", "created_at": f"{posted:%a %b %d %H:%M:%S} +0000 {posted:%Y}"} | other
    return posted + timedelta(seconds=late), json.dumps(value)


#: Arrival time and value of each message on the channel "trends".
MESSAGES = [
    _message(0, "#covid one\n\n two\t#covid ", 7200),
    _message(0, "#covid late", 7201),
    _message(0, "nothing tracked"),
    _message(1, "#covid", lang="it"),
    (DAY, '{"delete":{"status":{"id":2,"user_id":7}}}'),
    (DAY, '{"delete":{"status":{"id":2,"user_id":7}}}'),
    (DAY, '{"delete":{"status":{"id":"3"}}}'),
    (DAY, '{"text":"cut off'),
]


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="trendlens-tables-")
    times = [DAY + timedelta(days=d) for d, *_ in POSTS]
    posts = [(i, at, author, None, text, lang, None, None, at) for i, (at, (_, author, text, lang)) in enumerate(zip(times, POSTS))]
    names = [(t.topic, t.display_name, t.display_order) for t in TOPICS]
    rules = [(w, "booster" if x > 0 else "dampener", x) for w, x in RULES.modifiers.items()]
    rules += [(w, "negator", x) for w, x in RULES.negators.items()]
    frames = {
        "posts": spark.createDataFrame(posts, POST),
        "feed_messages": spark.createDataFrame([(i, "trends", at, value) for i, (at, value) in enumerate(MESSAGES)],
                                               "seq_no long, channel string, received_at timestamp, value string"),
        "watch_tags": spark.createDataFrame([("trends", "#covid"), ("trends", "#new"), ("teams", "#ferrari")],
                                            "watch_set string, tag string"),
        "topic_keywords": topic_keywords_df(spark),
        "topics": spark.createDataFrame(names, "topic string, display_name string, display_order int"),
        "lexicon": lexicon_df(spark),
        "sentiment_rules": spark.createDataFrame(rules, "word string, kind string, weight double"),
        "snapshot_lines": spark.createDataFrame([(1, "trends", 0, 0, "#covid\t3", True, DAY), (1, "trends", 0, 1, "bad", True, DAY)],
                                                "run_id long, job string, batch_id long, line_no int, line string, "
                                                "committed boolean, written_at timestamp"),
    }
    for name, df in frames.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rising_hashtags(spark, tables):
    got = [(r.day.day, r.rank, r.tag, r.n, r.week_before, r.rise) for r in trends.rising_hashtags(spark, tables).collect()]
    assert sorted(got) == [(11, 1, "#new", 2, 0, 2), (11, 2, "#covid", 3, 2, 1)]


def test_approximate_tag_summaries_are_exact_on_few_tags(spark, tables):
    assert _rows(trends.approx_top_hashtags(spark, tables)) == [("#covid", 5, 1), ("#new", 2, 2)]
    assert _rows(trends.approx_distinct_authors_per_tag(spark, tables)) == [("#covid", 1), ("#new", 2)]


def test_console_lines(spark, tables):
    header, *lines = [r.line for r in trends.console_snapshot_lines(spark, tables).orderBy("line_no").collect()]
    assert header.startswith("-----------")
    assert lines == ["#covid" + " " * 35 + "5", "#new" + " " * 37 + "2"]


def test_keywords_of_the_same_lines(spark, tables):
    got = {(r.keyword_a, r.keyword_b): (r.lines, r.lines_a, r.lines_b, r.overlap) for r in teams.topic_keyword_cooccurrence(spark, tables).collect()}
    assert got == {
        ("ferrari", "sainz"): (1, 3, 1, 1 / 3),
        ("ferrari", "leclerc"): (1, 3, 1, 1 / 3),
        ("ferrari", "hamilton"): (1, 3, 1, 1 / 3),
        ("hamilton", "leclerc"): (1, 1, 1, 1.0),
    }


def test_words_behind_the_sentiment(spark, tables):
    # "good" counts 2, and 2 * -0.74 after "not"; "terrible!" matches as a word.
    assert _rows(teams.topic_opinion_words(spark, tables)) == [
        ("ferrari", "Negative", 1, "terrible", 1, -3.0), ("ferrari", "Positive", 1, "good", 2, 0.52),
        ("mercedes", "Negative", 1, "terrible", 1, -3.0)]


def test_deleted_posts_go(spark, tables):
    left = archive.apply_delete_notices(spark, tables)
    assert sorted(r.post_id for r in left.collect()) == [0, 1, 3, 4, 5, 6]
    assert left.columns == [c.split()[0] for c in POST.split(", ")]


def test_bad_snapshot_lines_are_dropped(spark, tables):
    assert _rows(snapshots.read_result_snapshot(spark, tables)) == [(1, "trends", 0, 0, "#covid", 3)]


def test_long_watch_lists(spark):
    watch = spark.range(10_001).selectExpr("'trends' AS watch_set", "concat('#tag', id) AS tag")
    posts = spark.createDataFrame([("#tag0 #tag10000 #tag10001 #TAG0",)], "text string")
    assert _rows(count_tags(tag_hits(posts, watch_terms(watch)))) == [("#tag0", 2), ("#tag10000", 1)]


def test_plans_stay_lean(spark, tables):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert plan(archive.latest_post_versions(spark, tables)).count("Exchange") == 1
    assert "FileScan" not in plan(teams.union_topic_branches(spark, tables))
