from pyspark.sql import functions as F

from trendlens.functions.sentiment import score_lines
from trendlens.operators import polarity as P
from trendlens.operators.lines import split_post_lines
from trendlens.operators.topics import tag_line_topics, topics_of

from tests.helpers import RULES, TOPICS, lexicon_df

LINES = ["Ferrari is great", "FERRARI IS GREAT", "Leclerc and Sainz on track", "Hamilton vs Verstappen is terrible",
         "Bottas is not good", "#RedBullRacing is very good!", "Perez is good but bad", "Sainz good bad!",
         "coconut :)", "Red Bull is great"]


def _labelled(spark, texts):
    posts = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)],
                                  "post_id long, ingested_at timestamp, text string")
    lines = split_post_lines(posts)
    tagged = lines.withColumn("topics", topics_of(F.lower("line"), TOPICS)).where(F.size("topics") > 0)
    scored = P.label_polarity(score_lines(tagged, lexicon_df(spark), RULES))
    return scored.withColumn("topic", F.explode("topics"))


def test_topic_tagging_is_substring_and_once_per_topic(spark):
    posts = spark.createDataFrame([(i, None, t) for i, t in enumerate(LINES)],
                                  "post_id long, ingested_at timestamp, text string")
    got = {}
    for r in tag_line_topics(split_post_lines(posts), TOPICS).collect():
        got.setdefault(r.post_id, []).append(r.topic)
    assert got[2] == ["ferrari"] and sorted(got[3]) == ["mercedes", "redbull"] and got[8] == ["alpine"]
    assert 9 not in got


def test_report_over_worked_lines(spark):
    counts = P.polarity_counts(_labelled(spark, LINES))
    report = {r.topic: tuple(r)[1:] for r in P.topic_report(counts, TOPICS).collect()}
    assert report["RedBull"][:5] == (1, 0, 2, 3, -1) and abs(report["RedBull"][5] + 1 / 3) < 1e-12
    assert report["Ferrari"] == (2, 2, 0, 4, 2, 0.5)
    assert report["AstonMartin"] == (0, 0, 0, 0, 0, 0.0)
    assert report["Mercedes"] == (0, 0, 2, 2, -2, -1.0)
    assert report["Alpine"] == (1, 0, 0, 1, 1, 1.0)
    keys = P.sort_by_key(P.snapshot_keys(counts)).collect()
    assert len(keys) == 12 and keys[0].key == "redbullPositive" and keys[-1].key == "alpineNegative"
    assert not any(k.key.startswith("astonmartin") for k in keys)


def test_line_framing(spark):
    counts = {r.topic: (r.positive, r.neutral, r.negative)
              for r in P.polarity_counts(_labelled(spark, ["Ferrari\nis great"])).collect()}
    assert counts == {"ferrari": (0, 1, 0)}


def test_indicator_rows_sum_to_lines(spark):
    lab = _labelled(spark, LINES)
    ind = P.indicator_rows(lab, ["post_id", "line_no"])
    assert ind.count() == 3 * lab.count()
    assert ind.agg(F.sum("n")).first()[0] == lab.count()
    sums = {r.key: r.s for r in ind.groupBy("key").agg(F.sum("n").alias("s")).collect()}
    assert sums == {r.key: r.n for r in P.snapshot_keys(P.polarity_counts(lab)).collect()}
