"""Laws the jobs must keep for any input, checked on generated rows."""

import random
import uuid
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendlens.operators import hashtags as H
from trendlens.operators import polarity as P
from trendlens.operators.lines import split_post_lines
from trendlens.operators.topics import lines_with_topic, tag_line_topics
from trendlens.sources.snapshots import SnapshotWriter

from tests.helpers import TOPICS, WATCH

PIECES = WATCH + ["#COVID", "#covid,", "#italia!", "x", "", "Ferrari", "ocon", "red bull", "vb77", "\n", "\r\n",
                  "\t#covid", "Verstappen", "#Nintendo"]
texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map(" ".join), min_size=1, max_size=25)
FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _posts(spark, rows):
    return spark.createDataFrame([(i, None, t) for i, t in enumerate(rows)],
                                 "post_id long, ingested_at timestamp, text string")


@FAST
@given(rows=texts, seed=st.integers(0, 1000))
def test_counts_ignore_row_order(spark, rows, seed):
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    a = {r.tag: r.n for r in H.count_tags(H.tag_hits(_posts(spark, rows), WATCH)).collect()}
    b = {r.tag: r.n for r in H.count_tags(H.tag_hits(_posts(spark, shuffled), WATCH)).collect()}
    assert a == b
    assert sum(a.values()) == H.watched_tag_tokens(_posts(spark, rows), WATCH).count()


@FAST
@given(rows=texts)
def test_topic_tagging_equals_per_topic_filters(spark, rows):
    lines = split_post_lines(_posts(spark, rows))
    tagged = Counter((r.post_id, r.line_no, r.topic) for r in tag_line_topics(lines, TOPICS).collect())
    per_topic = Counter()
    for t in TOPICS:
        per_topic.update((r.post_id, r.line_no, t.topic) for r in lines_with_topic(lines, t).collect())
    assert tagged == per_topic


keys = st.text(st.characters(blacklist_characters="\t\r\n", blacklist_categories=("Cs",)), min_size=1, max_size=12)


@FAST
@given(pairs=st.lists(st.tuples(keys, st.integers(-10**12, 10**12)), max_size=8))
def test_snapshot_round_trip(spark, scratch, pairs):
    rows = [(k, n, i) for i, (k, n) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "key string, n long, ord int")
    writer = SnapshotWriter(f"{scratch}/{uuid.uuid4().hex}")
    writer.write(df, 0)
    back = [(r.key, r.n) for r in writer.read(0).orderBy("line_no").collect()]
    assert back == [(k, n) for k, n, _ in rows]


@FAST
@given(counts=st.lists(st.tuples(st.sampled_from([t.topic for t in TOPICS]), st.integers(0, 50),
                                 st.integers(0, 50), st.integers(0, 50)), max_size=5, unique_by=lambda x: x[0]))
def test_average_label_stays_in_range(spark, counts):
    df = spark.createDataFrame(counts, "topic string, positive long, neutral long, negative long")
    report = P.topic_report(df, TOPICS).collect()
    assert len(report) == len(TOPICS)
    for r in report:
        assert -1.0 <= r.avg_sentiment <= 1.0
        assert r.total == r.positive + r.neutral + r.negative
        if r.total == 0:
            assert r.avg_sentiment == 0.0 and r.net == 0
