"""Live hashtag jobs against plain-Python versions, over several micro-batches and a restart. All messages are made up here."""

import json
import random
import re

import pytest
from trendlens.streaming import live_tags

HOUR = live_tags.HOUR
START = 1_780_000_000_000_000 // HOUR * HOUR
TAGS = ["#covid", "#italia"]


def made_up_feed():
    """Rows (at, seq_no, channel, value) in order: a quiet tag that bursts, copies and resends, posts and their deletions."""
    draw, rows, at = random.Random(11), [], START
    for i in range(700):
        at += draw.randrange(HOUR // 4) if not 300 < i < 380 else draw.randrange(HOUR // 60)
        tag = draw.choice(["#COVID", "#covid #covid", "#italia", "#italia,", "#", "none", "#New"]) if not 300 < i < 380 else "#italia x\n#new"
        text = f"{tag} number {i if draw.random() < 0.8 else i % 5}"
        post = {"text": text, "lang": draw.choice(["en", "en", "en", "fr"]), "id": draw.choice([i, i, i // 2, None, "12"])}
        value = json.dumps(post) if draw.random() < 0.93 else "{"
        if draw.random() < 0.12:
            value = json.dumps({"delete": {"status": {"id": draw.randrange(i + 40)}}})
        channel = "teams" if draw.random() < 0.1 else "trends"
        rows.append((at, i, channel, value))
        if draw.random() < 0.15:
            late = at + draw.choice([0, 1, 24 * HOUR, 24 * HOUR + 1]) if draw.random() < 0.5 else at + draw.randrange(30 * HOUR)
            rows.append((late, i + 5000, channel, value))
    return sorted(rows)


@pytest.fixture(scope="module")
def feed():
    return made_up_feed()


def english(feed, channel="trends"):
    for at, seq, where, value in feed:
        post = json.loads(value) if value != "{" else {}
        if where == channel and "text" in post and post["lang"] == "en":
            yield at, value, post["id"] if isinstance(post["id"], int) else None, re.split("[ \n]", post["text"].lower())


def options(**more):
    return {"trigger": {"availableNow": True}, "max_files_per_trigger": 1, "state_partitions": 2, **more}


def test_repeats_are_found_across_batches(spark):
    """A resent message counts again only more than a day after it last came, in this batch or before."""
    rows = [("a", 0, 1), ("a", 24 * HOUR, 2), ("a", 48 * HOUR + 1, 3), ("b", 5, 4), ("b", 5, 5), ("c", 30 * HOUR, 6), ("d", 30 * HOUR, 7)]
    posts = spark.createDataFrame(rows, "message string, at long, seq_no long")
    seen = spark.createDataFrame([("c", 6 * HOUR), ("d", 6 * HOUR - 1)], "message string, last long")
    found = live_tags.without_repeats(posts, seen)
    assert {r.seq_no for r in found.where("repeated").collect()} == {2, 5, 6} and found.count() == len(rows)
    assert "Pandas" not in found._jdf.queryExecution().toString()
