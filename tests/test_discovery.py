"""Discovery jobs against plain-Python versions over a few hundred posts made up here."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import combinations

import pytest

from trendlens.plans import archive, discovery, teams, trends
from tests.helpers import RULES, TOPICS, WATCH, lexicon_df, topic_keywords_df

START = datetime(2026, 5, 4, tzinfo=timezone.utc)
POST = ("post_id long, created_at timestamp, author_id long, author_handle string, text string, lang string, "
        "lon double, lat double, ingested_at timestamp")


def made_up_posts():
    draw, rows, at = random.Random(4), [], START
    for i in range(900):
        at += timedelta(seconds=draw.choice([1, 60, 1799, 1800, 1801, 9000]))
        day = (at - START).days
        tags = draw.choice([["#covid"], ["#Race", "#lap"], ["#race", "#lap", "#pit"], ["#italia"], ["#covid", "#spam"], []])
        tags = [*tags, "#late"] if day > 14 and draw.random() < 0.6 else tags
        words = draw.choices(["fast", "Tyres", "(box)", "slow!", "sainzy", "red", "alpine", "ferrari", "hamilton"], k=6)
        author = 7 if "#spam" in tags else draw.randrange(6)
        text = draw.choice([None, "", "same #covid"]) if draw.random() < 0.1 else " ".join(words + tags[:2]) + "\n" + " ".join(tags[2:] + words[:3])
        rows.append((i, at, author, None, text, draw.choice(["en", "en", "en", "fr", None]), None, None, at))
        if draw.random() < 0.1:
            rows.append((i, at, author, None, "edited #covid", "en", None, None, at + timedelta(days=1)))
    return [*rows, rows[5], rows[5]]


@pytest.fixture(scope="module")
def posts():
    return made_up_posts()


@pytest.fixture(scope="module")
def tables(spark, posts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rules = [(w, "booster" if x > 0 else "dampener", x) for w, x in RULES.modifiers.items()] + [(w, "negator", x) for w, x in RULES.negators.items()]
    feed = [(1, "trends", START + timedelta(days=90), '{"id":3,"text":"#covid ferrari is great","lang":"en"}'),
            (2, "teams", START, '{"delete":{"status":{"id":4}}}'), (3, "teams", START, '{"delete":{"status":{"id":2000}}}'),
            (4, "teams", START + timedelta(days=91), '{"id":2000,"text":"#covid back","lang":"en"}'), (5, "teams", START, "{")]
    frames = {
        "posts": spark.createDataFrame(posts, POST),
        "feed_messages": spark.createDataFrame(feed, "seq_no long, channel string, received_at timestamp, value string"),
        "watch_tags": spark.createDataFrame([(t, "trends", START) for t in WATCH], "tag string, watch_set string, added_at timestamp"),
        "topic_keywords": topic_keywords_df(spark),
        "topics": spark.createDataFrame([(t.topic, t.display_name, t.display_order) for t in TOPICS], "topic string, display_name string, display_order int"),
        "lexicon": lexicon_df(spark).selectExpr("*", "1.0D AS std_dev"),
        "sentiment_rules": spark.createDataFrame(rules, "word string, kind string, weight double"),
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


def tokens(text):
    return re.split(" |\n", (text or "").lower())


def hashtags(text):
    return {x for x in tokens(text) if x.startswith("#") and len(x) > 1}


def english(posts):
    return [(at, author, text) for _, at, author, _, text, lang, *_ in posts if lang == "en"]


def test_communities(spark, tables, posts):
    n, both, authors, root = Counter(), Counter(), defaultdict(set), {}
    for _, author, text in english(posts):
        n.update(hashtags(text))
        for pair in combinations(sorted(hashtags(text)), 2):
            both[pair] += 1
            authors[pair].add(author)
    links = [(a, b) for (a, b), x in both.items() if x / (n[a] + n[b] - x) >= 0.05 and len(authors[a, b]) >= 3]

    def top(tag):
        while root.setdefault(tag, tag) != tag:
            tag = root[tag]
        return tag

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    degree = Counter(x for pair in links for x in pair)
    size = Counter(top(x) for x in degree)
    found = {tuple(r) for r in discovery.hashtag_communities(spark, tables).collect()}
    assert found == {(x, top(x), size[top(x)], degree[x]) for x in degree} and "#spam" not in degree and len(found) > 3


def test_sessions(spark, tables, posts):
    latest, want = {}, {}
    for post in posts:
        if post[0] not in latest or latest[post[0]][8] < post[8]:
            latest[post[0]] = post
    last = {}
    for _, at, author, _, text, *_ in sorted(latest.values(), key=lambda x: x[1]):
        if author not in last or at - last[author][1] >= timedelta(minutes=30):
            last[author] = (at, at)
        start = last[author][0]
        last[author] = (start, at)
        row = want.setdefault((author, start), [at, 0, set(), 0])
        row[0], row[1], row[3] = at, row[1] + 1, row[3] + sum(x in WATCH for x in tokens(text))
        row[2] |= {text} - {None}
    utc = lambda x: x.astimezone(timezone.utc)
    found = {(r.author_id, utc(r.started_at)): (utc(r.ended_at), r.posts, r.texts, r.tag_hits) for r in discovery.posting_sessions(spark, tables).collect()}
    assert found == {k: (a, n, len(texts), hits) for k, (a, n, texts, hits) in want.items()}
    assert sum(x[1] for x in found.values()) == 900 and max(x[1] for x in found.values()) > 2


def test_turning_points(spark, tables, posts):
    total, used = Counter(), defaultdict(Counter)
    for at, _, text in english(posts):
        total[(at - START).days] += 1
        for tag in hashtags(text):
            used[tag][(at - START).days] += 1
    first, last = min(total), max(total)
    found = {r.tag: r for r in discovery.trend_turning_points(spark, tables).collect()}
    assert set(found) == {tag for tag, days in used.items() if len(days) >= 14} and len(found) > 3
    for tag, r in found.items():
        shares = [used[tag][d] / total[d] if total[d] else 0.0 for d in range(first, last + 1)]
        spread = lambda x: sum((y - sum(x) / len(x)) ** 2 for y in x)
        sums = {cut: spread(shares[:cut]) + spread(shares[cut:]) for cut in range(7, len(shares) - 6)}
        cut = min(sums, key=sums.get)
        assert r.turned_on == date(2026, 5, 4) + timedelta(days=first + cut)
        want = (sum(shares[:cut]) / cut, sum(shares[cut:]) / (len(shares) - cut), 1 - sums[cut] / spread(shares))
        assert (r.share_before, r.share_after, r.strength) == pytest.approx(want, abs=1e-9)


def test_suggested_keywords(spark, tables, posts):
    lines = [line.lower() for _, _, text in english(posts) if text is not None for line in text.split("\n")]
    words = [{x.strip('.,!?;:"()') for x in line.split(" ")} - {""} for line in lines]
    want = {}
    for topic in TOPICS:
        own = [w for line, w in zip(lines, words, strict=True) if any(k in line for k in topic.keywords)]
        sets = Counter(s for w in own for size in (1, 2, 3) for s in combinations(sorted(x for x in w if not any(k in x for k in topic.keywords)), size))
        for s, n in sets.items():
            every = sum(set(s) <= w for w in words)
            lift = (n / len(own)) / (every / len(lines))
            if n >= 5 and n >= 0.02 * len(own) and lift >= 1.2:
                want[topic.topic, " ".join(s)] = (n, every, pytest.approx(lift))
    found = discovery.suggest_topic_keywords(spark, tables, least_lines=5, least_lift=1.2).collect()
    assert {(r.topic, r.words): (r.topic_lines, r.all_lines, r.lift) for r in found} == want and len(want) > 20


def test_nightly_refresh_reports_on_the_refreshed_archive(spark, tables, tmp_path):
    found = archive.nightly_archive_refresh(spark, tables, f"{tmp_path}/first").collect()
    refreshed = spark.read.parquet(f"{tmp_path}/first/posts")
    assert refreshed.where("post_id in (4, 2000)").count() == 0 and refreshed.where("post_id = 3").first().text.endswith("great")
    assert spark.read.parquet(f"{tmp_path}/first/quarantine").where("reason = 'malformed'").count() == 1
    for name in ("feed_messages", "watch_tags", "topic_keywords", "topics", "lexicon", "sentiment_rules"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tmp_path}/tables/{name}.parquet")
    refreshed.write.parquet(f"{tmp_path}/tables/posts.parquet")
    again = f"{tmp_path}/tables"
    want = [("trends", r["rank"] - 1, r.tag, r.n) for r in trends.hashtag_trend_batch(spark, again).collect()]
    want += [("teams", r.line_no, r.key, r.n) for r in teams.sorted_sentiment_snapshot(spark, again).collect()]
    assert sorted(map(tuple, found)) == sorted(want) and len(want) > 5
    assert sorted(archive.nightly_archive_refresh(spark, again, f"{tmp_path}/second").collect()) == sorted(found)


def test_jobs_on_an_empty_archive(spark, tables, tmp_path):
    for name in ("watch_tags", "topic_keywords", "topics"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], POST).write.parquet(f"{tmp_path}/posts.parquet")
    for job in (discovery.suggest_topic_keywords, discovery.hashtag_communities, discovery.trend_turning_points, discovery.posting_sessions):
        assert job(spark, str(tmp_path)).count() == 0
