"""Jobs over the sf0.001 tables compared with plain pandas/Python versions of their rules."""

import json
import math
from collections import Counter

import pandas as pd

from trendlens.plans import archive, posts, teams, trends
from trendlens.sources.tables import ScoringRules

from tests.helpers import brute_score, lines_of


def _pd(tiny, name):
    return pd.read_parquet(f"{tiny}/{name}.parquet")


def _english(tiny):
    p = _pd(tiny, "posts")
    return p[(p.lang == "en") & p.text.notna()]


def test_watched_tag_counts(spark, tiny):
    want = Counter()
    for text in _english(tiny).text:
        for line in lines_of(text):
            for tok in line.lower().split(" "):
                if tok in {"#italia", "#covid", "#frenchgp", "#nintendo", "#fathersday"}:
                    want[tok] += 1
    got = {r.tag: r.n for r in trends.count_watched_tags(spark, tiny).collect()}
    assert got == dict(want)
    top = [(r.tag, r.n) for r in trends.hashtag_trend_batch(spark, tiny).orderBy("rank").collect()]
    assert top == sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:5]


def test_team_report(spark, tiny):
    lex = dict(zip(_pd(tiny, "lexicon").token, _pd(tiny, "lexicon").valence))
    rules_pd = _pd(tiny, "sentiment_rules")
    rules = ScoringRules(
        {w: x for w, k, x in zip(rules_pd.word, rules_pd.kind, rules_pd.weight) if k in ("booster", "dampener")},
        {w: x for w, k, x in zip(rules_pd.word, rules_pd.kind, rules_pd.weight) if k == "negator"})
    kw = _pd(tiny, "topic_keywords")
    counts = Counter()
    for text in _english(tiny).text:
        for line in lines_of(text):
            low = line.lower()
            hit = sorted({t for t, k in zip(kw.topic, kw.keyword) if k in low})
            if not hit:
                continue
            c = brute_score(line, lex, rules)
            label = "positive" if c > 0 else ("negative" if c < 0 else "neutral")
            for t in hit:
                counts[(t, label)] += 1
    names = dict(zip(_pd(tiny, "topics").topic, _pd(tiny, "topics").display_name))
    got = {r.topic: r for r in teams.team_sentiment_batch(spark, tiny).collect()}
    assert set(got) == set(names.values())
    for t, name in names.items():
        row = got[name]
        assert (row.positive, row.neutral, row.negative) == tuple(counts[(t, x)] for x in
                                                                   ("positive", "neutral", "negative"))
        assert row.total == row.positive + row.neutral + row.negative
        assert -1.0 <= row.avg_sentiment <= 1.0


def _accepted(value):
    def no_constants(x):
        raise ValueError(x)

    try:
        doc = json.loads(value, parse_constant=no_constants)
    except ValueError:
        return None
    if isinstance(doc, dict) and isinstance(doc.get("text"), str):
        return doc
    return None


def test_latest_versions(spark, tiny):
    p = _pd(tiny, "posts")
    want = p.sort_values("ingested_at").groupby("post_id").tail(1).set_index("post_id")
    versions = p.groupby("post_id").ingested_at.nunique()
    got = archive.latest_post_versions(spark, tiny).collect()
    assert len(got) == len(want)
    for r in got:
        assert r.ingested_at.replace(tzinfo=None) == want.loc[r.post_id].ingested_at.tz_localize(None).to_pydatetime()
        assert r.versions == versions.loc[r.post_id]


def test_lines_and_tokens_cover_whole_texts(spark, tiny):
    p = _pd(tiny, "posts")
    texts = [t for t in p.text if t is not None]
    assert posts.split_post_lines(spark, tiny).count() == sum(len(lines_of(t)) for t in texts)
    assert posts.tokenize_lines(spark, tiny).count() == sum(len(line.split(" ")) for t in texts for line in
                                                            lines_of(t))
