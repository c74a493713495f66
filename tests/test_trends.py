import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from trendlens.operators import hashtags as H
from trendlens.operators.ranking import top_n_per_group

from tests.helpers import WATCH, lines_of

# Posts covering case folding, repeats, attached punctuation, tabs, embedded newlines, longer tags,
# look-alike characters and rows without any hit.
POSTS = ["#COVID news #covid", "Forza  #Italia", "#italia, #covid19 covid", "a\t#nintendo", "race\n#FrenchGP",
         "nothing tracked", "", "#italia #italia", "#nintendo #fathersday", "＃covid #covid​ #covid ",
         "##covid #covid! #covid.", "x\r\n#covid\r#covid"]


def _posts(spark, texts):
    return spark.createDataFrame([(i, i % 3, t) for i, t in enumerate(texts)], "post_id long, author_id long, text string")


def _brute_hits(texts, tags=WATCH):
    out = Counter()
    for t in texts:
        for line in lines_of(t):
            for tok in line.lower().split(" "):
                if tok in tags:
                    out[tok] += 1
    return out


def test_counts_and_top_five(spark):
    counts = H.count_tags(H.tag_hits(_posts(spark, POSTS), WATCH))
    got = {r.tag: r.n for r in counts.collect()}
    assert got == dict(_brute_hits(POSTS))
    top = [(r.tag, r.n, r.rank) for r in H.top_k(counts, 5).orderBy("rank").collect()]
    want = sorted(_brute_hits(POSTS).items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert top == [(t, n, i + 1) for i, (t, n) in enumerate(want)]
    chart = [(r.position, r.tag, r.n) for r in H.chart_series(H.top_k(counts, 5)).orderBy("position").collect()]
    assert chart == [(i, t, n) for i, (t, n) in enumerate(reversed(want))]


def test_tokens_with_positions(spark):
    df = _posts(spark, POSTS).withColumn("ingested_at", F.lit(None).cast("timestamp"))
    got = H.watched_tag_tokens(df, WATCH).collect()
    assert len(got) == sum(_brute_hits(POSTS).values())
    for r in got:
        line = lines_of(POSTS[r.post_id])[r.line_no]
        assert line.lower().split(" ")[r.token_no] == r.tag


def test_all_hashtags_and_near_misses(spark):
    df = _posts(spark, POSTS)
    got = {r.tag: (r.n, r.posts, r.authors) for r in H.all_hashtag_counts(df).collect()}
    assert got["#covid"][0] == _brute_hits(POSTS)["#covid"]
    assert "##covid" in got and "#covid," not in got and "#" not in got and "#italia," in got
    near = {(r.tag, r.token): r.n for r in H.near_misses(df, WATCH).collect()}
    assert near == {("#italia", "#italia,"): 1, ("#covid", "#covid!"): 1, ("#covid", "#covid."): 1}


def test_cooccurrence_matches_pairs_of_sets(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(WATCH + ["x", "#other"]) for _ in range(rng.randint(0, 6))) for _ in range(200)]
    want = Counter()
    for t in texts:
        tags = sorted({tok for tok in t.lower().split(" ") if tok in WATCH})
        want.update(combinations(tags, 2))
    got = {(r.tag_a, r.tag_b): r.posts for r in H.cooccurrence(_posts(spark, texts), WATCH).collect()}
    assert got == dict(want)


def test_top_n_per_group_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot", a, rng.randint(1, 50)) for a in range(3000)] + [("cold", a, rng.randint(1, 5)) for a in range(4)]
    df = spark.createDataFrame(rows, "tag string, author_id long, n long")
    got = top_n_per_group(df, "tag", [F.desc("n"), F.asc("author_id")], 3, salt_col="author_id", buckets=16)
    got = sorted((r.tag, r._rank, r.author_id) for r in got.collect())
    want = []
    for tag in ("cold", "hot"):
        ranked = sorted([r for r in rows if r[0] == tag], key=lambda r: (-r[2], r[1]))[:3]
        want += [(tag, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)
