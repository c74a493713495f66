"""Hashtag trend jobs over the post archive.

The flagship is :func:`hashtag_trend_batch`, the batch form of the live trends job: the five watched
hashtags used most in English posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.text import hour_start, utc_day
from trendlens.operators import hashtags as H
from trendlens.operators.ranking import top_n_per_group
from trendlens.plans import common
from trendlens.plans.sql_fragments import ENGLISH, NUMBERED_POSTS, line_tokens_cte, post_lines_cte, watch_set
from trendlens.sources.snapshots import SnapshotWriter, console_lines
from trendlens.session import new_work_path

#: Tags that the sketch behind the approximate top list tracks at once.
TRACKED_TAGS = 10_000


def count_watched_tags(spark: SparkSession, tables_dir: str, watch_set: str = "trends") -> DataFrame:
    """Occurrences of each watched hashtag in English posts (``tag, n``); unseen tags have no row."""
    tags = common.tags(spark, tables_dir, watch_set)
    return H.count_tags(H.tag_hits(common.posts(spark, tables_dir, ["text"]), tags))


def hashtag_trend_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five watched hashtags in English posts: ``tag, n, rank``."""
    return H.top_k(count_watched_tags(spark, tables_dir, "trends"), 5)


def top_team_tags(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most used team-feed hashtags in English posts: ``tag, n, rank``."""
    return H.top_k(count_watched_tags(spark, tables_dir, "teams"), k)


def tag_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top five reversed into ascending chart order: ``position, tag, n``."""
    return H.chart_series(hashtag_trend_batch(spark, tables_dir))


def console_snapshot_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Console form of the top five: a batch-time header, then ``key`` padded to 40 and the count."""
    top = hashtag_trend_batch(spark, tables_dir)
    return console_lines(top.select(F.col("tag").alias("key"), "n", F.col("rank").alias("ord")))


def write_versioned_snapshot(spark: SparkSession, tables_dir: str, batch_id: int = 0) -> DataFrame:
    """Publish the top five as a ``key<TAB>count`` snapshot of one batch and read the file back."""
    writer = SnapshotWriter(new_work_path(spark, "trend-snapshots"))
    top = hashtag_trend_batch(spark, tables_dir).select(F.col("tag").alias("key"), "n", F.col("rank").alias("ord"))
    writer.write(top, batch_id)
    return writer.read_lines(batch_id)


def all_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag token in English posts: ``tag, n, posts, authors``."""
    return H.all_hashtag_counts(common.posts(spark, tables_dir, ["post_id", "author_id", "text"]))


def watched_tag_tokens(spark: SparkSession, tables_dir: str, watch_set: str = "trends") -> DataFrame:
    """Every token equal to a watched tag, all languages, with its position."""
    tags = common.tags(spark, tables_dir, watch_set)
    src = common.posts(spark, tables_dir, ["post_id", "ingested_at", "text"], english=False)
    return H.watched_tag_tokens(src, tags).select("post_id", "ingested_at", "line_no", "token_no", "tag")


def watched_tag_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that become a watched tag once trailing punctuation is stripped: ``tag, token, n``."""
    tags = common.tags(spark, tables_dir, "trends")
    return H.near_misses(common.posts(spark, tables_dir, ["text"]), tags)


def watched_tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of English posts hitting both tags of a watched pair: ``tag_a, tag_b, posts``."""
    tags = common.tags(spark, tables_dir, "trends")
    return H.cooccurrence(common.posts(spark, tables_dir, ["text"]), tags)


def watched_tag_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First appearance of each watched tag by posting time, with authors and hits."""
    tags = common.tags(spark, tables_dir, "trends")
    hits = H.tag_hits(common.posts(spark, tables_dir, ["post_id", "author_id", "created_at", "text"]), tags,
                      ["post_id", "author_id", "created_at"])
    first = hits.groupBy("tag").agg(
        F.min(F.struct("created_at", "post_id")).alias("_f"),
        F.count_distinct("author_id").alias("authors"),
        F.count(F.lit(1)).alias("hits"),
    )
    return first.select("tag", F.col("_f.created_at").alias("first_at"), F.col("_f.post_id").alias("first_post_id"),
                        "authors", "hits")


def hourly_watched_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched tag hits per UTC hour of posting time: ``hour_start, tag, n``."""
    tags = common.tags(spark, tables_dir, "trends")
    hits = H.tag_hits(common.posts(spark, tables_dir, ["created_at", "text"]), tags, ["created_at"])
    return hits.groupBy(hour_start(F.col("created_at")).alias("hour_start"), "tag").agg(
        F.count(F.lit(1)).alias("n"))


def top_authors_per_watched_tag(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` accounts with most hits of each watched tag, with their share of the tag's hits."""
    tags = common.tags(spark, tables_dir, "trends")
    hits = H.tag_hits(common.posts(spark, tables_dir, ["author_id", "text"]), tags, ["author_id"])
    per_author = hits.groupBy("tag", "author_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_author.groupBy("tag").agg(F.sum("n").alias("_total"))
    top = top_n_per_group(per_author, "tag", [F.desc("n"), F.asc("author_id")], k, salt_col="author_id")
    return top.join(F.broadcast(totals), "tag").select(
        "tag", F.col("_rank").alias("rank"), "author_id", "n", (F.col("n") / F.col("_total")).alias("share"))


def rising_hashtags(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per UTC day, the ``k`` hashtags of English posts that gained most over the same weekday a week earlier.

    Columns: ``day, rank, tag, n, week_before, rise``. Only gains count, and the first seven days of the archive
    have nothing to compare with. Each daily count also counts towards the day a week later, which takes one
    aggregation instead of a join of the counts with themselves.
    """
    posts = common.posts(spark, tables_dir, ["created_at", "text"], with_text=False)
    first = posts.agg(F.min(utc_day(F.col("created_at")))).first()[0]
    toks = H.hashtag_tokens(posts.where(F.col("created_at").isNotNull()), ["created_at"])
    daily = toks.groupBy(utc_day(F.col("created_at")).alias("day"), "tag").agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("long")
    both = F.array(
        F.struct(F.col("day"), F.col("n"), zero.alias("week_before")),
        F.struct(F.date_add("day", 7).alias("day"), zero.alias("n"), F.col("n").alias("week_before")),
    )
    compared = daily.select("tag", F.inline(both)).groupBy("day", "tag").agg(
        F.sum("n").alias("n"), F.sum("week_before").alias("week_before"))
    rising = compared.withColumn("rise", F.col("n") - F.col("week_before")).where(
        (F.col("rise") > 0) & (F.col("day") >= F.date_add(F.lit(first).cast("date"), 7)))
    top = top_n_per_group(rising, "day", [F.desc("rise"), F.asc("tag")], k, salt_col="tag")
    return top.select("day", F.col("_rank").cast("int").alias("rank"), "tag", "n", "week_before", "rise")


def approx_top_hashtags(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` hashtags of English posts: ``tag, n_est, rank``.

    Each task keeps a sketch of at most ``TRACKED_TAGS`` tags with their counts, and only sketches are
    merged, so memory and shuffle don't grow with the number of tags. Counts are exact up to that many tags.
    """
    toks = H.hashtag_tokens(common.posts(spark, tables_dir, ["text"]))
    found = toks.agg(F.expr(f"approx_top_k(tag, {k}, {TRACKED_TAGS})").alias("top")).select(F.inline("top").alias("tag", "n"))
    return H.top_k(found, k).select("tag", F.col("n").alias("n_est"), "rank")


def approx_distinct_authors_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per hashtag (HyperLogLog sketches, under 1% standard error).

    A sketch of few authors is a short list of hashes, so rare tags cost some bytes each.
    """
    toks = H.hashtag_tokens(common.posts(spark, tables_dir, ["author_id", "text"]), ["author_id"])
    return toks.groupBy("tag").agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", 14)).alias("authors_est"))


# ---------------------------------------------------------------------------------------------
# Expected-result queries (DuckDB) stating what the jobs above return.

_EN_TOKENS = f"""WITH {NUMBERED_POSTS},
{post_lines_cte("rid, post_id, author_id, created_at", ENGLISH, "numbered")},
{line_tokens_cte("rid, post_id, author_id, created_at")}"""


def _watched_counts_sql(watch: str) -> str:
    return f"""{_EN_TOKENS}
SELECT token AS tag, count(*) AS n FROM line_tokens WHERE token IN {watch_set(watch)} GROUP BY token"""


WATCHED_TAG_COUNTS_SQL = _watched_counts_sql("trends")


def _top_sql(watch: str, k: int) -> str:
    return f"""SELECT tag, n, CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank
FROM ({_watched_counts_sql(watch)}) ORDER BY n DESC, tag LIMIT {k}"""


TOP_WATCHED_TAGS_SQL = _top_sql("trends", 5)
TOP_TEAM_TAGS_SQL = _top_sql("teams", 5)
CHART_SERIES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY n, tag DESC) - 1 AS INTEGER) AS position, tag, n
FROM ({TOP_WATCHED_TAGS_SQL})"""

ALL_HASHTAG_COUNTS_SQL = f"""{_EN_TOKENS}
SELECT token AS tag, count(*) AS n, count(DISTINCT post_id) AS posts, count(DISTINCT author_id) AS authors
FROM line_tokens WHERE token LIKE '#%' AND length(token) > 1 GROUP BY token"""

_TREND_HITS = f"""{_EN_TOKENS},
hits AS (SELECT * FROM line_tokens WHERE token IN {watch_set("trends")})"""

FIRST_SEEN_SQL = f"""{_TREND_HITS},
firsts AS (SELECT token AS tag, min(created_at) AS first_at, count(DISTINCT author_id) AS authors,
                  count(*) AS hits FROM hits GROUP BY token)
SELECT f.tag, f.first_at,
       (SELECT min(h.post_id) FROM hits h WHERE h.token = f.tag AND h.created_at = f.first_at) AS first_post_id,
       f.authors, f.hits
FROM firsts f"""

HOURLY_COUNTS_SQL = f"""{_TREND_HITS}
SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start, token AS tag, count(*) AS n
FROM hits GROUP BY ALL"""

COOCCURRENCE_SQL = f"""{_TREND_HITS},
sets AS (SELECT DISTINCT rid, token FROM hits)
SELECT a.token AS tag_a, b.token AS tag_b, count(*) AS posts
FROM sets a JOIN sets b ON a.rid = b.rid AND a.token < b.token GROUP BY ALL"""

TOP_AUTHORS_SQL = f"""{_TREND_HITS},
per_author AS (SELECT token AS tag, author_id, count(*) AS n FROM hits GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY n DESC, author_id) AS r,
                  sum(n) OVER (PARTITION BY tag) AS total FROM per_author)
SELECT tag, CAST(r AS INTEGER) AS rank, author_id, n, n / total AS share FROM ranked WHERE r <= 3"""

NEAR_MISSES_SQL = f"""{_EN_TOKENS},
stripped AS (SELECT token, regexp_replace(token, '[.,!?;:)''"…]+$', '') AS base FROM line_tokens)
SELECT base AS tag, token, count(*) AS n FROM stripped
WHERE token NOT IN {watch_set("trends")} AND base IN {watch_set("trends")} GROUP BY ALL"""

WATCHED_TAG_TOKENS_SQL = f"""WITH {post_lines_cte("post_id, ingested_at")},
{line_tokens_cte("post_id, ingested_at")}
SELECT post_id, ingested_at, line_no, token_no, token AS tag FROM line_tokens WHERE token IN {watch_set("trends")}"""
