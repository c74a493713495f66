"""Snapshot histories of the live jobs, replayed in batch from the archived feed.

A live job publishes, after each micro-batch, its running totals over everything received so far.
Replaying with one micro-batch per fixed arrival interval (5 s for trends, 30 s for sentiment,
aligned to UTC midnight) gives one snapshot per interval that received any row of the channel.

Per interval and key the new counts are summed (partial aggregation), every interval gets a row for
every configured key (a generate over the bounded key list, not a join), and a running sum per key
ordered by interval gives the totals. Each key's running sum is one window partition whose size is
the number of intervals, which the time span bounds, not the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.sentiment import score_lines
from trendlens.functions.text import interval_end, lines_of, text_tokens
from trendlens.operators import polarity as P
from trendlens.operators.filters import feed_filters
from trendlens.operators.topics import topics_of
from trendlens.plans import common
from trendlens.session import spread_rows
from trendlens.sources import feed as feed_src
from trendlens.sources.tables import read_table

TREND_SECONDS = 5
SENTIMENT_SECONDS = 30


def _channel_feed(spark: SparkSession, tables_dir: str, channel: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "feed_messages").where(F.col("channel") == channel)
    return spread_rows(feed)


def running_totals(deltas: DataFrame, intervals: DataFrame, keys: list[str], key_col: str) -> DataFrame:
    """``interval_end, key_col, n``: running totals of every key at every interval (zeros included)."""
    grid = intervals.select("interval_end", F.explode(F.array(*[F.lit(k) for k in keys])).alias(key_col),
                            F.lit(0).cast("long").alias("d"))
    summed = deltas.select("interval_end", key_col, F.col("d").cast("long")).unionByName(grid).groupBy(
        "interval_end", key_col).agg(F.sum("d").alias("d"))
    w = Window.partitionBy(key_col).orderBy("interval_end").rowsBetween(Window.unboundedPreceding, 0)
    return summed.select("interval_end", key_col, F.sum("d").over(w).alias("n"))


def trend_snapshot_history(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` watched tags by running total at the end of every 5-second arrival interval."""
    tags = common.tags(spark, tables_dir, "trends")
    feed = _channel_feed(spark, tables_dir, "trends").withColumn(
        "interval_end", interval_end(F.col("received_at"), TREND_SECONDS))
    intervals = feed.select("interval_end").distinct()
    posts = feed_filters(feed_src.extract_posts(feed_src.classify(feed)), ("en",), tags)
    hits = posts.select("interval_end", F.explode(text_tokens(F.col("text"))).alias("tag")).where(
        F.col("tag").isin(tags))
    deltas = hits.groupBy("interval_end", "tag").agg(F.count(F.lit(1)).alias("d"))
    totals = running_totals(deltas, intervals, tags, "tag").where(F.col("n") > 0)
    rank = F.row_number().over(Window.partitionBy("interval_end").orderBy(F.desc("n"), F.asc("tag")))
    return totals.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        "interval_end", "rank", "tag", "n")


def sentiment_snapshot_history(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """Topic-label running line counts at the end of every 30-second arrival interval.

    A topic seen so far has all three keys (zeros included); keys are sorted descending and at most
    ``limit`` are published per interval, as the live job's snapshot file holds.
    """
    terms = common.tags(spark, tables_dir, "teams")
    topics = common.topics(spark, tables_dir)
    feed = _channel_feed(spark, tables_dir, "teams").withColumn(
        "interval_end", interval_end(F.col("received_at"), SENTIMENT_SECONDS))
    intervals = feed.select("interval_end").distinct()
    posts = feed_filters(feed_src.extract_posts(feed_src.classify(feed)), ("en",), terms)
    lines = posts.select("interval_end", F.explode(lines_of(F.col("text"))).alias("line"))
    tagged = lines.withColumn("topics", topics_of(F.lower("line"), topics)).where(F.size("topics") > 0)
    scored = score_lines(tagged, common.lexicon(spark, tables_dir), common.rules(spark, tables_dir))
    lab = P.label_polarity(scored).select("interval_end", "polarity", F.explode("topics").alias("topic"))
    deltas = lab.groupBy("interval_end", F.concat("topic", "polarity").alias("key")).agg(
        F.count(F.lit(1)).alias("d"))
    keys = [t.topic + lab_ for t in topics for lab_ in P.LABELS]
    totals = running_totals(deltas, intervals, keys, "key")
    # A topic shows from the first interval in which it had a line; that first interval per topic is
    # a tiny table (one row per topic), joined by broadcast.
    strip = F.regexp_replace("key", "(Positive|Neutral|Negative)$", "")
    first = deltas.groupBy(strip.alias("_topic")).agg(F.min("interval_end").alias("_first"))
    shown = totals.withColumn("_topic", strip).join(F.broadcast(first), "_topic").where(
        F.col("interval_end") >= F.col("_first"))
    order = F.row_number().over(Window.partitionBy("interval_end").orderBy(F.desc("key")))
    return shown.withColumn("_o", order).where(F.col("_o") <= limit).select("interval_end", "key", "n")
