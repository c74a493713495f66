"""Live hashtag jobs that need more than running totals: bursts, deleted posts and fading trends.

All read raw feed messages that land as Parquet files, in order of arrival, and store their results in an
:class:`UpdateTable` below the output folder. A micro-batch that runs again after a failure finds the state and
the results of the batches before it, so it changes nothing and no alert comes twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.functions.text import is_hashtag, text_tokens
from trendlens.operators.filters import filter_languages
from trendlens.operators.hashtags import top_k
from trendlens.sources import feed as feed_src
from trendlens.sources.snapshots import SnapshotWriter
from trendlens.sources.updates import UpdateTable
from trendlens.streaming.jobs import TREND_INTERVAL, StreamPaths, _start, accepted_feed_posts, publish

HOUR = 3_600_000_000
#: How far behind the newest message of earlier batches another may arrive and still count, in microseconds.
DISORDER = HOUR


def english_posts(feed: DataFrame, channel: str, metrics_name: str) -> DataFrame:
    """Accepted English posts of a channel, whatever they mention; rejects are counted."""
    classified = feed_src.observe_rejects(feed_src.classify(feed.where(F.col("channel") == channel)), metrics_name)
    return filter_languages(feed_src.extract_posts(classified))


def hashtags_in(text: Column) -> Column:
    return F.filter(text_tokens(text), is_hashtag)


# ---------------------------------------------------------------------------------------------
# Bursts


def without_repeats(posts: DataFrame, seen: DataFrame, hours: int = 24) -> DataFrame:
    """Tells which ``posts`` (``message``, ``at`` in microseconds, ``seq_no``) came before within ``hours``: ``repeated``.

    ``seen`` holds when each message of earlier batches came last (``message``, ``last``); that column is added too.
    """
    order = Window.partitionBy("message").orderBy("at", "seq_no")
    before = F.greatest(F.lag("at").over(order), "last")
    return posts.join(seen, "message", "left").withColumn("repeated", F.coalesce(F.col("at") - before <= hours * HOUR, F.lit(False)))


def _reached(hits: DataFrame, rising: DataFrame) -> DataFrame:
    """``rising`` (``tag``, ``hour``, ``past``, ``missing``) with ``at``, the time of its ``missing``-th hit.

    A window over at most 3600 seconds finds the second, another the hit in it; so no task sorts a whole hour.
    """
    upto = lambda by, order: F.sum("n").over(Window.partitionBy("tag", "hour").orderBy(order)).alias(by)
    seconds = hits.join(rising, ["tag", "hour"]).withColumn("second", F.floor(F.col("at") / 1_000_000))
    counts = seconds.groupBy("tag", "hour", "past", "missing", "second").agg(F.count("*").alias("n")).select("*", upto("reached", "second"))
    found = counts.where("reached >= missing and reached - n < missing").select("tag", "hour", "second", (F.col("missing") - F.col("reached") + F.col("n")).alias("rest"))
    moments = seconds.join(found, ["tag", "hour", "second"]).groupBy("tag", "hour", "past", "rest", "at").agg(F.count("*").alias("n"))
    return moments.select("*", upto("reached", "at")).where("reached >= rest and reached - n < rest")


def burst_handler(seen: UpdateTable, counts: UpdateTable, alerts: UpdateTable, least: int, factor: int) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that counts hashtags by hour and stores the alerts that a batch raises."""

    def handle(posts: DataFrame, batch_id: int) -> None:
        spark = posts.sparkSession
        known = seen.read(spark, batch_id)
        newest = known.agg(F.max("last")).first()[0]
        if newest is not None:
            posts = posts.where(F.col("at") >= newest - DISORDER)
        posts = without_repeats(posts, known).persist()
        hits = posts.where(~F.col("repeated")).select(F.explode("tags").alias("tag"), "at").withColumn("hour", F.floor(F.col("at") / HOUR))
        try:
            seen.write(posts.groupBy("message").agg(F.max(F.greatest("at", "last")).alias("last")), batch_id)
            new = hits.groupBy("tag", "hour").agg(F.lit(0).cast("long").alias("n"), F.count("*").alias("added"))
            first = hits.agg(F.min("hour")).first()[0]
            if first is None:
                return
            old = counts.read(spark, batch_id).where(F.col("hour") >= first - 24).withColumn("added", F.lit(0).cast("long"))
            day = Window.partitionBy("tag").orderBy("hour").rangeBetween(-24, -1)
            both = old.unionByName(new).groupBy("tag", "hour").agg(F.sum("n").alias("n"), F.sum("added").alias("added"))
            both = both.withColumn("past", F.coalesce(F.sum(F.col("n") + F.col("added")).over(day), F.lit(0))).where("added > 0")
            needed = F.greatest(F.lit(least), F.ceil(F.col("past") * factor / 24))
            missing = both.withColumn("missing", needed - F.col("n")).where("missing > 0 and missing <= added")
            raised = _reached(hits, missing.select("tag", "hour", "past", "missing"))
            alerts.write(raised.select("tag", F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"), F.timestamp_micros("at").alias("alert_at"), "past"), batch_id)
            counts.write(both.select("tag", "hour", (F.col("n") + F.col("added")).alias("n")), batch_id)
        finally:
            posts.unpersist()

    return handle


def burst_alerts(folder: str) -> UpdateTable:
    """The alerts that :func:`run_burst_alerts` has stored below its output folder."""
    return UpdateTable(f"{folder}/alerts", "tag string, hour_start timestamp, alert_at timestamp, past long", ["tag", "hour_start"])


def run_burst_alerts(spark: SparkSession, feed_dir: str, paths: StreamPaths, *, least: int = 10, factor: int = 3,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Alerts on hashtags that appear ``factor`` times as often in an hour as in an average one of the day before.

    The occurrence that brings a tag's count in a clock hour to ``least`` and to that rate raises the hour's one
    alert, in the micro-batch that it comes in. Messages repeated within 24 hours don't count. Counts by hour
    leave the state once they are older than a day, and so does the memory of messages: a digest of each and when
    it came last. Both are tables that each batch joins as a whole.
    """
    last_day = lambda rows: rows.join(rows.agg(F.max("last").alias("_newest")), F.col("last") >= F.col("_newest") - 25 * HOUR).drop("_newest")
    seen = UpdateTable(f"{paths.output}/seen", "message string, last long", ["message"], retain=last_day)
    recent = lambda rows: rows.join(rows.agg(F.max("hour").alias("_newest")), F.col("hour") >= F.col("_newest") - 25).drop("_newest")
    counts = UpdateTable(f"{paths.output}/counts", "tag string, hour long, n long", ["tag", "hour"], retain=recent)
    feed = feed_src.read_feed_stream(spark, feed_dir, max_files_per_trigger)
    posts = english_posts(feed, "trends", "burst_feed").select(
        F.md5("value").alias("message"), F.unix_micros("received_at").alias("at"), "seq_no", hashtags_in(F.col("text")).alias("tags"))
    handler = burst_handler(seen, counts, burst_alerts(paths.output), least, factor)
    stream = posts.where(F.size("tags") > 0).writeStream.outputMode("append").foreachBatch(handler)
    return _start(stream, spark, paths, trigger or {"processingTime": TREND_INTERVAL}, state_partitions)


# ---------------------------------------------------------------------------------------------
# Deleted posts


def count_once(messages: DataFrame, tags: list[str]) -> DataFrame:
    """Changes to the tag totals (``tag``, ``n``) by all messages about each post: its first version, and its deletion.

    ``messages`` has ``post_id``, ``at``, ``seq_no`` and ``counts`` by tag, null for a deletion. Spark gives all rows of a
    micro-batch the same time, so a post's first version and first deletion tell whether they are new by theirs.
    """
    version = F.struct("batch", "at", "seq_no", "counts")
    posts = messages.withColumn("batch", F.current_timestamp()).groupBy("post_id").agg(
        F.max("batch").alias("now"), F.min(F.when(F.col("counts").isNotNull(), version)).alias("first"),
        F.min(F.when(F.col("counts").isNull(), F.col("batch"))).alias("deleted"))
    was = (F.col("first.batch") < F.col("now")) & (F.col("deleted").isNull() | (F.col("deleted") == F.col("now")))
    sign = F.col("deleted").isNull().cast("long") - was.cast("long")
    changed = F.array(*(F.struct(F.lit(tag).alias("tag"), (sign * F.col("first.counts")[i]).alias("n")) for i, tag in enumerate(tags)))
    return posts.where(F.col("first").isNotNull() & (sign != 0)).select(F.inline(F.filter(changed, lambda x: x["n"] != 0)))


def run_trends_without_deleted(spark: SparkSession, feed_dir: str, tags: list[str], paths: StreamPaths, *, k: int = 5,
                               trigger: dict | None = None, max_files_per_trigger: int | None = None, state_partitions: int | None = None,
                               echo: Callable[[str], None] = print) -> StreamingQuery:
    """Live top ``k`` of the watched tags that counts each post once and none that its author deleted.

    Of messages with the same post id the first to arrive counts. A delete notice, from any channel, takes back
    what its post has added, or keeps it from counting later. Since a notice can come at any time, the state
    holds a row for each post for good. Posts without an id can't be deleted or repeated, so they pass it by.
    The clock of the driver must not go back from one micro-batch to the next.
    """
    feed = feed_src.read_feed_stream(spark, feed_dir, max_files_per_trigger)
    tokens = text_tokens(F.col("text"))
    counts = F.array(*(F.size(tokens) - F.size(F.array_remove(tokens, tag)) for tag in tags))
    when = [F.unix_micros("received_at").alias("at"), "seq_no"]
    posts = accepted_feed_posts(feed, "trends", tags, "undeleted_feed").select("post_id", *when, counts.alias("counts"))
    notices = feed_src.delete_notices(feed).select("post_id", *when, F.lit(None).cast("array<int>").alias("counts"))
    known = count_once(posts.where(F.col("post_id").isNotNull()).union(notices), tags)
    named = F.array(*(F.struct(F.lit(tag).alias("tag"), F.col("counts")[i].cast("long").alias("n")) for i, tag in enumerate(tags)))
    changes = known.union(posts.where(F.col("post_id").isNull()).select(F.inline(named)))
    totals, writer = UpdateTable(f"{paths.output}/totals", "tag string, n long", ["tag"]), SnapshotWriter(f"{paths.output}/top")

    def handle(rows: DataFrame, batch_id: int) -> None:
        sums = rows.unionByName(totals.read(spark, batch_id)).groupBy("tag").agg(F.sum("n").alias("n"))
        totals.write(sums, batch_id)
        top = top_k(totals.read(spark, batch_id + 1).where("n > 0"), k)
        publish(writer, top.select(F.col("tag").alias("key"), "n", F.col("rank").alias("ord")), batch_id, echo)

    stream = changes.writeStream.outputMode("update").foreachBatch(handle)
    return _start(stream, spark, paths, trigger or {"processingTime": TREND_INTERVAL}, state_partitions)


# ---------------------------------------------------------------------------------------------
# Fading trends

#: Half-lives that one sum spans; weights within it stay between 1 and 2 ** 32.
SPAN = 32


def fading_ranking(folder: str) -> UpdateTable:
    """The ranking that :func:`run_fading_trends` has stored below its output folder."""
    return UpdateTable(f"{folder}/ranking", "rank int, tag string, score double, n long", ["rank"])


def run_fading_trends(spark: SparkSession, feed_dir: str, paths: StreamPaths, *, half_life_hours: float = 24, k: int = 5,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None, state_partitions: int = 4) -> StreamingQuery:
    """Live top ``k`` of all hashtags in which an occurrence loses half its weight every ``half_life_hours``.

    Weights grow forward from a fixed point in time instead of shrinking, so sums can be kept and merged like
    counts; only the ranking scales them back to the newest message. A new point every 32 half-lives keeps them
    from overflowing.
    """
    half_life = half_life_hours * HOUR
    feed = feed_src.read_feed_stream(spark, feed_dir, max_files_per_trigger)
    posts = english_posts(feed, "trends", "fading_feed").select(F.unix_micros("received_at").alias("at"), F.explode_outer(hashtags_in(F.col("text"))).alias("tag"))
    span = F.floor(F.col("at") / (half_life * SPAN))
    weight = F.pow(F.lit(2.0), F.col("at") / half_life - F.col("span") * SPAN)
    sums = posts.withColumn("span", span).groupBy("tag", "span").agg(F.sum(weight).alias("weight"), F.count("*").alias("n"), F.max("at").alias("last"))
    ranking = fading_ranking(paths.output)

    def handle(totals: DataFrame, batch_id: int) -> None:
        totals = totals.persist()
        try:
            newest = totals.agg(F.max("last")).first()[0]
            if newest is None:
                return
            scaled = F.col("weight") * F.pow(F.lit(2.0), F.col("span") * SPAN - F.lit(newest / half_life))
            scores = totals.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.round(F.sum(scaled), 6).alias("score"), F.sum("n").alias("n"))
            order = [F.desc("score"), F.asc("tag")]
            top = scores.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            ranking.write(top, batch_id)
        finally:
            totals.unpersist()

    stream = sums.writeStream.outputMode("complete").foreachBatch(handle)
    return _start(stream, spark, paths, trigger or {"processingTime": TREND_INTERVAL}, state_partitions)
