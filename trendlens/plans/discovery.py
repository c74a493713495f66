"""Jobs that look for what the watch lists and reports don't know yet: keywords, communities, turns and floods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.text import WORD_EDGE_CHARS, is_hashtag, lines_of, text_tokens, tokens_of, utc_day
from trendlens.operators.archive import latest_post_versions
from trendlens.operators.components import connected_components
from trendlens.operators.itemsets import count_given_sets, count_sets, places_of
from trendlens.operators.levels import level_change
from trendlens.operators.sessions import with_sessions
from trendlens.operators.topics import has_any, topics_of
from trendlens.plans import common
from trendlens.session import work_dir
from trendlens.sources.tables import read_table


def suggest_topic_keywords(spark: SparkSession, tables_dir: str, least_lines: int = 10, least_share: float = 0.02,
                           least_lift: float = 2.0) -> DataFrame:
    """Sets of one to three words that are typical of a topic's lines and hold none of its keywords.

    Columns: ``topic, words, topic_lines, all_lines, lift``. A set counts if ``least_lines`` and ``least_share`` of
    the topic's lines have all its words, ``least_lift`` times as often as English lines at large.
    """
    work_dir(spark)
    topics = common.topics(spark, tables_dir)
    lines = common.posts(spark, tables_dir, ["text"]).select(F.explode(lines_of(F.lower("text"))).alias("line"))
    stripped = F.transform(tokens_of(F.col("line")), lambda x: F.btrim(x, F.lit(WORD_EDGE_CHARS)))
    words = F.array_sort(F.array_distinct(F.filter(stripped, lambda x: x != "")))
    lines = lines.select(topics_of(F.col("line"), topics).alias("topics"), words.alias("items")).checkpoint()
    tagged = lines.select(F.explode("topics").alias("topic"), "items")
    sizes = {r.topic: r.n for r in tagged.groupBy("topic").agg(F.count("*").alias("n")).collect()}
    asked = [t for t in topics if t.topic in sizes]
    size = F.create_map(*(F.lit(x) for t in asked for x in (t.topic, sizes[t.topic]))) if asked else F.create_map().cast("map<string, bigint>")
    own = F.lit(False)
    for t in asked:
        own = own | ((F.col("topic") == t.topic) & has_any(F.element_at("items", -1), t.keywords))

    def frequent(sets: DataFrame) -> DataFrame:
        enough = (F.col("n") >= least_lines) & (F.col("n") >= F.lit(least_share) * size[F.col("topic")])
        # Larger sets are formed from single words that have passed, so only these can hold a keyword.
        return sets.where(enough & ((F.size("items") > 1) | ~own))

    found = count_sets(tagged, "topic", frequent).withColumnRenamed("n", "topic_lines").checkpoint()
    names, places = places_of(found.select(F.lit("all").alias("scope"), "items").distinct(), "scope")
    english = lines.select(F.lit("all").alias("scope"), "items")
    of_size = lambda k: count_given_sets(english, "scope", names, {g: x[k] for g, x in places.items()})
    every = of_size(1).union(of_size(2)).union(of_size(3))
    lift = (F.col("topic_lines") / size[F.col("topic")]) / (F.col("all_lines") / F.lit(lines.count()))
    both = found.join(every.select("items", F.col("n").alias("all_lines")), "items").withColumn("lift", lift).where(F.col("lift") >= least_lift)
    return both.select("topic", F.array_join("items", " ").alias("words"), "topic_lines", "all_lines", "lift")


def hashtag_communities(spark: SparkSession, tables_dir: str, least_overlap: float = 0.05, least_authors: int = 3) -> DataFrame:
    """Groups of hashtags that people use together: ``tag, community, size, links``.

    Two tags are linked if ``least_overlap`` of the rows with either have both, by ``least_authors`` accounts or more.
    Links connect tags to communities, each named by its first tag.
    """
    work_dir(spark)
    tags = F.array_sort(F.array_distinct(F.filter(text_tokens(F.col("text")), is_hashtag)))
    rows = common.posts(spark, tables_dir, ["author_id", "text"]).where(F.col("text").contains("#")).select("author_id", tags.alias("tags"))
    counts = rows.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("n"))
    firsts = rows.where(F.size("tags") > 1).select("author_id", "tags", F.explode("tags").alias("u"))
    pairs = firsts.select("author_id", "u", F.explode(F.filter("tags", lambda x: x > F.col("u"))).alias("v"))
    # Counted by author first, so a pair that one account floods reaches the next step as one row.
    pairs = pairs.groupBy("u", "v", "author_id").agg(F.count("*").alias("n")).groupBy("u", "v").agg(F.sum("n").alias("both"), F.count("*").alias("authors"))
    pairs = pairs.where(F.col("authors") >= least_authors)
    sized = pairs.join(counts.toDF("u", "n_u"), "u").join(counts.toDF("v", "n_v"), "v")
    links = sized.where(F.col("both") / (F.col("n_u") + F.col("n_v") - F.col("both")) >= least_overlap).select("u", "v").checkpoint()
    degrees = links.select(F.explode(F.array("u", "v")).alias("tag")).groupBy("tag").agg(F.count("*").alias("links"))
    roots = connected_components(links)
    named = degrees.join(roots, F.col("tag") == F.col("node"), "left").select("tag", F.coalesce("root", "tag").alias("community"), "links")
    sizes = named.groupBy("community").agg(F.count("*").alias("size"))
    return named.join(sizes, "community").select("tag", "community", "size", "links")


def trend_turning_points(spark: SparkSession, tables_dir: str, least_days: int = 14) -> DataFrame:
    """The day on which each hashtag's share of the English posts changed its level.

    Columns: ``tag, turned_on, share_before, share_after, strength``, for tags used on ``least_days`` days or more.
    """
    posts = common.posts(spark, tables_dir, ["created_at", "text"], with_text=False).withColumn("day", utc_day(F.col("created_at")))
    # One row for each day of the archive.
    totals = {r.day: r.n for r in posts.groupBy("day").agg(F.count("*").alias("n")).collect()}
    first = min(totals, default=dt.date(1970, 1, 1))
    days = (max(totals, default=first) - first).days + 1
    by_day = F.array(*(F.lit(totals.get(first + dt.timedelta(x), 0)) for x in range(days)))
    used = posts.where(F.col("text").contains("#")).select("day", F.explode(F.array_distinct(F.filter(text_tokens(F.col("text")), is_hashtag))).alias("tag"))
    counts = used.groupBy("tag", "day").agg(F.count("*").alias("n"))
    place = F.date_diff("day", F.lit(first))
    series = counts.groupBy("tag").agg(F.map_from_entries(F.collect_list(F.struct(place.alias("day"), "n"))).alias("counts")).where(F.size("counts") >= least_days)
    share = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda x: F.coalesce(F.col("counts")[x] / F.get(F.col("by_day"), x), F.lit(0.0)))
    found = series.withColumn("by_day", by_day).select("tag", share.alias("shares")).withColumn("change", level_change(F.col("shares"), least_days // 2))
    turned = F.date_add(F.lit(first), F.col("change.cut"))
    return found.select("tag", turned.alias("turned_on"), F.col("change.before").alias("share_before"), F.col("change.after").alias("share_after"), "change.strength")


def posting_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Unbroken runs of posts by one account: ``author_id, started_at, ended_at, posts, texts, tag_hits``.

    Each post counts once, in its latest version. ``texts`` are different texts, ``tag_hits`` occurrences of watched tags.
    """
    tokens, tags = text_tokens(F.col("text")), common.tags(spark, tables_dir)
    hits = F.coalesce(F.size(F.filter(tokens, lambda x: x.isin(tags))), F.lit(0)) if tags else F.lit(0)
    posts = latest_post_versions(read_table(spark, tables_dir, "posts"))
    posts = posts.select("author_id", "created_at", "text", F.when(F.col("text").isNull(), 0).otherwise(hits).cast("long").alias("hits"))
    grouped = with_sessions(posts, "author_id", "created_at", gap_minutes).groupBy("author_id", "started_at")
    return grouped.agg(F.max("created_at").alias("ended_at"), F.count("*").alias("posts"), F.count_distinct("text").alias("texts"), F.sum("hits").alias("tag_hits"))
