"""Topic tagging by keyword substrings.

A lowercased line belongs to every topic having a keyword that occurs in it as a substring, inside
longer words too (``coconut`` holds ``ocon``); ``red bull`` with a space holds no ``redbull``. All
topics are tested in one pass over the line, giving an array of matching topic ids, so the scan is
shared instead of running one filter branch per topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.sources.tables import Topic


def has_any(lowered: Column, keywords: tuple[str, ...] | list[str]) -> Column:
    """True when the lowercased line contains any keyword as a substring."""
    if not keywords:
        return F.lit(False)
    cond = None
    for k in keywords:
        c = lowered.contains(k)
        cond = c if cond is None else (cond | c)
    return cond


def topics_of(lowered: Column, topics: list[Topic]) -> Column:
    """Array of the topic ids whose keywords occur in the line, in display order."""
    if not topics:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(has_any(lowered, t.keywords), F.lit(t.topic)) for t in topics]))


def topic_lines(lines: DataFrame, topics: list[Topic]) -> DataFrame:
    """The lines (column ``line``) with a topic, and their ``topics``.

    A generator holds the lowercased line, as each keyword would lowercase it again otherwise.
    """
    lowered = lines.select("*", F.inline(F.array(F.struct(F.lower("line").alias("_lowered")))))
    return lowered.withColumn("topics", topics_of(F.col("_lowered"), topics)).drop("_lowered").where(F.size("topics") > 0)


def tag_line_topics(lines: DataFrame, topics: list[Topic], keep: list[str] | None = None,
                    line_col: str = "line") -> DataFrame:
    """One row per line and matching topic (``keep`` columns and ``topic``); lines without a topic drop."""
    keep = ["post_id", "ingested_at", "line_no"] if keep is None else keep
    return lines.select(*keep, F.explode(topics_of(F.lower(F.col(line_col)), topics)).alias("topic"))


def lines_with_topic(lines: DataFrame, topic: Topic, line_col: str = "line") -> DataFrame:
    """The lines holding any keyword of one topic, unchanged, each kept once."""
    return lines.where(has_any(F.lower(F.col(line_col)), topic.keywords))


def keyword_hits(lines: DataFrame, topics: list[Topic], topic_keywords: DataFrame,
                 line_col: str = "line") -> DataFrame:
    """``topic, keyword, lines, only_keyword`` for every configured pair, zero hits included.

    Per line, each keyword hit records how many keywords of its topic hit the same line; one
    aggregation then gives both counts.
    """
    lowered = F.lower(F.col(line_col))
    hits = []
    for t in topics:
        n_topic = sum((F.when(lowered.contains(k), 1).otherwise(0) for k in t.keywords), F.lit(0))
        for k in t.keywords:
            hits.append(F.when(lowered.contains(k), F.struct(F.lit(t.topic).alias("topic"), F.lit(k).alias("keyword"),
                                                            n_topic.alias("k"))))
    if not hits:
        return topic_keywords.select("topic", "keyword", F.lit(0).cast("long").alias("lines"),
                                     F.lit(0).cast("long").alias("only_keyword"))
    exploded = lines.select(F.explode(F.array_compact(F.array(*hits))).alias("h"))
    counts = exploded.groupBy(F.col("h.topic").alias("topic"), F.col("h.keyword").alias("keyword")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("h.k") == 1).alias("only_keyword")
    )
    pairs = topic_keywords.select("topic", "keyword").distinct()
    # counts has at most one row per configured (topic, keyword) pair, so it is the side to broadcast.
    return pairs.join(F.broadcast(counts), ["topic", "keyword"], "left").select(
        "topic", "keyword", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("only_keyword", F.lit(0)).alias("only_keyword"),
    )
