"""Hashtag hits, counts, rankings and the derived trend views.

A hit is a token exactly equal to a watched tag after lowercasing and cutting at line breaks and
single spaces (``#COVID`` counts as ``#covid``; ``#covid,`` and ``#covid19`` do not). Every
occurrence counts, and repeated rows count again, as they would arriving on the feed.

Counting plans are ``scan -> generate -> filter -> partial aggregate -> shuffle -> final aggregate``:
the watch list bounds the number of groups, and the map-side partial aggregation absorbs a hot tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.text import is_hashtag, lines_of, strip_trailing, text_tokens, tokens_of


def watched_tag_tokens(posts: DataFrame, tags: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per token equal to a tag: ``keep`` columns, line_no, token_no and the tag."""
    keep = ["post_id", "ingested_at"] if keep is None else keep
    lines = posts.select(*keep, F.posexplode(lines_of(F.col("text"))).alias("line_no", "line"))
    toks = lines.select(*keep, "line_no", F.posexplode(tokens_of(F.lower("line"))).alias("token_no", "tag"))
    return toks.where(F.col("tag").isin(tags))


def tag_hits(posts: DataFrame, tags: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per hit (``keep`` columns and ``tag``) without line or token positions.

    Rows without any '#' are skipped before tokenising when every tag starts with '#'.
    """
    keep = [] if keep is None else keep
    src = posts.where(F.col("text").contains("#")) if tags and all(t.startswith("#") for t in tags) else posts
    return src.select(*keep, F.explode(text_tokens(F.col("text"))).alias("tag")).where(F.col("tag").isin(tags))


def count_tags(hits: DataFrame) -> DataFrame:
    """``tag, n``: occurrences per tag; unseen tags have no row."""
    return hits.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, k: int = 5, key: str = "tag") -> DataFrame:
    """The ``k`` largest counts, n descending, ties by key ascending, with ``rank`` from 1.

    ``orderBy + limit`` plans as a top-k per partition; the window then numbers at most k rows.
    """
    top = counts.orderBy(F.desc("n"), F.asc(key)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc(key))).cast("int"))


def chart_series(top: DataFrame, key: str = "tag") -> DataFrame:
    """Reverse a top list into ascending chart order numbered from 0 (``position, tag, n``)."""
    w = Window.orderBy(F.asc("n"), F.desc(key))
    return top.select((F.row_number().over(w) - 1).cast("int").alias("position"), F.col(key).alias("tag"), "n")


def hashtag_tokens(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every hashtag token (``#`` plus at least one character), taken as is, with ``keep`` columns."""
    keep = [] if keep is None else keep
    return (
        posts.where(F.col("text").contains("#"))
        .select(*keep, F.explode(text_tokens(F.col("text"))).alias("tag"))
        .where(is_hashtag(F.col("tag")))
    )


def all_hashtag_counts(posts: DataFrame) -> DataFrame:
    """``tag, n, posts, authors`` for every hashtag token: occurrences, distinct posts and authors."""
    toks = hashtag_tokens(posts, ["post_id", "author_id"])
    return toks.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct("author_id").alias("authors"),
    )


def near_misses(posts: DataFrame, tags: list[str]) -> DataFrame:
    """``tag, token, n``: tokens that are not a tag but become one once trailing punctuation goes."""
    toks = posts.where(F.col("text").contains("#")).select(F.explode(text_tokens(F.col("text"))).alias("token"))
    stripped = strip_trailing(F.col("token"))
    return (
        toks.where(~F.col("token").isin(tags) & stripped.isin(tags))
        .groupBy(stripped.alias("tag"), "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def tag_sets(posts: DataFrame, tags: list[str], keep: list[str] | None = None) -> DataFrame:
    """Per row, the distinct watched tags it hits (``tags`` array), only rows with a hit."""
    keep = [] if keep is None else keep
    watched = F.array(*[F.lit(t) for t in tags])
    return (
        posts.where(F.col("text").contains("#"))
        .select(*keep, F.array_intersect(text_tokens(F.col("text")), watched).alias("tags"))
        .where(F.size("tags") > 0)
    )


def cooccurrence(posts: DataFrame, tags: list[str]) -> DataFrame:
    """``tag_a, tag_b, posts``: rows hitting both tags of a pair, tag_a < tag_b.

    Pairs are formed within one row's set of distinct watched tags, whose size the watch list bounds.
    """
    sets = tag_sets(posts, tags).where(F.size("tags") > 1).select(F.array_sort("tags").alias("tags"))
    pairs = F.flatten(
        F.transform(
            "tags",
            lambda a: F.transform(F.filter("tags", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )
