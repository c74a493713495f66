"""Maintaining the post archive: current versions and upserts from the live feed.

Both pick, per post id, one winning version with a ``max`` over a struct whose field order is the
precedence (ingest time first). That is a partially aggregated group-by, so a post with very many
versions is combined map-side and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POST_COLUMNS = ["post_id", "created_at", "author_id", "author_handle", "text", "lang", "lon", "lat", "ingested_at"]


def latest_post_versions(posts: DataFrame) -> DataFrame:
    """One row per post: its most recently ingested row, plus ``versions`` (distinct ingest times).

    The set of ingest times keeps this at one shuffle with hash aggregation; a distinct count would take two.
    """
    rest = [c for c in POST_COLUMNS if c not in ("post_id", "ingested_at")]
    best = F.max(F.struct("ingested_at", *rest)).alias("_b")
    out = posts.groupBy("post_id").agg(best, F.size(F.collect_set("ingested_at")).cast("long").alias("versions"))
    return out.select("post_id", *[F.col(f"_b.{c}").alias(c) for c in POST_COLUMNS if c != "post_id"], "versions") \
        .select(*POST_COLUMNS, "versions")


def feed_versions(parsed_feed: DataFrame) -> DataFrame:
    """Accepted feed posts with an id as archive-shaped versions (ingested_at = received_at)."""
    return parsed_feed.where(F.col("post_id").isNotNull()).select(
        "post_id", "created_at", "author_id", "author_handle", "text", "lang", "lon", "lat",
        F.col("received_at").alias("ingested_at"), F.col("seq_no"),
    )


def merge_versions(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert feed versions into the archive by post id; the latest ``ingested_at`` wins.

    On equal ingest time an archive row beats a feed version, and among feed versions the lower
    ``seq_no`` wins. Output: the posts columns plus ``source`` ('archive' or 'feed').
    """
    rest = [c for c in POST_COLUMNS if c not in ("post_id", "ingested_at")]
    # An archive that is itself a merge result keeps where each row came from, so merging the same
    # feed again changes nothing.
    origin = F.col("source") if "source" in archive.columns else F.lit("archive")
    a = archive.select(*POST_COLUMNS, F.lit(1).alias("_prio"), F.lit(0).cast("long").alias("_negseq"),
                       origin.alias("source"))
    f = feed.select(*POST_COLUMNS, F.lit(0).alias("_prio"), (-F.col("seq_no")).alias("_negseq"),
                    F.lit("feed").alias("source"))
    best = F.max(F.struct("ingested_at", "_prio", "_negseq", "source", *rest)).alias("_b")
    out = a.unionByName(f).groupBy("post_id").agg(best)
    return out.select("post_id", *[F.col(f"_b.{c}").alias(c) for c in rest], F.col("_b.ingested_at").alias(
        "ingested_at"), F.col("_b.source").alias("source")).select(*POST_COLUMNS, "source")
