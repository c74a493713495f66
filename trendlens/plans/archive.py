"""Archive maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import archive as A
from trendlens.operators import hashtags as H
from trendlens.operators import polarity as P
from trendlens.operators.filters import filter_languages
from trendlens.plans import common
from trendlens.plans.teams import label_topic_lines
from trendlens.session import new_work_path
from trendlens.sources import feed as feed_src
from trendlens.sources.snapshots import SnapshotWriter
from trendlens.sources.tables import read_table


def latest_post_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current archive state: each post's most recently ingested row, with its version count."""
    return A.latest_post_versions(read_table(spark, tables_dir, "posts"))


def merge_feed_into_posts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert accepted feed posts into the archive and write the merged archive as a table.

    The merge is written to a new folder (``target`` or one below the shared work folder) and only
    then read back, so the archive itself stays as it is and a failed run can be repeated;
    rejected feed messages go to a quarantine folder beside it instead of into the merge.
    """
    feed = read_table(spark, tables_dir, "feed_messages")
    target = target or new_work_path(spark, "merged-posts")
    feed_src.quarantine_feed_rejects(feed).write.parquet(target + "-quarantine")
    versions = A.feed_versions(feed_src.parse_feed_messages_with_authors(feed))
    merged = A.merge_versions(read_table(spark, tables_dir, "posts"), versions)
    merged.write.parquet(target)
    return spark.read.parquet(target)


def apply_delete_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive without the posts that their authors deleted, by the delete notices in the feed.

    All rows of a deleted post go, later versions included. What remains is written as a new table; the
    archive itself stays as it is, so a failed run can be repeated.
    """
    deleted = feed_src.deleted_post_ids(read_table(spark, tables_dir, "feed_messages"))
    target = new_work_path(spark, "posts-without-deleted")
    read_table(spark, tables_dir, "posts").join(deleted, "post_id", "left_anti").select(*A.POST_COLUMNS).write.parquet(target)
    return spark.read.parquet(target)


def nightly_archive_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Bring the feed into the archive, honour deletions, and republish both reports from the result.

    Below ``target``, a new folder, come the refreshed archive (``posts``), the rejected messages (``quarantine``) and
    a snapshot file for each job (``trends``, ``teams``). Whatever is there has its ``_SUCCESS`` marker only once it
    is complete, and the old archive stays as it is, so a failed run can be repeated with another folder. The result
    lists the published lines: ``job, line_no, key, n``.
    """
    target = target or new_work_path(spark, "archive-refresh")
    feed = read_table(spark, tables_dir, "feed_messages")
    feed_src.quarantine_feed_rejects(feed).write.parquet(f"{target}/quarantine")
    versions = A.feed_versions(feed_src.parse_feed_messages_with_authors(feed))
    merged = A.merge_versions(read_table(spark, tables_dir, "posts"), versions)
    merged.join(feed_src.deleted_post_ids(feed), "post_id", "left_anti").select(*merged.columns).write.parquet(f"{target}/posts")
    posts = filter_languages(spark.read.parquet(f"{target}/posts")).where(F.col("text").isNotNull())
    top = H.top_k(H.count_tags(H.tag_hits(posts, common.tags(spark, tables_dir))))
    polarity = P.polarity_counts(label_topic_lines(posts.select("post_id", "ingested_at", "text"), tables_dir, []))
    results = {
        "trends": top.select(F.col("tag").alias("key"), "n", F.col("rank").alias("ord")),
        "teams": P.sort_by_key(P.snapshot_keys(polarity), 50).select("key", "n", F.col("line_no").alias("ord")),
    }
    published = []
    for job, rows in results.items():
        writer = SnapshotWriter(f"{target}/{job}")
        writer.write(rows, 0)
        published.append(writer.read(0).select(F.lit(job).alias("job"), "line_no", "key", "n"))
    return published[0].union(published[1])


# ---------------------------------------------------------------------------------------------
# Expected-result query (DuckDB) stating what latest_post_versions returns.

LATEST_VERSIONS_SQL = """SELECT post_id, created_at, author_id, author_handle, text, lang, lon, lat, ingested_at,
       versions
FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) AS r,
             count(DISTINCT ingested_at) OVER (PARTITION BY post_id) AS versions FROM posts)
WHERE r = 1"""
