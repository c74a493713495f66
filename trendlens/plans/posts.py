"""Row-level jobs over the post archive: the subscription filters, line cutting and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import filters
from trendlens.operators import lines as L
from trendlens.plans import common
from trendlens.plans.sql_fragments import line_tokens_cte, post_lines_cte, spark_lower
from trendlens.sources.tables import read_table


def filter_english_posts(spark: SparkSession, tables_dir: str, langs: tuple[str, ...] = ("en",)) -> DataFrame:
    """Archive rows whose language label is one of ``langs`` exactly (pushed into the scan)."""
    return filters.filter_languages(read_table(spark, tables_dir, "posts"), langs)


def filter_bounding_box(spark: SparkSession, tables_dir: str,
                        box: tuple[float, float, float, float] = filters.DEFAULT_BOX) -> DataFrame:
    """Archive rows located inside ``(west, south, east, north)``, edges included."""
    return filters.filter_bounding_box(read_table(spark, tables_dir, "posts"), box)


def filter_tracked_terms(spark: SparkSession, tables_dir: str, watch_set: str = "trends") -> DataFrame:
    """Archive rows whose text mentions a term of the watch set as a whole word."""
    return filters.filter_tracked_terms(read_table(spark, tables_dir, "posts"), common.tags(spark, tables_dir, watch_set))


def split_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every post: ``post_id, ingested_at, line_no, line``."""
    src = common.posts(spark, tables_dir, ["post_id", "ingested_at", "text"], english=False, with_text=False)
    return L.split_post_lines(src)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every lowercased line: ``post_id, ingested_at, line_no, token_no, token``."""
    return L.tokenize_lines(split_post_lines(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Expected-result queries (DuckDB) stating what the jobs above return.

ENGLISH_POSTS_SQL = "SELECT * FROM posts WHERE lang = 'en'"

BOUNDING_BOX_POSTS_SQL = """SELECT * FROM posts
WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50"""

POST_LINES_SQL = f"""WITH {post_lines_cte("post_id, ingested_at")}
SELECT post_id, ingested_at, line_no, line FROM post_lines"""

LINE_TOKENS_SQL = f"""WITH {post_lines_cte("post_id, ingested_at")},
{line_tokens_cte("post_id, ingested_at")}
SELECT post_id, ingested_at, line_no, token_no, token FROM line_tokens"""

# Whole-word mention of a 'trends' term in the lowercased text: the term is neither preceded nor
# followed by a Unicode letter, decimal digit or underscore.
TRACKED_TERM_POSTS_SQL = rf"""WITH terms AS (
  SELECT '(^|[^\p{{L}}\p{{Nd}}_])(' || string_agg(regexp_replace(tag, '([^\w])', '\\\1', 'g'), '|') ||
         ')($|[^\p{{L}}\p{{Nd}}_])' AS pattern
  FROM watch_tags WHERE watch_set = 'trends')
SELECT posts.* FROM posts, terms WHERE text IS NOT NULL AND regexp_matches({spark_lower('text')}, terms.pattern)"""
