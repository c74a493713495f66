"""Cutting posts into lines and lines into tokens.

The unit of the sentiment job is the line: a post is cut at every ``\\r\\n``, lone ``\\r`` or lone
``\\n``, empty lines included. Hashtag matching works on tokens: the lowercased line split at every
U+0020 and nowhere else, empty tokens and attached punctuation kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import fold_case, lines_of, tokens_of


def split_post_lines(posts: DataFrame, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """One row per line of each post: ``keep`` columns, ``line_no`` (from 0) and ``line``.

    A null text gives no lines; the empty text gives one empty line.
    """
    keep = ["post_id", "ingested_at"] if keep is None else keep
    return posts.select(*keep, F.posexplode(lines_of(F.col(text_col))).alias("line_no", "line"))


def tokenize_lines(lines: DataFrame, keep: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """One row per token of each lowercased line: ``keep`` columns, ``token_no`` and ``token``."""
    keep = ["post_id", "ingested_at", "line_no"] if keep is None else keep
    return lines.select(*keep, F.posexplode(tokens_of(fold_case(F.col(line_col)))).alias("token_no", "token"))
