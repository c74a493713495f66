"""Pieces shared by the DuckDB expected-result queries that state what the jobs return.

The expected-result queries run over the same tables registered as views under their names. DuckDB
lowercases a dotted capital I and a word-final capital sigma differently from Spark (Java's full
case mapping); ``spark_lower`` spells those two rules out so both engines see the same tokens.
"""

from __future__ import annotations


def spark_lower(expr: str) -> str:
    """DuckDB expression lowercasing ``expr`` like Spark's ``lower``."""
    return (
        f"lower(regexp_replace(replace({expr}, 'İ', 'i̇'), "
        r"'(\p{L})Σ([''’.:·]*)([^\p{L}''’.:·]|$)', '\1ς\2\3', 'g'))"
    )


# Lines of every posts row with text, numbered from 0; `cols` are carried along.
def post_lines_cte(cols: str, where: str = "text IS NOT NULL", source: str = "posts") -> str:
    return rf"""post_lines AS (
  SELECT {cols}, unnest(arr) AS line, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS line_no
  FROM (SELECT {cols}, regexp_split_to_array(text, '\r\n|\r|\n') AS arr FROM {source} WHERE {where}))"""


# Every posts row numbered, so that identical rows stay apart.
NUMBERED_POSTS = "numbered AS (SELECT row_number() OVER () AS rid, * FROM posts)"


# Tokens of the lowercased lines, numbered from 0; `cols` are carried along.
def line_tokens_cte(cols: str) -> str:
    return f"""line_tokens AS (
  SELECT {cols}, line_no, unnest(arr) AS token, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS token_no
  FROM (SELECT {cols}, line_no, string_split({spark_lower('line')}, ' ') AS arr FROM post_lines))"""


def watch_set(name: str) -> str:
    return f"(SELECT tag FROM watch_tags WHERE watch_set = '{name}')"


ENGLISH = "lang = 'en' AND text IS NOT NULL"
