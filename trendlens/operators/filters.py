"""Row filters standing in for the feed service's subscription: language, tracked terms, location.

They keep rows unchanged and compose by AND. Language and location predicates are plain column
comparisons, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import mentions_any

DEFAULT_BOX = (-130.0, -20.0, 100.0, 50.0)


def filter_languages(df: DataFrame, langs: list[str] | tuple[str, ...] = ("en",)) -> DataFrame:
    """Rows whose source language label equals one of ``langs`` exactly; null never matches."""
    return df.where(F.col("lang").isin(list(langs)))


def filter_tracked_terms(df: DataFrame, terms: list[str], text_col: str = "text") -> DataFrame:
    """Rows whose lowercased text mentions any term as a whole word (Unicode letters/digits/_ edges)."""
    return df.where(mentions_any(F.col(text_col), terms))


def filter_bounding_box(df: DataFrame, box: tuple[float, float, float, float] = DEFAULT_BOX) -> DataFrame:
    """Rows located inside ``(west, south, east, north)``, edges included; null coordinates dropped."""
    west, south, east, north = box
    return df.where(
        F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").between(west, east)
        & F.col("lat").between(south, north)
    )


def feed_filters(df: DataFrame, langs=("en",), terms: list[str] | None = None, box=None,
                 text_col: str = "text") -> DataFrame:
    """The subscription filters chained by AND; the location filter is off unless a box is given."""
    out = filter_languages(df, langs) if langs is not None else df
    if terms is not None:
        out = filter_tracked_terms(out, terms, text_col)
    if box is not None:
        out = filter_bounding_box(out, box)
    return out
