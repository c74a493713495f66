"""Reading the archive tables and the small configuration tables.

People write the configuration tables (watch lists, topic keywords, display names, scoring rules), so they
don't grow with the data. Jobs read them on the driver and turn them into expressions, whatever their number
of rows; Spark's own ``spark.driver.maxResultSize`` bounds what they may hold. The lexicon is joined, and Spark
picks the join by its size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def watch_terms(watch_tags: DataFrame, watch_set: str = "trends") -> list[str]:
    """The tags of one watch set, as stored (lower case, with '#'), sorted for stable plans."""
    rows = watch_tags.where(F.col("watch_set") == watch_set).select("tag").distinct().collect()
    return sorted(r["tag"] for r in rows if r["tag"] is not None)


def watch_sets(watch_tags: DataFrame) -> dict[str, list[str]]:
    """Every watch set with its tags."""
    rows = watch_tags.select("watch_set", "tag").distinct().collect()
    sets: dict[str, list[str]] = {}
    for r in rows:
        if r["tag"] is not None:
            sets.setdefault(r["watch_set"], []).append(r["tag"])
    return {k: sorted(v) for k, v in sorted(sets.items())}


@dataclass(frozen=True)
class Topic:
    topic: str
    display_name: str
    display_order: int
    keywords: tuple[str, ...]


#: Display order of topics without a row in the display table.
UNLISTED = 1 << 30


def load_topics(topic_keywords: DataFrame, topics: DataFrame | None = None) -> list[Topic]:
    """Topics with their keywords, in display order (topic id order when no display table)."""
    kw_rows = topic_keywords.select("topic", "keyword").distinct().collect()
    keywords: dict[str, list[str]] = {}
    for r in kw_rows:
        keywords.setdefault(r["topic"], []).append(r["keyword"])
    display: dict[str, tuple[str, int]] = {}
    if topics is not None:
        for r in topics.select("topic", "display_name", "display_order").collect():
            display[r["topic"]] = (r["display_name"], r["display_order"])
    names = set(keywords) | set(display)
    out = []
    for t in names:
        name, order = display.get(t, (t, UNLISTED))
        out.append(Topic(t, name, order, tuple(sorted(keywords.get(t, [])))))
    return sorted(out, key=lambda x: (x.display_order, x.topic))


def load_display_topics(topics: DataFrame) -> list[Topic]:
    """Topics with display names only (no keywords), in display order."""
    rows = topics.select("topic", "display_name", "display_order").collect()
    return sorted((Topic(r["topic"], r["display_name"], r["display_order"], ()) for r in rows),
                  key=lambda t: (t.display_order, t.topic))


@dataclass(frozen=True)
class ScoringRules:
    """Modifier words of the sentiment scorer: boosters/dampeners add, negators multiply."""

    modifiers: dict[str, float]
    negators: dict[str, float]


def load_rules(sentiment_rules: DataFrame) -> ScoringRules:
    rows = sentiment_rules.select("word", "kind", "weight").collect()
    modifiers = {r["word"]: float(r["weight"]) for r in rows if r["kind"] in ("booster", "dampener")}
    negators = {r["word"]: float(r["weight"]) for r in rows if r["kind"] == "negator"}
    return ScoringRules(modifiers, negators)


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """The lexicon as ``token, valence``, without null tokens."""
    return lexicon.select("token", "valence").where(F.col("token").isNotNull())
