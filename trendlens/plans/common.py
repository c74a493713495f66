"""Loading the inputs every job shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.filters import filter_languages
from trendlens.session import spread_rows
from trendlens.sources.tables import (
    ScoringRules,
    Topic,
    load_rules,
    UNLISTED,
    load_topics,
    read_table,
    watch_terms,
)


def posts(spark: SparkSession, tables_dir: str, cols: list[str], english: bool = True,
          with_text: bool = True) -> DataFrame:
    """Archive rows (optionally English only and with text), only ``cols``, spread as the session sets.

    Language and null-text predicates are pushed into the Parquet scan; the projection prunes the
    read schema before any repartition moves data.
    """
    df = read_table(spark, tables_dir, "posts")
    if english:
        df = filter_languages(df)
    if with_text:
        df = df.where(F.col("text").isNotNull())
    df = df.select(*cols)
    return spread_rows(df)


_CONFIG: dict = {}


def _stamp(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> tuple:
    """Names, sizes and times of the files of configuration tables, so a cached copy is dropped when one changes."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        for file in path.getFileSystem(conf).listStatus(path):
            out.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(out)


def _cached(spark: SparkSession, tables_dir: str, names: tuple[str, ...], key: tuple, build):
    """Configuration read once per application and table version, not once per job."""
    full_key = (spark.sparkContext.applicationId, tables_dir, names, key)
    stamp = _stamp(spark, tables_dir, names)
    hit = _CONFIG.get(full_key)
    if hit is not None and hit[0] == stamp:
        return hit[1]
    value = build()
    _CONFIG[full_key] = (stamp, value)
    return value


def tags(spark: SparkSession, tables_dir: str, watch_set: str = "trends") -> list[str]:
    return _cached(spark, tables_dir, ("watch_tags",), ("tags", watch_set),
                   lambda: watch_terms(read_table(spark, tables_dir, "watch_tags"), watch_set))


def topics(spark: SparkSession, tables_dir: str) -> list[Topic]:
    return _cached(spark, tables_dir, ("topic_keywords", "topics"), ("topics",),
                   lambda: load_topics(read_table(spark, tables_dir, "topic_keywords"),
                                       read_table(spark, tables_dir, "topics")))


def reported(topics: list[Topic]) -> list[Topic]:
    """The topics that the table ``topics`` names; others are tagged, but have no row in reports."""
    return [t for t in topics if t.display_order < UNLISTED]


def rules(spark: SparkSession, tables_dir: str) -> ScoringRules:
    return _cached(spark, tables_dir, ("sentiment_rules",), ("rules",),
                   lambda: load_rules(read_table(spark, tables_dir, "sentiment_rules")))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")
