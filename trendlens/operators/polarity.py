"""Polarity labels, indicator rows, per-topic counts and the sentiment report.

The report averages the labels (+1, 0, -1), not the scores: ``avg_sentiment = (pos - neg) / total``,
or 0.0 for a topic without lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.sentiment import polarity
from trendlens.sources.tables import Topic

LABELS = ("Positive", "Neutral", "Negative")


def label_polarity(scored: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Add ``polarity`` from ``compound``: Positive > t, Negative < -t, Neutral otherwise."""
    return scored.withColumn("polarity", polarity(F.col("compound"), threshold))


def indicator_rows(labelled: DataFrame, keep: list[str]) -> DataFrame:
    """Three rows per (line, topic): key = topic + label, n = 1 on the line's label, 0 on the others."""
    labels = F.array(*[F.lit(x) for x in LABELS])
    return labelled.select(
        *keep,
        F.explode(F.transform(labels, lambda lab: F.struct(
            F.concat(F.col("topic"), lab).alias("key"),
            F.when(F.col("polarity") == lab, 1).otherwise(0).alias("n"),
        ))).alias("_r"),
    ).select(*keep, "_r.key", "_r.n")


def polarity_counts(labelled: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``by + [topic, positive, neutral, negative]``: lines per label for topics that occur."""
    by = [] if by is None else by
    return labelled.groupBy(*by, "topic").agg(
        F.count_if(F.col("polarity") == "Positive").alias("positive"),
        F.count_if(F.col("polarity") == "Neutral").alias("neutral"),
        F.count_if(F.col("polarity") == "Negative").alias("negative"),
    )


def summary_columns(pos: Column, neu: Column, neg: Column) -> list[Column]:
    """positive, neutral, negative, total, net and the guarded label average."""
    total = pos + neu + neg
    net = pos - neg
    avg = F.coalesce(F.try_divide(net.cast("double"), total.cast("double")), F.lit(0.0))
    return [
        pos.alias("positive"), neu.alias("neutral"), neg.alias("negative"), total.alias("total"), net.alias("net"),
        avg.alias("avg_sentiment"),
    ]


def _zero_filled(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def topic_report(counts: DataFrame, topics: list[Topic]) -> DataFrame:
    """One row per configured topic (display name), zero-filled, with total, net and average."""
    spark = counts.sparkSession
    dims = spark.createDataFrame([(t.topic, t.display_name, t.display_order) for t in topics],
                                 "topic string, display_name string, display_order int")
    # One row per configured topic: the counts side holds at most one row per topic, so it is the
    # side to broadcast (the preserved side of a left join cannot be broadcast).
    joined = dims.join(F.broadcast(counts), "topic", "left")
    return joined.select(
        F.col("display_name").alias("topic"),
        *summary_columns(_zero_filled("positive"), _zero_filled("neutral"), _zero_filled("negative")),
    )


def snapshot_keys(counts: DataFrame) -> DataFrame:
    """``key, n``: three keys per counted topic (topic + label), zeros included."""
    return counts.select(
        F.explode(F.array(
            F.struct(F.concat("topic", F.lit("Positive")).alias("key"), F.col("positive").alias("n")),
            F.struct(F.concat("topic", F.lit("Neutral")).alias("key"), F.col("neutral").alias("n")),
            F.struct(F.concat("topic", F.lit("Negative")).alias("key"), F.col("negative").alias("n")),
        )).alias("_k")
    ).select("_k.key", F.col("_k.n").cast("long").alias("n"))


def sort_by_key(keys: DataFrame, limit: int = 50) -> DataFrame:
    """Keys sorted descending in code-point order, at most ``limit``, numbered from 0."""
    top = keys.orderBy(F.desc("key")).limit(limit)
    return top.select((F.row_number().over(Window.orderBy(F.desc("key"))) - 1).cast("int").alias("line_no"),
                      "key", "n")
