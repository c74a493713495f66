"""Jobs over stored result snapshots: parsing, the current snapshot, reports, chart data, retention.

The sentiment report is rebuilt from a teams snapshot by label *suffix* (``Positive``, ``Neutral``,
``Negative``), never by line position, and every configured topic gets a row, zero-filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.operators.polarity import LABELS, summary_columns
from trendlens.session import new_work_path
from trendlens.sources import snapshots as S
from trendlens.sources.tables import Topic, load_display_topics, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_lines")


def _display_topics(spark: SparkSession, tables_dir: str) -> list[Topic]:
    return load_display_topics(read_table(spark, tables_dir, "topics"))


def name_topic(key: Column, topics: list[Topic]) -> Column:
    """Display name by first case-sensitive substring match of the topic id, in display order; the
    last topic is never tested and is the fallback."""
    if not topics:
        return F.lit(None).cast("string")
    expr = None
    for t in topics[:-1]:
        expr = F.when(key.contains(t.topic), F.lit(t.display_name)) if expr is None else expr.when(
            key.contains(t.topic), F.lit(t.display_name))
    last = F.lit(topics[-1].display_name)
    return last if expr is None else expr.otherwise(last)


def read_result_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every stored snapshot line that parses: ``run_id, job, batch_id, line_no, key, n``."""
    return S.read_result_snapshot(_lines(spark, tables_dir))


def latest_committed_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job, the parsed lines of the newest committed snapshot."""
    return S.latest_committed_snapshot(_lines(spark, tables_dir))


def name_snapshot_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every good teams snapshot line with its topic display name."""
    topics = _display_topics(spark, tables_dir)
    good = S.read_result_snapshot(_lines(spark, tables_dir)).where(F.col("job") == "teams")
    return good.select("run_id", "batch_id", "line_no", "key", "n", name_topic(F.col("key"), topics).alias("topic"))


def _label_of(key: Column) -> Column:
    out = None
    for lab in LABELS:
        out = F.when(key.endswith(lab), F.lit(lab)) if out is None else out.when(key.endswith(lab), F.lit(lab))
    return out


def pivot_polarity(lines: DataFrame, batches: DataFrame, topics: list[Topic]) -> DataFrame:
    """One row per given batch and configured topic with positive, neutral and negative counts.

    ``lines`` are parsed teams lines; ``batches`` lists ``run_id, batch_id``. When a topic and label
    occur twice in one file, the line with the higher line_no wins.
    """
    labelled = lines.withColumn("label", _label_of(F.col("key"))).where(F.col("label").isNotNull())
    labelled = labelled.withColumn("topic", name_topic(F.col("key"), topics))
    counts = labelled.groupBy("run_id", "batch_id", "topic").agg(
        *[F.max(F.when(F.col("label") == lab, F.struct("line_no", "n")))["n"].alias(lab.lower()) for lab in LABELS])
    names = F.array(*[F.lit(t.display_name) for t in topics])
    grid = batches.select("run_id", "batch_id", F.explode(names).alias("topic"))
    return grid.join(counts, ["run_id", "batch_id", "topic"], "left").select(
        "run_id", "batch_id", "topic",
        *[F.coalesce(F.col(lab.lower()), F.lit(0)).cast("long").alias(lab.lower()) for lab in LABELS])


def _committed_teams(snapshot_lines: DataFrame) -> DataFrame:
    return snapshot_lines.where((F.col("job") == "teams") & F.col("committed"))


def pivot_snapshot_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every committed teams snapshot reshaped to one row per configured topic."""
    raw = _committed_teams(_lines(spark, tables_dir))
    batches = raw.select("run_id", "batch_id").distinct()
    return pivot_polarity(S.read_result_snapshot(raw), batches, _display_topics(spark, tables_dir))


def sentiment_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment report of every committed teams snapshot, with the batch's written_at."""
    raw = _committed_teams(_lines(spark, tables_dir))
    batches = raw.groupBy("run_id", "batch_id").agg(F.max("written_at").alias("written_at"))
    pivot = pivot_polarity(S.read_result_snapshot(raw), batches, _display_topics(spark, tables_dir))
    return pivot.join(batches, ["run_id", "batch_id"]).select(
        "run_id", "batch_id", "written_at", "topic",
        *summary_columns(F.col("positive"), F.col("neutral"), F.col("negative")))


def sentiment_report_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terminal report rebuilt from the current (newest committed) teams snapshot."""
    raw = _lines(spark, tables_dir)
    current = S.current_batches(raw).where(F.col("job") == "teams").select("run_id", "batch_id")
    lines = S.read_result_snapshot(raw.where(F.col("job") == "teams")).join(F.broadcast(current),
                                                                              ["run_id", "batch_id"], "left_semi")
    topics = _display_topics(spark, tables_dir)
    names = spark.createDataFrame([(t.display_name,) for t in topics], "topic string")
    pivot = pivot_polarity(lines, current, topics).drop("run_id", "batch_id")
    # A job without any committed snapshot still reports every topic, all zeros.
    filled = names.join(F.broadcast(pivot), "topic", "left")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("positive", "neutral", "negative")]
    return filled.select("topic", *summary_columns(*z))


def trend_chart_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data from the current trends snapshot: good lines reversed and numbered from 0."""
    current = S.latest_committed_snapshot(_lines(spark, tables_dir)).where(F.col("job") == "trends")
    w = Window.orderBy(F.desc("line_no"))
    return current.select((F.row_number().over(w) - 1).cast("int").alias("position"), F.col("key").alias("tag"), "n")


def snapshot_retention(spark: SparkSession, tables_dir: str, keep: int = 3) -> DataFrame:
    """Keep/delete decision for every stored batch, and the kept lines written as the pruned table.

    Stored snapshots are input data here, so nothing is deleted in place: the lines of the batches
    to keep are written to a new folder that replaces the old table once the write has committed.
    """
    lines = _lines(spark, tables_dir)
    decisions = S.snapshot_retention(lines, keep)
    S.retained_lines(lines, decisions).write.mode("overwrite").parquet(new_work_path(spark, "retained-snapshots"))
    return decisions


# ---------------------------------------------------------------------------------------------
# Expected-result queries (DuckDB) stating what the jobs above return.

# Good lines of every stored snapshot: one trailing CR dropped, key before the first tab, count an
# optionally signed run of digits (white space around it allowed) that fits in BIGINT.
_PARSED = r"""parsed AS (
  SELECT run_id, job, batch_id, written_at, committed, line_no,
         split_part(body, chr(9), 1) AS key,
         CASE WHEN regexp_matches(cnt, '^[+-]?[0-9]+$') THEN TRY_CAST(cnt AS BIGINT) END AS n,
         strpos(body, chr(9)) > 0 AS has_tab
  FROM (SELECT *, regexp_replace(substr(body, strpos(body, chr(9)) + 1), '^\s+|\s+$', '', 'g') AS cnt
        FROM (SELECT *, regexp_replace(line, '\r$', '') AS body FROM snapshot_lines))),
good AS (SELECT * FROM parsed WHERE has_tab AND n IS NOT NULL),
current AS (
  SELECT job, run_id, batch_id FROM (
    SELECT DISTINCT job, run_id, batch_id, written_at,
           row_number() OVER (PARTITION BY job ORDER BY written_at DESC, run_id DESC, batch_id DESC) AS r
    FROM snapshot_lines WHERE committed) WHERE r = 1)"""

PARSED_SNAPSHOT_SQL = f"""WITH {_PARSED}
SELECT run_id, job, batch_id, line_no, key, n FROM good"""

CURRENT_SNAPSHOT_SQL = f"""WITH {_PARSED}
SELECT g.job, g.run_id, g.batch_id, g.line_no, g.key, g.n FROM good g JOIN current c USING (job, run_id, batch_id)"""

TREND_CHART_SQL = f"""WITH {_PARSED}
SELECT CAST(row_number() OVER (ORDER BY g.line_no DESC) - 1 AS INTEGER) AS position, g.key AS tag, g.n
FROM good g JOIN current c USING (job, run_id, batch_id) WHERE g.job = 'trends'"""

# Topic display name: first topic id (display order, last topic excluded) contained in the key,
# else the last topic's name.
_NAMED = """named AS (
  SELECT g.*, coalesce(
           (SELECT t.display_name FROM topics t
            WHERE t.display_order < (SELECT max(display_order) FROM topics) AND contains(g.key, t.topic)
            ORDER BY t.display_order LIMIT 1),
           (SELECT display_name FROM topics ORDER BY display_order DESC LIMIT 1)) AS topic
  FROM good g WHERE g.job = 'teams')"""

NAMED_SNAPSHOT_TOPICS_SQL = f"""WITH {_PARSED}, {_NAMED}
SELECT run_id, batch_id, line_no, key, n, topic FROM named"""

_PIVOT = """labelled AS (
  SELECT *, CASE WHEN suffix(key, 'Positive') THEN 'positive' WHEN suffix(key, 'Neutral') THEN 'neutral'
                 WHEN suffix(key, 'Negative') THEN 'negative' END AS label FROM named),
latest_label AS (
  SELECT run_id, batch_id, topic, label, arg_max(n, line_no) AS n FROM labelled WHERE label IS NOT NULL
  GROUP BY ALL),
batches AS (SELECT run_id, batch_id, max(written_at) AS written_at FROM snapshot_lines
            WHERE job = 'teams' AND committed GROUP BY ALL),
pivoted AS (
  SELECT b.run_id, b.batch_id, b.written_at, t.display_name AS topic,
         coalesce(max(CASE WHEN l.label = 'positive' THEN l.n END), 0) AS positive,
         coalesce(max(CASE WHEN l.label = 'neutral' THEN l.n END), 0) AS neutral,
         coalesce(max(CASE WHEN l.label = 'negative' THEN l.n END), 0) AS negative
  FROM batches b CROSS JOIN topics t
  LEFT JOIN latest_label l ON l.run_id = b.run_id AND l.batch_id = b.batch_id AND l.topic = t.display_name
  GROUP BY ALL)"""

PIVOT_SNAPSHOT_SQL = f"""WITH {_PARSED}, {_NAMED}, {_PIVOT}
SELECT run_id, batch_id, topic, positive, neutral, negative FROM pivoted"""

_REPORT_COLUMNS = """positive, neutral, negative, positive + neutral + negative AS total, positive - negative AS net,
       CASE WHEN positive + neutral + negative = 0 THEN 0.0
            ELSE (positive - negative) / (positive + neutral + negative) END AS avg_sentiment"""

REPORT_HISTORY_SQL = f"""WITH {_PARSED}, {_NAMED}, {_PIVOT}
SELECT run_id, batch_id, written_at, topic, {_REPORT_COLUMNS} FROM pivoted"""

CURRENT_REPORT_SQL = f"""WITH {_PARSED}, {_NAMED}, {_PIVOT},
current_pivoted AS (SELECT pv.* FROM pivoted pv JOIN current c
                  ON c.job = 'teams' AND c.run_id = pv.run_id AND c.batch_id = pv.batch_id),
filled AS (SELECT t.display_name AS topic, coalesce(p.positive, 0) AS positive, coalesce(p.neutral, 0) AS neutral,
                  coalesce(p.negative, 0) AS negative
           FROM topics t LEFT JOIN current_pivoted p ON p.topic = t.display_name)
SELECT topic, {_REPORT_COLUMNS} FROM filled"""

RETENTION_SQL = """WITH batches AS (
  SELECT run_id, job, batch_id, bool_and(committed) AS committed FROM snapshot_lines GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, committed ORDER BY batch_id DESC) AS r,
         max(CASE WHEN committed THEN batch_id END) OVER (PARTITION BY run_id) AS newest FROM batches),
current AS (
  SELECT job, run_id, batch_id FROM (
    SELECT DISTINCT job, run_id, batch_id, written_at,
           row_number() OVER (PARTITION BY job ORDER BY written_at DESC, run_id DESC, batch_id DESC) AS r
    FROM snapshot_lines WHERE committed) WHERE r = 1)
SELECT b.run_id, b.job, b.batch_id, b.committed,
       (b.committed AND b.r <= 3) OR (NOT b.committed AND (b.newest IS NULL OR b.batch_id > b.newest))
       OR c.run_id IS NOT NULL AS keep_it
FROM ranked b LEFT JOIN current c USING (job, run_id, batch_id)"""
