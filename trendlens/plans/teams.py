"""Topic (racing team) sentiment jobs over the post archive.

Shared plan: English rows with text -> lines -> topic array per lowercased line (one pass over all
topics) -> drop lines without a topic -> score each remaining line once -> label -> explode topics ->
count. Filtering before scoring means only topic lines pay for the lexicon join, and scoring before
the topic explode means a line in two topics is scored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.sentiment import _EDGE_RE as _EDGE_RE_SQL
from trendlens.functions.sentiment import lexicon_values, score_lines, scored_lines_sql
from trendlens.functions.text import LINE_BREAK, lines_of, utc_day
from trendlens.operators import polarity as P
from trendlens.operators.lines import split_post_lines, tokenize_lines
from trendlens.operators import topics as topic_ops
from trendlens.operators.topics import keyword_hits, lines_with_topic
from trendlens.plans import common
from trendlens.plans.sql_fragments import ENGLISH, NUMBERED_POSTS, post_lines_cte, spark_lower
from trendlens.session import work_dir
from trendlens.sources.tables import lexicon_entries, read_table

LINE_KEY = ["post_id", "ingested_at", "line_no"]


def labelled_topic_lines(spark: SparkSession, tables_dir: str, extra: list[str] | None = None,
                         threshold: float = 0.0) -> DataFrame:
    """English topic lines, scored and labelled, one row per (line, topic).

    Columns: post_id, ingested_at, line_no, ``extra`` post columns, topics, compound, polarity, topic.
    """
    extra = [] if extra is None else extra
    posts = common.posts(spark, tables_dir, ["post_id", "ingested_at", *extra, "text"])
    return label_topic_lines(posts, tables_dir, extra, threshold)


def label_topic_lines(posts: DataFrame, tables_dir: str, extra: list[str], threshold: float = 0.0) -> DataFrame:
    """The same for any table of posts."""
    spark = posts.sparkSession
    lines = split_post_lines(posts, ["post_id", "ingested_at", *extra])
    tagged = topic_ops.topic_lines(lines, common.topics(spark, tables_dir))
    scored = score_lines(tagged, common.lexicon(spark, tables_dir), common.rules(spark, tables_dir))
    labelled = P.label_polarity(scored, threshold)
    return labelled.withColumn("topic", F.explode("topics"))


def count_topic_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per topic and label, for topics that occur: ``topic, positive, neutral, negative``."""
    return P.polarity_counts(labelled_topic_lines(spark, tables_dir))


def team_sentiment_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment report: per configured topic (display name) the three line counts, total, net
    and the average label, zeros for topics without lines."""
    return P.topic_report(count_topic_polarity(spark, tables_dir), common.reported(common.topics(spark, tables_dir)))


def daily_topic_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report per UTC posting day and topic (only days and topics with lines)."""
    topics = common.topics(spark, tables_dir)
    names = spark.createDataFrame([(t.topic, t.display_name) for t in topics], "topic string, display_name string")
    lab = labelled_topic_lines(spark, tables_dir, ["created_at"]).withColumn("day", utc_day(F.col("created_at")))
    counts = P.polarity_counts(lab, ["day"])
    return counts.join(F.broadcast(names), "topic").select(
        "day", F.col("display_name").alias("topic"),
        *P.summary_columns(F.col("positive"), F.col("neutral"), F.col("negative")))


def post_level_topic_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report counting posts: each row's text, with line breaks turned into spaces, is one unit."""
    topics = common.topics(spark, tables_dir)
    src = common.posts(spark, tables_dir, ["post_id", "text"])
    units = src.select("post_id", F.regexp_replace("text", LINE_BREAK, " ").alias("line"))
    tagged = topic_ops.topic_lines(units, topics)
    scored = score_lines(tagged, common.lexicon(spark, tables_dir), common.rules(spark, tables_dir))
    lab = P.label_polarity(scored).withColumn("topic", F.explode("topics"))
    return P.topic_report(P.polarity_counts(lab), common.reported(topics))


def polarity_indicator_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three indicator rows per (line, topic): ``post_id, ingested_at, line_no, key, n``."""
    return P.indicator_rows(labelled_topic_lines(spark, tables_dir), LINE_KEY)


def union_topic_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen per-topic, per-label branches merged with duplicates kept.

    The scored lines are saved in the shared checkpoint folder, since Spark would otherwise push each
    branch's keyword filter below the scoring and score five times.
    """
    topics = common.topics(spark, tables_dir)
    src = common.posts(spark, tables_dir, ["post_id", "ingested_at", "text"])
    lines = split_post_lines(src)
    tagged = topic_ops.topic_lines(lines, topics)
    scored = P.label_polarity(score_lines(tagged, common.lexicon(spark, tables_dir),
                                          common.rules(spark, tables_dir), keep_line=True))
    work_dir(spark)
    scored = scored.checkpoint()
    branches = []
    for t in topics:
        kept = lines_with_topic(scored, t)
        for label in P.LABELS:
            branches.append(kept.select(*LINE_KEY, F.lit(t.topic + label).alias("key"),
                                        F.when(F.col("polarity") == label, 1).otherwise(0).alias("n")))
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


def sorted_sentiment_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot as published: topic-label keys with counts, key descending, at most 50."""
    return P.sort_by_key(P.snapshot_keys(count_topic_polarity(spark, tables_dir)), 50)


def tag_line_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line (all languages) with each topic whose keywords it holds."""
    topics = common.topics(spark, tables_dir)
    src = common.posts(spark, tables_dir, ["post_id", "ingested_at", "text"], english=False)
    return topic_ops.tag_line_topics(split_post_lines(src), topics)


def lines_with_topic_keywords(spark: SparkSession, tables_dir: str, topic: str = "ferrari") -> DataFrame:
    """The lines (all languages) that mention one topic by keyword substring, each kept once."""
    chosen = [t for t in common.topics(spark, tables_dir) if t.topic == topic]
    src = common.posts(spark, tables_dir, ["post_id", "ingested_at", "text"], english=False)
    lines = split_post_lines(src)
    if not chosen:
        return lines.where(F.lit(False))
    return lines_with_topic(lines, chosen[0])


def topic_opinion_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per topic, the ``k`` lexicon entries that push its lines' sentiment up most, and the ``k`` that push it down.

    Columns: ``topic, direction, rank, token, n, impact``; the impact sums what the entry adds to each line
    after boosters, dampeners, negators and 'but'.
    """
    topics = common.topics(spark, tables_dir)
    src = common.posts(spark, tables_dir, ["text"])
    lines = src.select(F.explode(lines_of(F.col("text"))).alias("line"))
    tagged = topic_ops.topic_lines(lines, topics)
    values = lexicon_values(tagged, common.lexicon(spark, tables_dir), common.rules(spark, tables_dir), "line", ["topics"])
    words = values.where(F.col("_entry").isNotNull()).select(F.explode("topics").alias("topic"), F.col("_entry").alias("token"), "_vf")
    impacts = words.groupBy("topic", "token").agg(F.count(F.lit(1)).alias("n"), F.round(F.sum("_vf"), 6).alias("impact"))
    direction = F.when(F.col("impact") > 0, "Positive").when(F.col("impact") < 0, "Negative")
    # At most one row per topic and lexicon entry is ranked.
    rank = F.row_number().over(Window.partitionBy("topic", "direction").orderBy(F.desc(F.abs("impact")), "token"))
    ranked = impacts.withColumn("direction", direction).where(F.col("direction").isNotNull()).withColumn("rank", rank.cast("int"))
    return ranked.where(F.col("rank") <= k).select("topic", "direction", "rank", "token", "n", "impact")


def topic_keyword_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of topic keywords that English lines hold together: ``keyword_a, keyword_b, lines, lines_a, lines_b,
    overlap``, the last being the share of lines with either that have both.

    Each line counts for every keyword it holds and every pair of them, in one aggregation whose size the
    keyword list bounds.
    """
    keywords = sorted({k for t in common.topics(spark, tables_dir) for k in t.keywords if k is not None})
    src = common.posts(spark, tables_dir, ["text"])
    lines = src.select(F.explode(lines_of(F.lower("text"))).alias("line"))
    found = F.array_compact(F.array(*[F.when(F.col("line").contains(k), F.lit(k)) for k in keywords]).cast("array<string>"))
    pairs = F.flatten(F.transform("found", lambda a: F.transform(
        F.filter("found", lambda b: b >= a), lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b")))))
    counts = lines.select(found.alias("found")).where(F.size("found") > 0).select(F.inline(pairs)).groupBy(
        "keyword_a", "keyword_b").agg(F.count(F.lit(1)).alias("lines"))
    alone = counts.where(F.col("keyword_a") == F.col("keyword_b"))
    of_a = alone.select("keyword_a", F.col("lines").alias("lines_a"))
    of_b = alone.select("keyword_b", F.col("lines").alias("lines_b"))
    both = counts.where(F.col("keyword_a") != F.col("keyword_b")).join(of_a, "keyword_a").join(of_b, "keyword_b")
    overlap = F.col("lines") / (F.col("lines_a") + F.col("lines_b") - F.col("lines"))
    return both.select("keyword_a", "keyword_b", "lines", "lines_a", "lines_b", overlap.alias("overlap"))


def keyword_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines each topic keyword catches in English posts, and those it catches alone in its topic."""
    topics = common.topics(spark, tables_dir)
    lines = split_post_lines(common.posts(spark, tables_dir, ["post_id", "ingested_at", "text"]))
    return keyword_hits(lines, topics, read_table(spark, tables_dir, "topic_keywords"))


def score_line_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound score of every line of every post: ``post_id, ingested_at, line_no, compound``."""
    src = common.posts(spark, tables_dir, ["post_id", "ingested_at", "text"], english=False)
    lines = split_post_lines(src)
    return score_lines(lines, common.lexicon(spark, tables_dir), common.rules(spark, tables_dir)).drop("line")


def label_polarity(spark: SparkSession, tables_dir: str, threshold: float = 0.0) -> DataFrame:
    """Every line's score and label: ``post_id, ingested_at, line_no, compound, polarity``."""
    return P.label_polarity(score_line_sentiment(spark, tables_dir), threshold)


def approx_sentiment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of line compound per topic (bounded-memory sketch)."""
    lab = labelled_topic_lines(spark, tables_dir)
    q = F.percentile_approx("compound", [0.1, 0.5, 0.9], 10000)
    return lab.groupBy("topic").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "topic", "lines", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90"))


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tokens the lexicon knows per language label: ``lang, tokens, known, share``."""
    src = common.posts(spark, tables_dir, ["lang", "text"], english=False)
    # Empty tokens are not counted, but they keep a language whose texts are all blank in the result.
    toks = tokenize_lines(split_post_lines(src, ["lang"]), ["lang"])
    toks = toks.withColumn("word", F.regexp_replace("token", r'^[.,!?;:"()]+|[.,!?;:"()]+$', ""))
    lex = lexicon_entries(common.lexicon(spark, tables_dir))
    by_token = lex.select(F.col("token").alias("_lt"), F.lit(True).alias("_kt"))
    by_word = lex.select(F.col("token").alias("_lw"), F.lit(True).alias("_kw"))
    joined = toks.join(by_token, toks["token"] == by_token["_lt"], "left").join(
        by_word, toks["word"] == by_word["_lw"], "left")
    real = F.col("token") != ""
    known = real & F.coalesce(F.col("_kt"), F.col("_kw"), F.lit(False))
    agg = joined.groupBy("lang").agg(F.count_if(real).alias("tokens"), F.count_if(known).alias("known"))
    return agg.select("lang", "tokens", "known",
                      F.coalesce(F.try_divide(F.col("known").cast("double"), F.col("tokens").cast("double")),
                                 F.lit(0.0)).alias("share"))


# ---------------------------------------------------------------------------------------------
# Expected-result queries (DuckDB) stating what the jobs above return.

_LINES = f"""{NUMBERED_POSTS},
{post_lines_cte("rid, post_id, ingested_at, created_at", ENGLISH, "numbered")},
ids AS (SELECT row_number() OVER () AS line_id, * FROM post_lines),
line_topic AS (SELECT DISTINCT i.line_id, k.topic FROM ids i JOIN topic_keywords k
               ON contains({spark_lower("i.line")}, k.keyword)),
score_input AS (SELECT line_id, line FROM ids WHERE line_id IN (SELECT line_id FROM line_topic)),
{scored_lines_sql(spark_lower)},
labelled AS (
  SELECT i.*, lt.topic, s.compound,
         CASE WHEN s.compound > 0 THEN 'Positive' WHEN s.compound < 0 THEN 'Negative' ELSE 'Neutral' END AS polarity
  FROM line_topic lt JOIN line_scores s USING (line_id) JOIN ids i USING (line_id))"""

_COUNTS = """CAST(count_if(polarity = 'Positive') AS BIGINT) AS positive,
       CAST(count_if(polarity = 'Neutral') AS BIGINT) AS neutral,
       CAST(count_if(polarity = 'Negative') AS BIGINT) AS negative"""

_REPORT = """positive, neutral, negative, positive + neutral + negative AS total, positive - negative AS net,
       CASE WHEN positive + neutral + negative = 0 THEN 0.0
            ELSE (positive - negative) / (positive + neutral + negative) END AS avg_sentiment"""

TOPIC_POLARITY_COUNTS_SQL = f"""WITH {_LINES}
SELECT topic, {_COUNTS} FROM labelled GROUP BY topic"""

TEAM_REPORT_SQL = f"""WITH {_LINES},
counts AS (SELECT topic, {_COUNTS} FROM labelled GROUP BY topic),
filled AS (SELECT t.display_name AS topic, coalesce(c.positive, 0) AS positive, coalesce(c.neutral, 0) AS neutral,
                  coalesce(c.negative, 0) AS negative FROM topics t LEFT JOIN counts c ON c.topic = t.topic)
SELECT topic, {_REPORT} FROM filled"""

DAILY_REPORT_SQL = f"""WITH {_LINES},
counts AS (SELECT CAST(to_timestamp(floor(epoch(created_at) / 86400) * 86400) AS DATE) AS day, topic, {_COUNTS}
           FROM labelled GROUP BY ALL)
SELECT c.day, t.display_name AS topic, {_REPORT} FROM counts c JOIN topics t ON t.topic = c.topic"""

SORTED_SNAPSHOT_SQL = f"""WITH {_LINES},
counts AS (SELECT topic, {_COUNTS} FROM labelled GROUP BY topic),
keys AS (SELECT topic || 'Positive' AS key, positive AS n FROM counts
         UNION ALL SELECT topic || 'Neutral', neutral FROM counts
         UNION ALL SELECT topic || 'Negative', negative FROM counts)
SELECT CAST(row_number() OVER (ORDER BY key DESC) - 1 AS INTEGER) AS line_no, key, n
FROM keys ORDER BY key DESC LIMIT 50"""

INDICATOR_ROWS_SQL = f"""WITH {_LINES},
labels AS (SELECT unnest(['Positive', 'Neutral', 'Negative']) AS label)
SELECT post_id, ingested_at, line_no, topic || label AS key, CAST(polarity = label AS INTEGER) AS n
FROM labelled, labels"""

POST_LEVEL_REPORT_SQL = rf"""WITH ids AS (
  SELECT row_number() OVER () AS line_id, post_id, regexp_replace(text, '\r\n|\r|\n', ' ', 'g') AS line
  FROM posts WHERE {ENGLISH}),
line_topic AS (SELECT DISTINCT i.line_id, k.topic FROM ids i JOIN topic_keywords k
               ON contains({spark_lower("i.line")}, k.keyword)),
score_input AS (SELECT line_id, line FROM ids WHERE line_id IN (SELECT line_id FROM line_topic)),
{scored_lines_sql(spark_lower)},
labelled AS (
  SELECT lt.topic,
         CASE WHEN s.compound > 0 THEN 'Positive' WHEN s.compound < 0 THEN 'Negative' ELSE 'Neutral' END AS polarity
  FROM line_topic lt JOIN line_scores s USING (line_id)),
counts AS (SELECT topic, {_COUNTS} FROM labelled GROUP BY topic),
filled AS (SELECT t.display_name AS topic, coalesce(c.positive, 0) AS positive, coalesce(c.neutral, 0) AS neutral,
                  coalesce(c.negative, 0) AS negative FROM topics t LEFT JOIN counts c ON c.topic = t.topic)
SELECT topic, {_REPORT} FROM filled"""

LINE_SCORES_SQL = f"""WITH {post_lines_cte("post_id, ingested_at")},
ids AS (SELECT row_number() OVER () AS line_id, * FROM post_lines),
score_input AS (SELECT line_id, line FROM ids),
{scored_lines_sql(spark_lower)}
SELECT post_id, ingested_at, line_no, compound FROM ids JOIN line_scores USING (line_id)"""

LINE_LABELS_SQL = f"""SELECT *, CASE WHEN compound > 0 THEN 'Positive' WHEN compound < 0 THEN 'Negative'
                        ELSE 'Neutral' END AS polarity FROM ({LINE_SCORES_SQL})"""

TOPIC_LINES_SQL = f"""WITH {post_lines_cte("post_id, ingested_at")}
SELECT DISTINCT ON (rid, topic) post_id, ingested_at, line_no, topic
FROM (SELECT row_number() OVER () AS rid, * FROM post_lines) l
JOIN topic_keywords k ON contains({spark_lower("l.line")}, k.keyword)"""

FERRARI_LINES_SQL = f"""WITH {post_lines_cte("post_id, ingested_at")}
SELECT post_id, ingested_at, line_no, line FROM post_lines l
WHERE EXISTS (SELECT 1 FROM topic_keywords k WHERE k.topic = 'ferrari' AND contains({spark_lower("l.line")}, k.keyword))"""

KEYWORD_HITS_SQL = f"""WITH {NUMBERED_POSTS},
{post_lines_cte("rid", ENGLISH, "numbered")},
ids AS (SELECT row_number() OVER () AS line_id, {spark_lower("line")} AS low FROM post_lines),
hits AS (SELECT i.line_id, k.topic, k.keyword FROM ids i JOIN topic_keywords k ON contains(i.low, k.keyword)),
per_line AS (SELECT line_id, topic, count(*) AS k FROM hits GROUP BY ALL),
counts AS (SELECT h.topic, h.keyword, count(*) AS lines, count_if(p.k = 1) AS only_keyword
           FROM hits h JOIN per_line p USING (line_id, topic) GROUP BY ALL)
SELECT k.topic, k.keyword, coalesce(c.lines, 0) AS lines, CAST(coalesce(c.only_keyword, 0) AS BIGINT) AS only_keyword
FROM topic_keywords k LEFT JOIN counts c USING (topic, keyword)"""

LEXICON_COVERAGE_SQL = rf"""WITH {post_lines_cte("lang")},
toks AS (SELECT lang, unnest(string_split({spark_lower("line")}, ' ')) AS token FROM post_lines),
marked AS (
  SELECT t.lang, t.token <> '' AS real,
         t.token <> '' AND (lt.token IS NOT NULL OR lw.token IS NOT NULL) AS known
  FROM toks t
  LEFT JOIN lexicon lt ON lt.token = t.token
  LEFT JOIN lexicon lw ON lw.token = regexp_replace(t.token, '{_EDGE_RE_SQL}', '', 'g'))
SELECT lang, CAST(count_if(real) AS BIGINT) AS tokens, CAST(count_if(known) AS BIGINT) AS known,
       CASE WHEN count_if(real) = 0 THEN 0.0 ELSE count_if(known) / count_if(real) END AS share
FROM marked GROUP BY lang"""
