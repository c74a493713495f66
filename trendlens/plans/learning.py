"""Jobs that use hand ratings of post lines: checking the scorer and learning from the ratings.

A rating refers to line ``line_no`` of its post, taken from the post's most recently ingested
version and cut like every other line. Ratings are compared lowercased and trimmed; values other than
positive, neutral and negative drop out, as do ratings of lines that do not exist.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.sentiment import score_lines
from trendlens.operators import polarity as P
from trendlens.operators.archive import latest_post_versions
from trendlens.operators.lines import split_post_lines
from trendlens.plans import common
from trendlens.sources.tables import lexicon_entries, read_table

RATINGS = ("positive", "neutral", "negative")
_EDGE_RE = r'^[.,!?;:"()]+|[.,!?;:"()]+$'


def usable_ratings(line_ratings: DataFrame) -> DataFrame:
    """``post_id, line_no, rater_id, rating`` with the rating normalised; unusable values dropped."""
    norm = F.lower(F.regexp_replace("rating", r"(?U)^\s+|\s+$", ""))
    return line_ratings.select("post_id", "line_no", "rater_id", norm.alias("rating")).where(
        F.col("rating").isin(*RATINGS))


def rated_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(ratings, lines): usable ratings, and the distinct rated lines of the posts' latest versions."""
    ratings = usable_ratings(read_table(spark, tables_dir, "line_ratings"))
    rated_posts = ratings.select("post_id").distinct()
    posts = read_table(spark, tables_dir, "posts").join(rated_posts, "post_id", "left_semi")
    latest = latest_post_versions(posts)
    lines = split_post_lines(latest, ["post_id"]).join(ratings.select("post_id", "line_no").distinct(),
                                                       ["post_id", "line_no"], "left_semi")
    return ratings, lines


def lexicon_scorer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts between hand ratings and the scorer's labels: ``rating, predicted, ratings``."""
    ratings, lines = rated_lines(spark, tables_dir)
    scored = P.label_polarity(score_lines(lines, common.lexicon(spark, tables_dir), common.rules(spark, tables_dir)))
    joined = ratings.join(scored.select("post_id", "line_no", F.lower("polarity").alias("predicted")),
                          ["post_id", "line_no"])
    return joined.groupBy("rating", "predicted").agg(F.count(F.lit(1)).alias("ratings"))


def _words(line_col: str = "line"):
    toks = F.filter(F.split(F.lower(F.col(line_col)), " ", -1), lambda t: t != "")
    return F.transform(toks, lambda t: F.regexp_replace(t, _EDGE_RE, ""))


def learn_lexicon_valences(spark: SparkSession, tables_dir: str, min_lines: int = 3, prior: float = 2.0,
                           scale: float = 4.0) -> DataFrame:
    """Per-word valences fitted from hand-rated lines, with a proposed lexicon action.

    Each usable rating counts as +1, 0 or -1 for every distinct word of its line. A word's fitted
    valence is ``scale * sum / (lines + prior)``: the mean rating shrunk towards 0 for rare words,
    on the lexicon's -4..4 scale. Words seen in at least ``min_lines`` rated lines get an action:
    ``add`` (not in the lexicon, clear sign), ``revise`` (sign disagrees with the lexicon, or off by
    more than 2), or ``keep``.
    """
    ratings, lines = rated_lines(spark, tables_dir)
    value = F.when(F.col("rating") == "positive", 1.0).when(F.col("rating") == "negative", -1.0).otherwise(0.0)
    words = lines.select("post_id", "line_no", F.explode(F.array_distinct(_words())).alias("token")).where(
        F.col("token") != "")
    per_word = ratings.join(words, ["post_id", "line_no"]).groupBy("token").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(value).alias("_sum"))
    fitted = per_word.where(F.col("lines") >= min_lines).withColumn(
        "fitted_valence", F.round(F.lit(scale) * F.col("_sum") / (F.col("lines") + F.lit(prior)), 3)
    ).withColumn("mean_rating", F.col("_sum") / F.col("lines"))
    lex = lexicon_entries(common.lexicon(spark, tables_dir)).select("token", F.col("valence").alias("lexicon_valence"))
    out = fitted.join(lex, "token", "left")
    action = (
        F.when(F.col("lexicon_valence").isNull() & (F.abs("fitted_valence") >= 0.5), F.lit("add"))
        .when(F.col("lexicon_valence").isNotNull()
              & ((F.signum("lexicon_valence") * F.signum("fitted_valence") < 0)
                 | (F.abs(F.col("lexicon_valence") - F.col("fitted_valence")) > 2.0)), F.lit("revise"))
        .otherwise(F.lit("keep"))
    )
    return out.select("token", "lines", "mean_rating", "fitted_valence", "lexicon_valence", action.alias("action"))


def _features(df: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each line, its lexicon compound and the scorer's label as three indicators."""
    scored = score_lines(df, common.lexicon(spark, tables_dir), common.rules(spark, tables_dir), keep_line=True)
    return scored.withColumn("words", _words()).select(
        "*",
        (F.col("compound") > 0).cast("double").alias("lex_pos"),
        (F.col("compound") == 0).cast("double").alias("lex_neu"),
        (F.col("compound") < 0).cast("double").alias("lex_neg"),
    )


def classifier_pipeline(num_features: int = 1 << 16, reg: float = 0.5) -> Pipeline:
    """Hashed word counts with IDF weights plus the lexicon score and label, into a multinomial
    logistic regression. The strong L2 penalty keeps the sparse word weights from overfitting the
    few ratings, so the lexicon evidence dominates unless the words consistently disagree with it."""
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        VectorAssembler(inputCols=["tfidf", "compound", "lex_pos", "lex_neu", "lex_neg"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", regParam=reg,
                           elasticNetParam=0.0, maxIter=100),
    ])


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One example per usable rating: the rated line's features and the rating as label 0/1/2."""
    ratings, lines = rated_lines(spark, tables_dir)
    feats = _features(lines, spark, tables_dir)
    label = (F.when(F.col("rating") == "negative", 0.0).when(F.col("rating") == "neutral", 1.0)
             .otherwise(2.0))
    return ratings.join(feats, ["post_id", "line_no"]).withColumn("label", label)


def sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on all hand ratings, then label every English line of the archive.

    Columns: post_id, ingested_at, line_no, predicted ('positive', 'neutral', 'negative'),
    confidence (probability of the predicted class) and the lexicon scorer's compound for comparison.
    """
    model = classifier_pipeline().fit(training_rows(spark, tables_dir))
    src = common.posts(spark, tables_dir, ["post_id", "ingested_at", "text"])
    lines = _features(split_post_lines(src), spark, tables_dir)
    scored = model.transform(lines)
    names = F.array(*[F.lit(x) for x in ("negative", "neutral", "positive")])
    probs = vector_to_array("probability")
    return scored.select(
        "post_id", "ingested_at", "line_no",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        F.array_max(probs).alias("confidence"),
        "compound",
    )
