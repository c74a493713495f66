"""The raw feed: declared schema, post extraction, reject reasons, de-duplication, stream source.

A feed message is accepted when it is one JSON object whose ``text`` is a string (the empty string
included); when a key repeats, its last occurrence counts. Everything else is rejected with one
reason, so every message lands either in the accepted posts or in quarantine:

* ``malformed``       – not valid JSON (empty, blank, cut-off, trailing garbage);
* ``not_object``      – valid JSON whose top level is not an object (``null``, strings, arrays);
* ``no_text``         – an object without ``text`` (rate-limit and delete notices, ``{}``);
* ``text_not_string`` – ``text`` present but null, a number, a boolean, an array or an object.

Parsing uses Spark's JSON variant type, so it stays JVM-side and vectorised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq_no", T.LongType(), False),
        T.StructField("channel", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

REJECT_REASONS = ("malformed", "not_object", "no_text", "text_not_string")

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_RE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Let JSON parsing keep the last occurrence of a repeated key instead of failing the message."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def classify(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_v`` (parsed variant, null when malformed) and ``reason`` (null when accepted)."""
    allow_duplicate_json_keys(df.sparkSession)
    raw = F.col(value_col)
    # The variant parser stops after the first complete value and ignores what follows. A value is valid
    # JSON exactly when it also parses as the only element of an array and as the only member of an object.
    alone = (
        F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"k":'), raw, F.lit("}"))).isNotNull()
    )
    parsed = F.when(alone, F.try_parse_json(raw))
    # The parse runs inside a generator: filters on the reason then stay above it instead of being
    # pushed below with the parse copied into every condition that reads the parsed value.
    out = df.select("*", F.inline(F.array(F.struct(parsed.alias("_v")))))
    top = _kind(F.col("_v"))
    text_kind = _kind(F.try_variant_get(F.col("_v"), "$.text", "variant"))
    # A missing key reads as SQL NULL; a JSON null reads as a variant of kind VOID.
    reason = (
        F.when(F.col("_v").isNull(), F.lit("malformed"))
        .when(~top.startswith("OBJECT"), F.lit("not_object"))
        .when(text_kind.isNull(), F.lit("no_text"))
        .when(text_kind != "STRING", F.lit("text_not_string"))
    )
    return out.withColumn("reason", reason)


def _number(v: Column, path: str) -> Column:
    elem = F.try_variant_get(v, path, "variant")
    return F.when(_kind(elem).rlike(_NUMBER_RE), F.try_variant_get(v, path, "double"))


def _created_at(s: Column) -> Column:
    # 'Mon May 04 01:18:21 +0000 2026': a weekday, which Spark can't parse, and the rest with its offset.
    rest = F.try_to_timestamp(F.substring(s, 5, 1 << 20), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(s.rlike("^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "), rest)


def extract_posts(classified: DataFrame) -> DataFrame:
    """Accepted messages as posts: post_id, text, lang, lon, lat, created_at (plus input columns)."""
    v = F.col("_v")
    id_kind = _kind(F.try_variant_get(v, "$.id", "variant"))
    lon = _number(v, "$.coordinates.coordinates[0]")
    lat = _number(v, "$.coordinates.coordinates[1]")
    both = lon.isNotNull() & lat.isNotNull()
    lang_kind = _kind(F.try_variant_get(v, "$.lang", "variant"))
    created_kind = _kind(F.try_variant_get(v, "$.created_at", "variant"))
    uid_kind = _kind(F.try_variant_get(v, "$.user.id", "variant"))
    handle_kind = _kind(F.try_variant_get(v, "$.user.screen_name", "variant"))
    return classified.where(F.col("reason").isNull()).select(
        *[c for c in classified.columns if c not in ("_v", "reason")],
        F.when(id_kind.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$.id", "bigint")).alias("post_id"),
        F.try_variant_get(v, "$.text", "string").alias("text"),
        F.when(lang_kind == "STRING", F.try_variant_get(v, "$.lang", "string")).alias("lang"),
        F.when(both, lon).alias("lon"),
        F.when(both, lat).alias("lat"),
        F.when(created_kind == "STRING", _created_at(F.try_variant_get(v, "$.created_at", "string"))).alias(
            "created_at"
        ),
        F.when(uid_kind.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$.user.id", "bigint")).alias("author_id"),
        F.when(handle_kind == "STRING", F.try_variant_get(v, "$.user.screen_name", "string")).alias(
            "author_handle"
        ),
    )


def parse_feed_messages(feed: DataFrame, counts: Observation | str | None = None) -> DataFrame:
    """Posts extracted from accepted feed messages, one row per accepted row (repeats included).

    With ``counts``, each run also counts accepted and rejected messages under that name.
    """
    classified = classify(feed)
    if counts is not None:
        classified = observe_rejects(classified, counts)
    return extract_posts(classified).select(
        "seq_no", "channel", "received_at", "post_id", "text", "lang", "lon", "lat", "created_at"
    )


def parse_feed_messages_with_authors(feed: DataFrame) -> DataFrame:
    """Accepted posts with the author fields as well (``author_id``, ``author_handle``)."""
    return extract_posts(classify(feed)).select(
        "seq_no", "channel", "received_at", "post_id", "text", "lang", "lon", "lat", "created_at", "author_id",
        "author_handle",
    )


def quarantine_feed_rejects(feed: DataFrame) -> DataFrame:
    """Every rejected message, unchanged, with the reason it could not be read as a post."""
    return classify(feed).where(F.col("reason").isNotNull()).select(
        "seq_no", "channel", "received_at", "value", "reason"
    )


def observe_rejects(classified: DataFrame, name: Observation | str) -> DataFrame:
    """Attach accepted/rejected counters (per batch on a stream, per run on a table)."""
    return classified.observe(
        name,
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS],
    )


def delete_notices(feed: DataFrame) -> DataFrame:
    """Messages that delete a post, ``{"delete":{"status":{"id":12}}}``: ``seq_no, channel, received_at, post_id``."""
    status_id = F.try_variant_get("_v", "$.delete.status.id", "variant")
    notices = classify(feed).where(_kind(status_id).isin(*_INTEGER_TYPES))
    return notices.select("seq_no", "channel", "received_at", F.try_variant_get("_v", "$.delete.status.id", "bigint").alias("post_id"))


def deleted_post_ids(feed: DataFrame) -> DataFrame:
    """The ids (``post_id``) that delete notices name, each once."""
    return delete_notices(feed).select("post_id").distinct()


def dedupe_feed_messages(feed: DataFrame) -> DataFrame:
    """One row per group of byte-identical (channel, value) messages: the first arrival, with copies.

    The group key is the full value; a hot group (one message resent many times) is absorbed by the
    map-side partial aggregation, so no task ever holds the group's rows.
    """
    first = F.min(F.struct("received_at", "seq_no")).alias("_first")
    return (
        feed.groupBy("channel", "value")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select(
            F.col("_first.seq_no").alias("seq_no"),
            "channel",
            F.col("_first.received_at").alias("received_at"),
            "value",
            "copies",
        )
    )


def read_feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as an unbounded stream of Parquet files landing in ``folder``, schema declared."""
    reader = spark.readStream.schema(FEED_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of text files landing in ``folder``, as the relay writes them: a row per ``line``."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).withColumnRenamed("value", "line")
