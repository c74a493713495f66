"""Corpus jobs over the tables ``documents``, ``benchmark``, ``labels`` and ``pages``.

Each job applies one operator of this package with its production settings to a whole table and returns a
row per document, piece or page with compact digests of the result.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import (
    byte_repeats,
    decontamination,
    languages,
    merkle_manifest,
    packing,
    perplexity,
    rule_ledger,
    set_join,
    shards,
    simhash,
    target_sampling,
    url_rules,
    word_repeats,
)

POLICY = "web-1"

#: Host, path and verdict of the URL rules in force.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their id, that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how many of their words."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_matches(docs, table(spark, tables_dir, "benchmark"), drop=("text",))
    return found.select(
        "doc_id",
        "matches.n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for each document."""
    ledger = rule_ledger.rule_ledger(table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rule_ledger.fails("base").alias("base_failed"),
        (~rule_ledger.fails(POLICY)).alias("kept"),
        "failed",
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 24 shards of near equal bytes that keep like languages, sources and lengths together."""
    docs = table(spark, tables_dir, "documents")
    places = {"lang": shards.hashed(F.col("lang")), "source": shards.hashed(F.col("source")), "length": shards.scaled(F.octet_length("text"))}
    return shards.assign_shards(docs, places).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that decides on each page's URL, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), rules)


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without its strings of 400 bytes that also occur elsewhere."""
    removed = byte_repeats.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the token sequences."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = packing.cut(packing.tokenize(docs, vocabulary(), drop=("text",)))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def vocabulary() -> str:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by steps of two bits or fewer."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return simhash.near_copies(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_words_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier document has."""
    removed = word_repeats.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return removed.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, from a model that four fifths of the labelled ones train."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = languages.train_languages(docs.where(~held_out(F.col("doc_id"))))
    found = languages.predict_language(docs.select("doc_id", "text"), model, drop=("text",))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.lang_pred", "language.score")


def perplexity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a model of trusted text predicts each document, and whether that is usual for its language."""
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text", "lang"), table(spark, tables_dir, "labels")
    trusted = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id").distinct()
    return perplexity.judge_perplexity(docs, trusted)


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of benchmark items."""
    docs, benchmark = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    drawn = target_sampling.sample_like(docs, benchmark)
    return drawn.select("doc_id", "features.n_features", "features.weight", "score", "rank")


def manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's proof in the manifest of all documents, tried on a copy in which a third lost their capitals."""
    docs = table(spark, tables_dir, "documents")
    digest = lambda text: merkle_manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    rows = docs.select(F.col("lang").alias("group"), "doc_id", digest(F.col("text")).alias("leaf"), digest(altered).alias("current"))
    return merkle_manifest.prove_rows(rows)


def similar_set_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths or more of their three-word shingles."""
    return set_join.similar_groups(table(spark, tables_dir, "documents").select("doc_id", "text"))
