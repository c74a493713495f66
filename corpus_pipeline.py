"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, tables_dir) and returns the documents it keeps, the last one the
sequences. Stages are written as tables between them, so each starts from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import byte_repeats, decontamination, languages, packing, queries, simhash
from trendlens.session import new_work_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without a recognisable language go."""
    return languages.keep_identified(docs, languages.train_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return simhash.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeated passages are cut out, and ``n_chars``, if there, counts the rest.

    Strings of 400 bytes that occur more than once go everywhere, and shorter passages of 50 words or more stay
    only in the first document that has them.
    """
    left = byte_repeats.drop_repeats(docs, short_passages=True)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that consist of benchmark passages to a twentieth or more go."""
    return decontamination.remove_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces with their token ids and their place in sequences of 1024 tokens."""
    tokenized = packing.tokenize(docs.select("doc_id", "text"), queries.vocabulary(), drop=("text",))
    return packing.pack(packing.cut(tokenized))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", cut_repeats),
    ("benchmark decontamination", remove_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
