"""Words that a corpus uses but its trusted texts avoid.

Spark counts in how many documents each word occurs, in the whole corpus and in the trusted texts, and joins the
two counts. Words with a much larger share of the corpus than of the trusted texts are *avoided*. Spelling can't
tell them from other words, and neither can a model that only knows trusted text, to which every new name is as
strange. The counts grow with the corpus; only avoided words and the documents that hold them meet in the second
join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.bit_table import among, bit_table
from trendlens.llm.texts import ALPHANUMERIC, Texts, scan, signed, written

#: Least logarithm of the share in the corpus over that in the trusted texts.
LEAST_EXCESS = 1.5
#: Words added to the length of each text, so that one avoided word doesn't decide on a short text.
TYPICAL_WORDS = 50


def _distinct_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and hash of each distinct word of each text, and the number of words by text."""
    words = texts.words(ALPHANUMERIC, lower=True)
    text, hashes = words.text, words.hashes()
    for begin, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        hashes[begin:end].sort()
    first = np.ones(len(hashes), bool)
    first[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[first], hashes[first], words.counts


def documents_by_word(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and in how many of the texts each occurs."""
    return np.unique(_distinct_words(texts)[1], return_counts=True)


def find_avoided(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``word`` and ``excess`` of the avoided words; none if there is no trusted text.

    ``trusted`` tells for each ``word`` in how many trusted texts of ``docs`` it occurs (``n``). One more document is
    counted for each word in both, so that words need several documents to stand out.
    """

    def count(texts: Texts, rows: pa.RecordBatch) -> list[np.ndarray]:
        words, n = documents_by_word(texts)
        return [signed(words), n]

    corpus = scan(docs.select("text"), "word long, n long", count).groupBy("word").agg(F.sum("n").alias("n"))
    counts = written(corpus.join(trusted.withColumnRenamed("n", "trusted"), "word", "left").select("word", "n", F.coalesce("trusted", F.lit(0)).alias("trusted")), "word-counts")
    total = counts.agg(F.sum("n").alias("n"), F.sum("trusted").alias("trusted")).first()
    share = lambda name: (F.col(name) + 1) / F.lit(total[name] or 1)
    excess = F.when(F.lit(bool(total["trusted"])), F.log(share("n") / share("trusted")))
    return counts.select("word", excess.alias("excess")).where(F.col("excess") > LEAST_EXCESS)


def score_avoided(docs: DataFrame, avoided: DataFrame) -> DataFrame:
    """Per ``text_id`` of ``docs`` with an avoided word: ``avoided``, the excess of all such words by text length.

    The sum is divided by the root of the length, as chance finds grow with it. Repeated rows count once.
    """
    avoided = written(avoided, "avoided")
    table = bit_table(avoided, "word")

    def find(texts: Texts, rows: pa.RecordBatch) -> list[np.ndarray]:
        text, hashes, counts = _distinct_words(texts)
        found = among(table.value, hashes)
        text = text[found]
        return [rows.column("text_id").to_numpy(zero_copy_only=False)[text], signed(hashes[found]), counts[text]]

    hits = scan(docs.select("text_id", "text"), "text_id long, word long, n_words long", find).distinct().join(avoided, "word")
    return hits.groupBy("text_id").agg((F.sum("excess") / F.sqrt(F.max("n_words") + TYPICAL_WORDS)).alias("avoided"))
