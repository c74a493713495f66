"""An open-vocabulary model of word pairs: Kneser-Ney counts of trusted text, with new words spelled out.

All pairs of the trusted texts are counted, so the model grows with them. Its log-probabilities are stored as sums:
each known word has a value and, as the word before another, the cost of leaving its known pairs (``backoff``); a known
pair has what it adds to these. A text's log-probability is then a sum over its words and pairs in any order, which a
join can compute. The most frequent ones are broadcast in a table of fixed size and unknown ones are told by a bit
table, so that only rows for the rest go to the join; both tables only save rows and don't change the result.

Pairs are weighed and texts are joined in a few slices, one after another, so that only one slice at a time lies in
shuffle files. The weights are stored in buckets by hash, so no slice moves them again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.bit_table import among, bit_table
from trendlens.llm.texts import ALPHANUMERIC, Texts, Words, bucketed, discard, rising, signed, totals, written

#: Most words and pairs in the broadcast table.
FREQUENT = 1 << 20
#: Slices of pairs, and of texts, that are joined one after another.
SLICES = 4
#: Pairs in each bucket of the stored weights, about.
BUCKET_PAIRS = 1 << 19
#: Pairs that a task counts together before it passes them on.
HELD_PAIRS = 1 << 20
TURN = 23


@dataclass
class Frequent:
    """Words and pairs by hash in rising order; the last one is no word."""

    keys: np.ndarray
    values: np.ndarray
    backoffs: np.ndarray


@dataclass
class PairModel:
    weights: DataFrame  # gram, value, backoff, in buckets by gram
    buckets: int
    known: Broadcast  # bit table of all grams
    frequent: Broadcast
    new_word: float  # log-probability that a word is none of the known ones


def _words_and_pairs(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, their hashes, those of the words before them (0 for the first of a text) and those of the pairs."""
    words = texts.words(ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    before = np.append(np.uint64(0), hashes[:-1])[: len(hashes)]
    before[words.offsets[:-1][words.counts > 0]] = 0
    return words, hashes, before, hashes ^ ((before << np.uint64(TURN)) | (before >> np.uint64(64 - TURN)))


class PairCounts:
    """Pairs of many texts, counted together as soon as there are enough of them."""

    def __init__(self) -> None:
        self._held: list[tuple[np.ndarray, ...]] = []
        self._size = 0

    def add(self, texts: Texts) -> bool:
        """Hold the pairs of some texts; whether it is time to :meth:`take` them."""
        _, hashes, before, pairs = _words_and_pairs(texts)
        self._held.append((before, hashes, pairs))
        self._size += len(hashes)
        return self._size >= HELD_PAIRS

    def take(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of first and second words of the pairs held, and how often each occurs; a pair can have several rows."""
        none = (np.zeros(0, np.uint64),) * 3
        before, words, pairs = (np.concatenate(x) for x in zip(none, *self._held, strict=True))
        self._held, self._size = [], 0
        order = rising(pairs)
        before, words = before[order], words[order]
        first = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (words[1:] != words[:-1]))[: len(words)])
        return before[first], words[first], np.diff(np.append(first, len(words)))


def in_slices(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """``rows`` in :data:`SLICES` parts by a column of hashes."""
    return (rows.where(F.pmod(column, F.lit(SLICES)) == i) for i in range(SLICES))


def pair_model(pairs: DataFrame, discounts: Callable[[DataFrame], list[float]]) -> PairModel:
    """The model of pairs (``before``, ``word``) that occur ``n`` times; ``discounts`` tells what to take off counts."""

    def less(counts: DataFrame) -> DataFrame:
        one, two, more = discounts(counts)
        return counts.withColumn("off", F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more))

    counts = written(pairs.groupBy("word").agg(F.count("*").alias("n"), F.sum("n").alias("seen")), "words")
    words = less(counts)
    all_words = words.agg(F.sum("n").alias("n"), F.sum("off").alias("off")).first()
    words = words.select("word", "seen", ((F.col("n") - F.col("off")) / F.lit(all_words["n"] or 1)).alias("p"))
    followed = less(pairs.where("before <> 0"))
    sums = written(followed.groupBy("before").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("left")), "first-words")
    turned = F.shiftleft("before", TURN).bitwiseOR(F.shiftrightunsigned("before", 64 - TURN))
    alone = F.col("left") * F.col("p")
    of_pairs = lambda part: part.join(sums, "before").join(words.select("word", "p"), "word").select(F.col("word").bitwiseXOR(turned).alias("gram"), F.log(((F.col("n") - F.col("off")) / F.col("total") + alone) / alone).cast("float").alias("value"), F.lit(0.0).cast("float").alias("backoff"), "n")
    of_words = words.join(sums.withColumnRenamed("before", "word"), "word", "left").select(
        F.col("word").alias("gram"), F.log("p").cast("float").alias("value"), F.coalesce(F.log("left"), F.lit(0.0)).cast("float").alias("backoff"), F.col("seen").alias("n")
    )
    buckets = 1 + pairs.count() // BUCKET_PAIRS
    weights = bucketed([of_words, *map(of_pairs, in_slices(followed, "before"))], "weights", "gram", buckets)
    discard(counts, sums)
    new_word = math.log(all_words["off"] / all_words["n"]) if all_words["n"] else 0.0
    return PairModel(weights.drop("n"), buckets, bit_table(weights, "gram"), pairs.sparkSession.sparkContext.broadcast(_frequent(weights)), new_word)


def _frequent(weights: DataFrame) -> Frequent:
    """Those with the highest counts, as many as fit."""
    level = F.floor(F.log2("n") * 8)
    sizes = sorted(((r["level"], r["count"]) for r in weights.groupBy(level.alias("level")).count().collect()), reverse=True)
    least, room = math.inf, FREQUENT
    for at, size in sizes:
        room -= size
        if room < 0:
            break
        least = at
    found = weights.where(level >= F.lit(float(least))).select("gram", "value", "backoff").toArrow()
    keys = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    last = np.uint64((1 << 64) - 1)
    return Frequent(np.append(keys[order], last), *(np.append(found[x].to_numpy()[order], np.float32(0)) for x in ("value", "backoff")))


def split_costs(texts: Texts, spelling: Callable[[Words], np.ndarray], known: np.ndarray, frequent: Frequent, new_word: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """By text, what words and pairs add to the log-probability ``spelling`` as far as the tables settle it; and the rest.

    The rest has one row, rarely more, for each text and gram: the number of the text, the hash, how often it occurs, how often as the
    word before another, and the log-probability as a new word, which goes if the join finds the gram.
    """
    words, hashes, before, pairs = _words_and_pairs(texts)
    later = before != 0
    text, keys = np.append(words.text, words.text[later]), np.append(hashes, pairs[later])
    leading, taken = np.zeros(len(keys), bool), np.zeros(len(keys))
    leading[: len(hashes)] = np.append(later[1:], False)[: len(hashes)]
    taken[: len(hashes)] = spelling(words) + new_word
    asked = np.flatnonzero(among(known, keys))
    asked = asked[rising(keys[asked])]  # a search for keys in order is several times as fast
    text, keys, leading, taken = (x[asked] for x in (text, keys, leading, taken))
    at = np.searchsorted(frequent.keys[:-1], keys)
    found = frequent.keys[at] == keys
    costs = frequent.values[at[found]] + frequent.backoffs[at[found]] * leading[found] - taken[found]
    settled = totals(np.full(len(words), new_word), words.offsets) + np.bincount(text[found], costs, len(texts))
    rest = np.flatnonzero(~found)
    rest = rest[np.argsort(text[rest], kind="stable")]
    text, keys, leading, taken = (x[rest] for x in (text, keys, leading, taken))
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (keys[1:] != keys[:-1]))[: len(text)])
    add = lambda x: np.add.reduceat(x, first) if len(first) else x[:0]
    return settled, [text[first], signed(keys[first]), np.diff(np.append(first, len(text))), add(leading.astype(np.int64)), add(taken)]


def join_costs(rows: DataFrame, model: PairModel) -> DataFrame:
    """By ``text_id``, the ``scores`` of each text, with what the rows that the tables left open add to its ``logs``.

    One row of each text has its ``scores``; equal documents have as many, and count once.
    """
    known = F.col("n") * F.col("value") + F.col("leading") * F.col("backoff") - F.col("taken")
    joined = rows.repartition(model.buckets, "gram").join(model.weights, "gram", "left").select("text_id", "scores.*", F.col("scores").isNotNull().cast("int").alias("texts"), F.coalesce(known, F.lit(0.0)).alias("cost"))
    added = F.sum("cost") / F.sum("texts")
    return joined.groupBy("text_id").agg((F.max("logs") + added).alias("logs"), *(F.max(x).alias(x) for x in ("n_chars", "spelling", "worst")))
