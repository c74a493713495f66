"""Quality by perplexity: a Kneser-Ney model of word pairs, with a second one of characters for what it doesn't know.

The words and pairs of all trusted texts are counted, and each text is scored by joining its own with these counts
(see :mod:`trendlens.llm.word_pairs`), so the model grows with the corpus. New words and the characters between words
are spelled out by a small model of character n-grams: with 32 kinds of characters and n-grams of four, all its
probabilities fit in a table of 4 MB. That table also judges the spelling of each text and of its worst stretch.

A text is unusual if its perplexity lies above a quantile of the trusted texts in its language, or that of its
worst stretch does: a few foul words don't show in the average of a long text. So that a few characters can't
make a short text unusual, each average also holds some characters of typical cost. Foul words that are spelled
like any others are found by their counts instead (see :mod:`trendlens.llm.avoided_words`), with a limit of the
same kind.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType, IntegerType, LongType, StructField, StructType

from trendlens.llm.avoided_words import documents_by_word, find_avoided, score_avoided
from trendlens.llm.bit_table import among, bit_table
from trendlens.llm.texts import Texts, Words, chunks, discard, signed, stored, written
from trendlens.llm.word_pairs import PairCounts, PairModel, in_slices, join_costs, pair_model, split_costs

ORDER = 4
KIND_BITS = 5
#: Characters of typical cost in the average of each text.
TYPICAL_CHARS = 100
#: Characters in a stretch.
STRETCH_CHARS = 12
#: Share of trusted texts, by language, that lie at or below each limit.
QUANTILE = 0.999
#: A language needs as many trusted texts for a limit of its own.
LEAST_TRUSTED = 50

SCORES = StructType().add("logs", DoubleType()).add("n_chars", DoubleType()).add("spelling", DoubleType()).add("worst", DoubleType())

@dataclass
class CharacterModel:
    log_probs: np.ndarray  # of the last character of every possible n-gram after the others
    typical: float  # their mean over the trusted texts


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each character up to U+FFFF: 26 for letters without their marks, and six for the rest."""

    def kind(c: str) -> int:
        group, base = unicodedata.category(c), unicodedata.normalize("NFD", c)[0]
        if group == "Lu":
            return 26
        if group[0] == "L":
            return (ord(base) - ord("a")) % 26
        return {" ": 27, "\n": 28, ".": 29, ",": 29}.get(c, 30 if group[0] == "N" else 31)

    return np.array([kind(chr(x)) for x in range(1 << 16)], np.uint32)


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram at each character, where those of each text begin and end, and the characters before each byte.

    No n-gram crosses texts.
    """
    points = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    kinds = _kinds()[np.minimum(points, 0xFFFF)]
    grams = np.zeros(max(0, len(kinds) - ORDER + 1), np.uint32)
    for i in range(ORDER):
        grams = (grams << np.uint32(KIND_BITS)) | kinds[i : i + len(grams)]
    begins = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=begins[1:])
    places = begins[texts.offsets]
    first = np.minimum(places[:-1], len(grams))
    return grams, first, np.maximum(first, places[1:] - ORDER + 1), begins


def count_grams_and_words(docs: DataFrame) -> DataFrame:
    """``n`` by ``gram``, the number of texts by ``word``, and ``n`` by pair of ``before`` and ``word``.

    Columns that a row doesn't need are null. Texts can be compressed.
    """
    names = ["gram", "before", "word", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, pairs = np.zeros(1 << (ORDER * KIND_BITS), np.int64), PairCounts()

        def counted() -> pa.RecordBatch:
            before, words, n = pairs.take()
            return pa.RecordBatch.from_arrays([pa.nulls(len(n), pa.int64()), pa.array(signed(before)), pa.array(signed(words)), pa.array(n)], names=names)

        for batch in batches:
            for texts in stored(batch.column(0)):
                grams, first, last, _ = _grams(texts)
                edges = np.zeros(len(grams) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, last, -1)
                np.add.at(seen, grams[np.cumsum(edges[:-1]) > 0], 1)
                words, n = documents_by_word(texts)
                none = pa.nulls(len(n), pa.int64())
                yield pa.RecordBatch.from_arrays([none, none, pa.array(signed(words)), pa.array(n)], names=names)
                if pairs.add(texts):
                    yield counted()
        yield counted()
        found = np.flatnonzero(seen)
        none = pa.nulls(len(found), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(found), none, none, pa.array(seen[found])], names=names)

    return docs.select("text").mapInArrow(count, ", ".join(f"{x} long" for x in names)).groupBy(*names[:3]).agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of 1, 2, and 3 or more, from how many n-grams have small counts."""
    found = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n = [found.get(i, 0) for i in range(5)]
    if not all(n[1:]):
        return [0.5, 0.75, 0.9]
    y = n[1] / (n[1] + 2 * n[2])
    # Nothing and all would leave n-grams or the shorter model without any probability.
    return [min(i - 0.05, max(0.05, i - (i + 1) * y * n[i + 1] / n[i])) for i in (1, 2, 3)]


def train(trusted: DataFrame) -> CharacterModel:
    """The model of all given texts; without any, each character is as likely as any other."""
    return model_of(count_grams_and_words(trusted).where("gram is not null").select("gram", "n").checkpoint())


def model_of(counts: DataFrame) -> CharacterModel:
    """The model of n-grams (``gram``) that occur ``n`` times."""
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy(F.col("gram").bitwiseAND(F.lit((1 << (order * KIND_BITS)) - 1)).alias("gram")).agg(F.count("*").alias("n")))
    kinds = 1 << KIND_BITS
    probabilities = np.full(1, 1 / kinds)
    for order, level in enumerate(reversed(levels), 1):
        one, two, more = _discounts(level)
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        context = F.shiftright("gram", KIND_BITS)
        sums = level.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(off).alias("off"))
        shares = level.withColumn("context", context).join(sums, "context").select("gram", "n", ((F.col("n") - off) / F.col("total")).alias("share"), "context", (F.col("off") / F.col("total")).alias("weight")).toArrow()
        weights = np.ones(kinds ** (order - 1))
        weights[shares["context"].to_numpy()] = shares["weight"].to_numpy()
        shorter = np.tile(probabilities, kinds) if order > 1 else np.full(kinds, probabilities[0])
        probabilities = np.repeat(weights, kinds) * shorter
        probabilities[shares["gram"].to_numpy()] += shares["share"].to_numpy()
    logs, seen = np.log(probabilities).astype(np.float32), shares["n"].to_numpy()
    return CharacterModel(logs, float((logs[shares["gram"].to_numpy()] * seen).sum() / seen.sum()) if len(seen) else float(logs[0]))


def perplexities(docs: DataFrame, model: CharacterModel, pairs: PairModel) -> DataFrame:
    """``docs`` without ``text``, but with its log-probability ``logs``, its ``n_chars``, ``spelling`` and ``worst`` stretch.

    The last two are perplexities by character model alone. All are null if the text has fewer than four characters.
    """
    shared, known, frequent, new_word = docs.sparkSession.sparkContext.broadcast(model), pairs.known, pairs.frequent, pairs.new_word

    def costs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Sums over n-grams, where those of each text begin and end, and what :func:`split_costs` returns."""
        grams, first, last, begins = _grams(texts)
        sums = np.append(0.0, np.cumsum(shared.value.log_probs[grams], dtype=np.float64))

        def spelling(words: Words) -> np.ndarray:
            low, high = first[words.text], last[words.text]
            return sums[np.clip(begins[words.ends] - ORDER + 1, low, high)] - sums[np.clip(begins[words.starts] - ORDER + 1, low, high)]

        return sums, first, last, *split_costs(texts, spelling, known.value, frequent.value, new_word)

    def score(texts: Texts) -> tuple[pa.Array, list[np.ndarray]]:
        """The scores of each text as far as the tables settle them, and the rest."""
        sums, first, last, settled, rest = costs(texts)
        typical, n = shared.value.typical, last - first
        width = np.minimum(n, STRETCH_CHARS)
        least = [(sums[a + w : b + 1] - sums[a : b + 1 - w]).min() for a, b, w in zip(first, last, width, strict=True)]
        worst = np.exp(-(np.where(n > 0, least, 0.0) + (STRETCH_CHARS - width) * typical) / STRETCH_CHARS)
        logs = sums[last] - sums[first] + settled
        spelling = np.exp(-(sums[last] - sums[first] + TYPICAL_CHARS * typical) / (n + TYPICAL_CHARS))
        return pa.StructArray.from_arrays([pa.array(x, pa.float64(), mask=n == 0) for x in (logs, n, spelling, worst)], names=SCORES.names), rest

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row with the scores of each text, which no weight changes, and one for each gram that is left open."""
        for batch in batches:
            for texts in chunks(batch.column("text")):
                ids = batch.column("text_id").slice(texts.rows.start, len(texts)).to_numpy()
                scores, (text, *columns) = score(texts)
                none = np.zeros(len(ids))
                for made, found in (([ids, ids, none, none, none], scores), ([ids[text], *columns], pa.nulls(len(text), scores.type))):
                    yield pa.RecordBatch.from_arrays([*(pa.array(x).cast(kind) for x, kind in zip(made, kinds, strict=True)), found], names=schema.names)

    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float32()]
    schema = StructType([*(StructField(x, LongType()) for x in ("text_id", "gram")), *(StructField(x, IntegerType()) for x in ("n", "leading")), StructField("taken", FloatType()), StructField("scores", SCORES)])
    slices = [written(join_costs(part.mapInArrow(rows, schema), pairs), "costs") for part in in_slices(docs.select("text_id", "text"), "text_id")]
    return docs.drop("text").join(reduce(DataFrame.unionByName, slices), "text_id", "left")


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``text`` of the rows of ``docs`` with one of the ids, compressed.

    Most other rows are left out before the join. Each task has one Python process, which picks and compresses.
    """
    table = bit_table(ids.select(F.xxhash64("doc_id").alias("h")), "h")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pa.array(among(table.value, batch.column("h").to_numpy().view(np.uint64))))
            packed = [zstandard.compress(x) for texts in chunks(rows.column("text")) for x in texts.each()]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(packed, pa.binary())], names=["doc_id", "text"])

    schema = StructType([docs.schema["doc_id"], StructField("text", BinaryType())])
    hashed = docs.where(F.col("text").isNotNull()).select("doc_id", "text", F.xxhash64("doc_id").alias("h"))
    return hashed.mapInArrow(pick, schema).join(ids, "doc_id", "left_semi").select("text")


def judge_perplexity(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``lang``): its ``perplexity``, four measures in all, and ``kept``.

    The others are the perplexities of its ``spelling`` and of its ``worst`` stretch, and ``avoided``, the weight of words
    that trusted texts avoid. The models learn from four fifths of the documents whose ids are in ``trusted``; the others, which they
    haven't seen, give the limits ``most``, ``most_spelling``, ``most_worst`` and ``most_avoided``: quantiles of the trusted texts in
    the language, or in all languages where there are few. Texts without a perplexity aren't kept; if nothing is
    trusted, nothing has a limit and all others are kept.
    """
    docs = docs.select("doc_id", "text", "lang", F.xxhash64("doc_id", "text").alias("text_id"))
    set_apart = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    # Grams and words are counted together, so that the trusted texts are moved only once.
    learned = written(count_grams_and_words(_texts_of(docs, trusted.where(~set_apart))), "counts")
    grams = written(learned.where("gram is not null").select("gram", "n"), "grams")
    model = model_of(grams)
    pairs = pair_model(learned.where("before is not null").select("before", "word", "n"), _discounts)
    avoided = score_avoided(docs, find_avoided(docs, learned.where("word is not null and before is null").select("word", "n")))
    discard(learned, grams)
    scored = perplexities(docs, model, pairs).join(avoided, "text_id", "left")
    scored = written(scored.drop("text_id").fillna(0.0, ["avoided"]), "scores")
    unseen = trusted.where(set_apart)
    typical = scored.join(unseen, "doc_id", "left_semi").agg(F.sum("logs") / F.sum("n_chars")).first()[0]
    typical = model.typical if typical is None else typical
    perplexity = F.exp(-(F.col("logs") + TYPICAL_CHARS * typical) / (F.col("n_chars") + TYPICAL_CHARS))
    scored = scored.select("doc_id", "lang", perplexity.alias("perplexity"), "spelling", "worst", "avoided")
    known = scored.join(unseen, "doc_id", "left_semi").where("perplexity is not null")
    measures = {"perplexity": "most", "spelling": "most_spelling", "worst": "most_worst", "avoided": "most_avoided"}
    limits = [F.percentile_approx(x, quantile, 10000).alias(name) for x, name in measures.items()]
    overall = known.agg(*limits).first()
    own = known.where("lang is not null").groupBy("lang").agg(*limits, F.count("*").alias("n"))
    own = own.where(F.col("n") >= LEAST_TRUSTED).drop("n")
    limit = lambda name: F.coalesce(F.col(name), F.lit(overall[name]).cast("double"), F.lit(float("inf"))).alias(name)
    judged = scored.join(F.broadcast(own), "lang", "left").select("doc_id", "lang", *measures, *map(limit, measures.values()))
    kept = reduce(and_, (F.col(x) <= F.col(limit) for x, limit in measures.items()))
    return judged.withColumn("kept", F.coalesce(kept, F.lit(False)))
