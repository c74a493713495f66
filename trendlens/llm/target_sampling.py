"""Draw documents that resemble a target corpus, by importance resampling over hashed word runs.

Texts repeat whole lines far more often than whole documents, so features are counted by line: newlines cut the
texts, Spark reduces them to distinct lines with their number of occurrences, and the features of each distinct
line are computed once and multiplied. Runs of words that go on across a newline belong to no line and are
counted separately, text by text. A newline is never part of a word, so nothing else is lost at the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from trendlens.llm.texts import ALPHANUMERIC, LOWER, Texts, annotate, chunks, totals
from trendlens.session import work_dir

#: By byte: itself in lower case within words, a space elsewhere.
_WORD_BYTES = np.where(ALPHANUMERIC, LOWER, 0x20).astype(np.uint8).tobytes()

FEATURES = StructType().add("n_words", LongType()).add("n_features", LongType()).add("weight", LongType())


@dataclass(frozen=True)
class Features:
    """Runs of one to ``longest`` words, joined by a space and hashed into ``buckets``."""

    longest: int = 1
    buckets: int = 10_000

    def of_lines(self, lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
        """Buckets of all features within lines, where each line's end, and the words of each line."""
        found, ends, words = [], [], []
        for line in lines:
            own = line.translate(_WORD_BYTES).split()
            sums = list(map(crc32, own))
            found += sums
            for n in range(1, self.longest):
                sums = [crc32(b" " + word, x) for word, x in zip(own[n:], sums, strict=False)]
                found += sums
            ends.append(len(found))
            words.append(own)
        return np.array(found, np.int64) % self.buckets, np.array([0, *ends]), words

    def across_lines(self, lines: list[list[bytes]]) -> np.ndarray:
        """Buckets of the features of one text that begin in one line and end in another."""
        words, line = [x for own in lines for x in own], np.repeat(np.arange(len(lines)), [len(x) for x in lines])
        sums, found = list(map(crc32, words)), []
        for n in range(1, self.longest):
            sums = [crc32(b" " + word, x) for word, x in zip(words[n:], sums, strict=False)]
            found += [sums[i] for i in np.flatnonzero(line[n:] != line[:-n])]
        return np.array(found, np.int64) % self.buckets


def count_features(texts: DataFrame, kind: Features) -> np.ndarray:
    """How often the column ``text`` has the features of each bucket; null texts have none."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").count()

    def emit(counts: np.ndarray) -> pa.RecordBatch:
        some = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["bucket", "n"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(kind.buckets, np.int64)
        for batch in batches:
            times = batch.column("count").to_numpy()
            for part in chunks(batch.column("line")):
                found, ends, _ = kind.of_lines(list(part.each()))
                np.add.at(counts, found, np.repeat(times[part.rows], np.diff(ends)))
        yield emit(counts)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(kind.buckets, np.int64)
        for batch in batches:
            for part in chunks(batch.column("text")):
                for text in part.each():
                    np.add.at(counts, kind.across_lines([x.translate(_WORD_BYTES).split() for x in text.split(b"\n")]), 1)
        yield emit(counts)

    counted = lines.mapInArrow(within, "bucket long, n long")
    if kind.longest > 1:
        counted = counted.union(texts.select("text").mapInArrow(across, "bucket long, n long"))
    sums = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(kind.buckets, np.int64)
    result[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return result


def feature_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, kind: Features, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``features``: ``n_words``, ``n_features`` and ``weight``, the mean gain of a text's features, floored.

    A null text or one without words has weight 0. Lines that texts of the same batch share are looked up once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def measure(texts: Texts, rows: pa.RecordBatch) -> pa.Array:
        cut = [x.split(b"\n") for x in texts.each()]
        number: dict[bytes, int] = {}
        place = np.array([number.setdefault(line, len(number)) for lines in cut for line in lines], np.int64)
        found, ends, words = kind.of_lines(list(number))
        text_ends = np.cumsum([0, *map(len, cut)])
        of_text = lambda by_line: totals(by_line[place], text_ends)
        n_words, n = of_text(np.array([len(x) for x in words], np.int64)), of_text(np.diff(ends))
        gain = of_text(totals(shared.value[found], ends))
        if kind.longest > 1:
            for i in range(len(cut)):
                more = kind.across_lines([words[x] for x in place[text_ends[i] : text_ends[i + 1]]])
                n[i] += len(more)
                gain[i] += shared.value[more].sum()
        weight = np.where(n > 0, gain // np.maximum(n, 1), 0)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (n_words, n, weight)], names=FEATURES.names)

    return annotate(docs, "features", FEATURES, measure, drop=drop)


def draw(weighed: DataFrame, percent: int, least_words: int, seed: int) -> DataFrame:
    """Add ``score`` and ``rank`` to rows with ``doc_id`` and ``features``; rows not drawn have no rank.

    The score is the weight plus Gumbel noise that only seed and id decide, so the highest scores are a sample
    without replacement in proportion to the exponential of the weights. Drawn are ``percent`` of the documents
    with ``least_words`` or more, rounded down; equal scores go by ``doc_id``. A row without an id has no score.

    Scores are whole numbers, so a count by score tells where each score's ranks begin, and only documents of
    equal score are sorted together. The noise spreads even a corpus of equal weights over thousands of scores.
    """
    work_dir(weighed.sparkSession)
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", F.col("features.weight") + noise).checkpoint()
    able = (F.col("features.n_words") >= least_words) & F.col("score").isNotNull()
    wanted = scored.where(able).count() * percent // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = scored.where(able).groupBy("score").count().select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("start"))
    starts = starts.where(F.col("start") < wanted)
    lowest = starts.agg(F.min("score")).first()[0]
    chosen = able & (F.col("score") >= lowest) if lowest is not None else F.lit(False)
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(chosen).withColumn("place", place).join(starts, "score").withColumn("rank", F.col("start") + F.col("place"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).select(*scored.columns, "rank")
    return ranked.union(scored.where(~F.coalesce(chosen, F.lit(False))).withColumn("rank", F.lit(None).cast("long")))


def sample_like(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, kind: Features = Features()
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``features``, ``score`` and ``rank``, which only the drawn documents have.

    Both tables have ``text``; other columns are ignored. Without any target text, rarer words weigh more.
    """
    gains = feature_gains(count_features(docs, kind), count_features(target, kind))
    return draw(weigh(docs.select("doc_id", "text"), gains, kind, drop=("text",)), percent, least_words, seed)
