"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text, task by task, and sums them by language and bucket.
The model has a row of log-probabilities for each language, with a fixed number of buckets. Up to ``AT_ONCE``
languages are broadcast as one matrix (25 MB); more take several, and one pass over the texts for each. Texts are
scored a chunk at a time: each n-gram looks up its column of the matrix, and the columns are added up per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from trendlens.llm.texts import Texts, annotate, chunks
from trendlens.session import work_dir

BUCKET_BITS = 16
LENGTHS = (2, 3)
#: Languages in one matrix; a label column with free text in it takes more passes, but not more memory in a task.
AT_ONCE = 100
UNKNOWN = "und"

FOUND = StructType().add("lang_pred", StringType()).add("score", DoubleType())


@dataclass
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    log_probs: list[Broadcast]  # matrices of language and bucket
    at_once: int  # languages in each matrix; the last one can have fewer


def _characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code points with A-Z in lower case, and where each text begins among them."""
    points = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    points = np.where((points >= 65) & (points <= 90), points + 32, points).astype(np.uint32)
    begins = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=begins[1:])
    return points, begins[texts.offsets]


def _buckets(points: np.ndarray, length: int) -> np.ndarray:
    """Of the n-gram at each place, also of those that cross texts."""
    total = np.full(max(0, len(points) - length + 1), length, np.uint32)
    for i in range(length):
        total = (total ^ points[i : i + len(total)]) * np.uint32(0x9E3779B1)
        total ^= total >> np.uint32(15)
    return total >> np.uint32(32 - BUCKET_BITS)


def _rounded(logs: np.ndarray) -> np.ndarray:
    """To steps of 2 ** -16, so that sums are exact and don't depend on what was added up before."""
    return (np.round(logs * 65536) / 65536).astype(np.float32)


def train_languages(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Learn from all rows with a ``text`` and a ``lang``; without any, the model knows no language."""
    labelled = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    known = labelled.groupBy("lang").count().collect()
    known.sort(key=lambda r: r["lang"])
    languages, at_once = [r["lang"] for r in known], AT_ONCE
    place = {x: i for i, x in enumerate(languages)}

    def rows(seen: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for language, counts in seen.items():
            bucket = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(bucket), language)), pa.array(bucket), pa.array(counts[bucket])], names=["language", "bucket", "n"])
        seen.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            column = np.array([place[x] for x in batch.column("lang").to_pylist()], np.int64)
            for texts in chunks(batch.column("text")):
                points, begins = _characters(texts)
                languages_at, ends = (np.repeat(x, np.diff(begins)) for x in (column[texts.rows], begins[1:]))
                buckets = [_buckets(points, length) for length in LENGTHS]
                fits = [np.arange(len(x)) + length <= ends[: len(x)] for x, length in zip(buckets, LENGTHS, strict=True)]
                for i in np.unique(column[texts.rows]).tolist():
                    if i not in seen:
                        if len(seen) == at_once:
                            yield from rows(seen)
                        seen[i] = np.zeros(1 << BUCKET_BITS, np.int64)
                    for x, fit in zip(buckets, fits, strict=True):
                        seen[i] += np.bincount(x[fit & (languages_at[: len(x)] == i)], minlength=1 << BUCKET_BITS)
        yield from rows(seen)

    summed = labelled.mapInArrow(count, "language long, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    if len(languages) > at_once:
        work_dir(docs.sparkSession)
        summed = summed.checkpoint()
    matrices = []
    for low in range(0, len(languages), at_once):
        high = min(low + at_once, len(languages))
        found = summed.where(F.col("language").between(low, high - 1)).toArrow()
        counts = np.full((high - low, 1 << BUCKET_BITS), smoothing)
        counts[found["language"].to_numpy() - low, found["bucket"].to_numpy()] += found["n"].to_numpy()
        matrices.append(docs.sparkSession.sparkContext.broadcast(_rounded(np.log(counts / counts.sum(axis=1, keepdims=True)))))
    sizes = np.array([r["count"] for r in known], float)
    return LanguageModel(languages, np.log(sizes / max(1, sizes.sum())), matrices, at_once)


def _best_of(docs: DataFrame, names: list[str], log_priors: np.ndarray, log_probs: Broadcast, into: str, drop: tuple[str, ...]) -> DataFrame:
    """Set ``into`` to the best of these languages and of the one found ``into`` before, if there is such a column.

    ``best`` is the logarithm of its probability up to a factor, and ``total`` the sum over all languages so far by that
    of the best one. The language of a text without a letter is null.
    """
    before = docs.columns.index(into) if into in docs.columns else None

    def score(texts: Texts, rows: pa.RecordBatch) -> pa.Array:
        points, begins = _characters(texts)
        logs = np.repeat(log_priors[:, None], len(texts), axis=1)
        for length in LENGTHS:
            buckets = _buckets(points, length)
            first = np.minimum(begins[:-1], len(buckets))
            last = np.maximum(first, begins[1:] - length + 1)
            for i, row in enumerate(log_probs.value):
                sums = np.append(0.0, np.cumsum(row[buckets], dtype=np.float64))
                logs[i] += sums[last] - sums[first]
        best = logs.max(axis=0)
        total = np.exp(logs - best).sum(axis=0)
        if before is None:
            letters = [any(map(str.isalpha, x.decode("utf-8", "replace"))) for x in texts.each()]
            found = [names[i] if ok else None for i, ok in zip(logs.argmax(axis=0), letters, strict=True)]
        else:
            earlier, earlier_best, earlier_total = rows.column(before).flatten()
            earlier_best, most = earlier_best.to_numpy(), np.maximum(best, earlier_best.to_numpy())
            total = total * np.exp(best - most) + earlier_total.to_numpy() * np.exp(earlier_best - most)
            found = [x if x is None or not more else names[i] for x, more, i in zip(earlier.to_pylist(), best > earlier_best, logs.argmax(axis=0), strict=True)]
            best = most
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(best), pa.array(total)], names=["lang_pred", "best", "total"])

    return annotate(docs, into, StructType().add("lang_pred", StringType()).add("best", DoubleType()).add("total", DoubleType()), score, drop=drop)


def predict_language(docs: DataFrame, model: LanguageModel, into: str = "language", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add a struct ``into`` of ``lang_pred`` and ``score``, the probability of that language.

    A text that is null, empty or without a letter gets ``und`` and 0, and so does any text if the model
    knows no language. Equal probabilities go to the language that is first in alphabetical order.
    """
    columns = [x for x in docs.columns if x.lower() not in {into.lower(), *(x.lower() for x in drop)}]
    if not model.languages:
        return docs.select(*columns, F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")).cast(FOUND).alias(into))
    judged = docs.drop(into)
    for i, log_probs in enumerate(model.log_probs):
        if i:
            # Each pass ends here, so that a task never holds more than one matrix.
            judged = judged.checkpoint()
        part = slice(i * model.at_once, (i + 1) * model.at_once)
        last = i == len(model.log_probs) - 1
        judged = _best_of(judged, model.languages[part], model.log_priors[part], log_probs, into, drop if last else ())
    language, total = F.col(into)["lang_pred"], F.col(into)["total"]
    score = F.when(language.isNull(), 0.0).otherwise(1 / total)
    return judged.select(*columns, F.struct(F.coalesce(language, F.lit(UNKNOWN)).alias("lang_pred"), score.alias("score")).alias(into))


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """Drop texts of no recognisable language; the others keep their columns."""
    judged = predict_language(docs, model, into="__language")
    return judged.where((F.col("__language.lang_pred") != UNKNOWN) & (F.col("__language.score") >= least_score)).drop("__language")
