"""Benchmark decontamination with suffix arrays of the training texts.

Each task turns its texts into suffix arrays, one per chunk: the places in the texts, sorted by the words
that follow. A place whose next words aren't all known to the benchmark can't begin a match and is left out
before sorting. Every window of the benchmark is then looked up by binary search, which gives all places
where it occurs; windows that overlap join to the longest verbatim matches.

The benchmark doesn't grow with the training texts. It is sent to the tasks in blocks of bounded size, with
one pass over the texts for each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from trendlens.llm.texts import ALPHANUMERIC, Texts, annotate, chunks, lists
from trendlens.session import work_dir

WINDOW_WORDS = 13
#: Benchmark text in a block.
BLOCK_BYTES = 32 << 20
SHARD_BYTES = 2 << 20

MATCHES = StructType().add("n_words", LongType()).add("items", ArrayType(StringType())).add("starts", ArrayType(IntegerType())).add("lengths", ArrayType(IntegerType()))


@dataclass
class Windows:
    """The suffixes of benchmark items, cut to the window length, as sortable keys."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place here, from 1
    width: int
    low: np.ndarray  # key of each window, and the last key that begins with it
    high: np.ndarray
    lengths: np.ndarray
    owner: np.ndarray  # number of each window's item
    items: list[str]


def _keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * numbers.shape[1]}").ravel()


def windows(items: pa.Table, width: int) -> Windows:
    """All windows of ``width`` words; an item of fewer words is one window, one of none has none."""
    names = [str(x) for x in items["item_id"].to_pylist()]
    column = pa.array(items["text"].to_pylist(), pa.large_string())
    parts = [(texts.rows.start, texts.words(ALPHANUMERIC, lower=True)) for texts in chunks(column)]
    vocabulary = np.unique(np.concatenate([words.hashes() for _, words in parts] or [np.zeros(0, np.uint64)]))
    low, high, lengths, owner = [np.zeros((0, width), np.int64)], [np.zeros((0, width), np.int64)], [], []
    for first, words in parts:
        numbers = np.searchsorted(vocabulary, words.hashes()) + 1
        whole = np.minimum(words.counts, width)[words.text]
        begins = np.flatnonzero((words.left >= width) | (words.left == words.counts[words.text]))
        at = np.minimum(begins[:, None] + np.arange(width), len(numbers) - 1)
        inside = np.arange(width) < whole[begins, None]
        low.append(np.where(inside, numbers[at], 0))
        high.append(np.where(inside, numbers[at], 0xFFFFFFFF))
        lengths.append(whole[begins])
        owner.append(words.text[begins] + first)
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return Windows(vocabulary, width, _keys(np.concatenate(low)), _keys(np.concatenate(high)), join(lengths), join(owner), names)


def _search(texts: Texts, w: Windows) -> tuple[np.ndarray, list[list[str]], np.ndarray]:
    """Word offsets of the texts, the items found in each, and which words lie in a match."""
    words = texts.words(ALPHANUMERIC, lower=True)
    hit = np.zeros(len(words), bool)
    found: list[list[str]] = [[] for _ in range(len(texts))]
    if not len(words) or not len(w.low):
        return words.offsets, found, hit
    hashes = words.hashes()
    place = np.minimum(np.searchsorted(w.vocabulary, hashes), len(w.vocabulary) - 1)
    numbers = np.where(w.vocabulary[place] == hashes, place + 1, 0)
    stops = np.append(np.flatnonzero(numbers == 0), len(numbers))
    run = np.minimum(stops[np.searchsorted(stops, np.arange(len(numbers)))] - np.arange(len(numbers)), words.left)
    suffixes = np.flatnonzero(run >= w.lengths.min())
    at = np.minimum(suffixes[:, None] + np.arange(w.width), len(numbers) - 1)
    keys = _keys(np.where(np.arange(w.width) < run[suffixes, None], numbers[at], 0))
    order = np.argsort(keys)
    suffixes, keys = suffixes[order], keys[order]
    first, last = np.searchsorted(keys, w.low), np.searchsorted(keys, w.high, "right")
    covered = np.zeros(len(words) + 1, np.int64)
    for i in np.flatnonzero(last > first):
        places = suffixes[first[i] : last[i]]
        np.add.at(covered, places, 1)
        np.add.at(covered, places + w.lengths[i], -1)
        for text in np.unique(words.text[places]):
            found[text].append(w.items[w.owner[i]])
    return words.offsets, found, np.cumsum(covered[:-1]) > 0


def find_matches(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, into: str = "matches", drop: tuple[str, ...] = (), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the verbatim matches of each ``text`` with benchmark items (``item_id``, ``text``).

    Words are runs of letters and digits, without regard to ASCII case. The struct ``into`` has ``n_words``,
    the ``items`` with a window in the text, and the word positions (``starts``, ``lengths``) of the longest
    matches. Null texts have no words, and null or repeated items add nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(windows(part.toArrow(), width))
        final = block == blocks - 1

        def match(texts: Texts, rows: pa.RecordBatch, shared=shared, block=block) -> pa.Array:
            offsets, found, hit = _search(texts, shared.value)
            if block:  # join with what earlier blocks found
                for i, earlier in enumerate(rows.column(rows.schema.get_field_index(into)).to_pylist()):
                    found[i] += earlier["items"]
                    for start, length in zip(earlier["starts"], earlier["lengths"], strict=True):
                        hit[offsets[i] + start : offsets[i] + start + length] = True
            edge = np.zeros(len(hit) + 1, bool)
            edge[offsets] = True
            begins = np.flatnonzero(hit & (edge[:-1] | ~np.append(False, hit[:-1])))
            ends = np.flatnonzero(hit & (edge[1:] | ~np.append(hit[1:], False))) + 1
            runs = np.searchsorted(begins, offsets)
            owner = np.repeat(np.arange(len(texts)), np.diff(runs))
            return pa.StructArray.from_arrays(
                [
                    pa.array(np.diff(offsets)),
                    pa.array([sorted(set(x)) for x in found], pa.list_(pa.string())),
                    lists(pa.array(begins - offsets[owner], pa.int32()), runs),
                    lists(pa.array(ends - begins, pa.int32()), runs),
                ],
                names=MATCHES.names,
            )

        docs = annotate(docs, into, MATCHES, match, drop=drop if final else (), size=SHARD_BYTES)
        if not final:
            work_dir(spark)
            docs = docs.checkpoint()
    return docs


def hit_words(matches: str = "matches"):
    return F.aggregate(F.col(f"{matches}.lengths"), F.lit(0).cast("long"), lambda total, n: total + n)


def is_contaminated(matches: str = "matches", one_in: int = 20):
    """Whether at least one word in ``one_in`` lies in a match."""
    return (hit_words(matches) > 0) & (hit_words(matches) * one_in >= F.col(f"{matches}.n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents of which benchmark passages make up a twentieth or more."""
    return find_matches(docs, benchmark, into="__matches").where(~is_contaminated("__matches")).drop("__matches")
