"""Substring deduplication on words with fixed-block anchors.

The non-overlapping blocks of 25 words of every text make up the index; any passage of 50 words contains a
whole one. Every rolling window of 25 words of every text is looked up in it. The blocks that are found in
two documents or more are anchors, and the 50-word windows around them are compared in full, which extends
each hit to the longest exact repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from trendlens.llm.bit_table import among, bit_table
from trendlens.llm.repeats import Segments, covered, repeated_spans, runs
from trendlens.llm.texts import NOT_SPACE, Spans, Texts, annotate, compressed, scan, signed

WIDTH = 50
BLOCK = WIDTH // 2

CUT = StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept", BinaryType())


def _anchors(docs: DataFrame):
    """A bit table of the blocks that two documents or more share."""

    def index(texts: Texts, rows: pa.RecordBatch) -> list[np.ndarray]:
        words = texts.words(NOT_SPACE)
        place = np.arange(len(words)) - words.offsets[words.text]
        starts = np.flatnonzero((place % BLOCK == 0) & (words.left >= BLOCK) & (words.counts[words.text] >= WIDTH))
        return [signed(Spans(words.hashes()).hashes(starts, starts + BLOCK))]

    blocks = bit_table(scan(docs, "block long", index), "block")

    def probe(texts: Texts, rows: pa.RecordBatch) -> list[np.ndarray]:
        words = texts.words(NOT_SPACE)
        windows = Spans(words.hashes()).rolling(BLOCK)
        fits = (words.left >= BLOCK)[: len(windows)] & (words.counts[words.text] >= WIDTH)[: len(windows)]
        hits = np.flatnonzero(fits & among(blocks.value, windows))
        return [signed(windows[hits]), rows.column("text_id").to_numpy(zero_copy_only=False)[words.text[hits]]]

    found = scan(docs, "block long, text_id long", probe).groupBy("block").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b"))
    return bit_table(found.where("a < b"), "block")


def find_repeats(docs: DataFrame, in_bytes: bool = False) -> DataFrame:
    """Per ``text_id`` of ``docs``: spans of words that a document with a smaller ``doc_id`` has too.

    With ``in_bytes`` they are told in bytes of the text, and hold the white space after each word.
    """
    anchors = _anchors(docs)

    def segments(texts: Texts) -> Segments:
        words = texts.words(NOT_SPACE)
        symbols = Spans(words.hashes())
        blocks = symbols.rolling(BLOCK)
        hits = np.flatnonzero((words.left >= BLOCK)[: len(blocks)] & among(anchors.value, blocks))
        starts = np.flatnonzero(words.left >= WIDTH)
        following = np.append(hits, len(words) + WIDTH)[np.searchsorted(hits, starts)]
        near = following <= starts + (WIDTH - BLOCK)
        starts, following = starts[near], following[near]
        first, last = runs(following, starts)
        anchor = hits[np.searchsorted(hits, first)]
        text = words.text[first]
        begins = np.append(words.starts, len(texts.data)) if in_bytes else None
        return Segments(text, words.offsets[text], first, last, blocks[anchor], symbols, begins)

    return repeated_spans(docs, segments, WIDTH, earlier_only=True)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by spaces.

    Removed is each word of a passage of 50 words or more that a document with a smaller id has too. Words end
    at ASCII white space. A null text has no words; a document without an id is compared with none.
    """
    named = docs.select(F.xxhash64("doc_id", "text").alias("text_id"), "doc_id", "text")
    spans = find_repeats(named.where("doc_id is not null"))

    def cut(texts: Texts, rows: pa.RecordBatch) -> pa.Array:
        n, removed, kept = [], [], []
        for packed, found in zip(texts.each(), rows.column("spans"), strict=True):
            words = zstandard.decompress(packed).split()
            gone = covered(found.as_py(), len(words))
            n.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join(x for x, y in zip(words, gone.tolist(), strict=True) if not y))
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], names=CUT.names)

    joined = compressed(named).join(spans, "text_id", "left").select("doc_id", "packed", "spans")
    return annotate(joined, "cut", CUT, cut, text="packed", drop=("packed", "spans")).select("doc_id", "cut.*")
