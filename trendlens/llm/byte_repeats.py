"""Removal of long byte strings that occur more than once in the corpus.

Every string of 400 bytes is represented by one anchor, the part of 300 bytes with the least hash, so equal
strings have equal anchors wherever they lie. Anchors that occur twice or more mark where the corpus can
repeat; there the strings are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from trendlens.llm import word_repeats
from trendlens.llm.bit_table import among, bit_table
from trendlens.llm.repeats import Segments, covered, repeated_spans, runs
from trendlens.llm.texts import Texts, annotate, byte_spans, compressed, scan, signed

WIDTH = 400
ANCHOR = 300

CUT = StructType().add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType()).add("kept", BinaryType())


def _segments(texts: Texts) -> Segments:
    """All strings of 400 bytes, by the part with the least hash; the first one of equals."""
    symbols = byte_spans(texts)
    hashes = symbols.rolling(ANCHOR)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    size, parts = 1, WIDTH - ANCHOR + 1
    while size < parts and len(least):
        step = min(size, parts - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    lengths = np.diff(texts.offsets)
    last = np.repeat(texts.offsets[1:] - WIDTH, lengths)
    starts = np.flatnonzero(np.arange(len(texts.data)) <= last)
    at = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first, last = runs(at, starts)
    anchor = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(texts.offsets, first, "right") - 1
    return Segments(text, texts.offsets[text], first, last, hashes[anchor], symbols)


def find_repeats(docs: DataFrame) -> DataFrame:
    """Per ``text_id`` of ``docs``: spans of bytes whose strings of 400 start at other places too."""
    anchors = scan(docs, "anchor long", lambda texts, rows: [signed(_segments(texts).anchor)])
    repeated = bit_table(anchors.groupBy("anchor").count().where("count > 1"), "anchor")

    def segments(texts: Texts) -> Segments:
        s = _segments(texts)
        known = among(repeated.value, s.anchor)
        return Segments(s.text[known], s.origin[known], s.first[known], s.last[known], s.anchor[known], s.symbols)

    return repeated_spans(docs, segments, WIDTH, earlier_only=False)


def _whole_characters(gone: np.ndarray, text: np.ndarray) -> np.ndarray:
    """``gone``, with all bytes of each UTF-8 character that has lost one."""
    starts = (text & 0xC0) != 0x80
    starts[:1] = True
    lost = np.zeros(int(starts.sum()), bool)
    character = np.cumsum(starts) - 1
    lost[character[gone]] = True
    return lost[character]


def remove_repeats(docs: DataFrame, whole_characters: bool = False, short_passages: bool = False) -> DataFrame:
    """``docs`` with ``kept``, the bytes that are left of each text, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Removed is each byte of a string of 400 bytes that starts at any other place too, in the same text or
    another; so no copy stays. With ``whole_characters`` the rest of a character that this splits goes as well.
    With ``short_passages`` so does each passage of 50 words that a document with a smaller ``doc_id`` has too,
    which can be much shorter than 400 bytes; its first copy stays.
    A null text has no bytes. Earlier columns of these names are replaced.
    """
    named = docs.withColumn("text_id", F.xxhash64("doc_id", "text"))
    spans = find_repeats(named.select("text_id", F.col("text_id").alias("doc_id"), "text"))
    if short_passages:
        passages = word_repeats.find_repeats(named.select("text_id", "doc_id", "text").where("doc_id is not null"), in_bytes=True)
        spans = spans.unionByName(passages).groupBy("text_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))

    def cut(texts: Texts, rows: pa.RecordBatch) -> pa.Array:
        sizes, removed, parts, kept = [], [], [], []
        for packed, found in zip(texts.each(), rows.column(rows.schema.get_field_index("spans")), strict=True):
            text = zstandard.decompress(packed)
            gone = covered(found.as_py(), len(text))
            if whole_characters:
                gone = _whole_characters(gone, np.frombuffer(text, np.uint8))
            sizes.append(len(text))
            removed.append(int(gone.sum()))
            parts.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(parts, pa.int64()), pa.array(kept, pa.binary())]
        return pa.StructArray.from_arrays(columns, names=CUT.names)

    joined = compressed(named.drop("spans")).join(spans, "text_id", "left").drop("text_id")
    cut_texts = annotate(joined, "cut", CUT, cut, text="packed", drop=("packed", "spans"))
    return cut_texts.drop(*CUT.names).select("*", "cut.*").drop("cut")


def drop_repeats(docs: DataFrame, short_passages: bool = False) -> DataFrame:
    """``docs`` with what :func:`remove_repeats` leaves of each text, in whole characters. All other columns stay."""
    others = F.struct("doc_id", *(F.col(f"`{x}`") for x in docs.columns if x.lower() not in ("doc_id", "text")))
    rows = docs.select("doc_id", "text", others.alias("row"))
    left = remove_repeats(rows, whole_characters=True, short_passages=short_passages).withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    return left.select(*(F.col("text") if x.lower() == "text" else F.col("row")[x].alias(x) for x in docs.columns))
