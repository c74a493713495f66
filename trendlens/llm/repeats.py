"""Exact repeats of a fixed length across all texts, without sending every window through a shuffle.

A *window* is a string of ``width`` symbols (bytes or words). Each caller picks an anchor inside each window
from the window's own content, so that equal windows have equal anchors. Neighbouring windows with the same
anchor form a *segment*, which is one row with a hash of the anchor and one of all its symbols. Segments
that are equal as a whole settle all their windows at once. Only where segments with the same anchor differ,
at the ends of repeated passages, are single windows compared, and there one document stands for all that
have the same segment. A bit table tells these segments; in a large corpus, where it would let too many others
pass, a join tells them instead and the texts carry their places.

Hashes have 64 bits, and what is cut must agree in two of them, that of the anchor and that of all symbols. All counting is exact and covers all texts; groups of copies shrink to one row a task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.bit_table import among, bit_table, fill
from trendlens.llm.texts import Spans, Texts, mixed, scan, signed, written

#: Fullest bit table that still tells segments whose windows are compared one by one.
MOST_FILLED = 1 / 64


@dataclass
class Segments:
    """Windows of some texts that share an anchor; ``first`` and ``last`` are places where windows start."""

    text: np.ndarray
    origin: np.ndarray  # where the text begins among the symbols
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    symbols: Spans
    begins: np.ndarray | None = None  # first byte of each symbol, and the end of all; if given, spans are told in bytes


def runs(anchor_at: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive ``starts`` with the same anchor."""
    if not len(starts):
        return starts, starts
    new = np.flatnonzero((np.diff(anchor_at) != 0) | (np.diff(starts) != 1)) + 1
    return starts[np.append(0, new)], starts[np.append(new - 1, len(starts) - 1)]


def _both(segment: np.ndarray, document: np.ndarray) -> np.ndarray:
    return mixed(segment.view(np.uint64) ^ mixed(document.view(np.uint64)))


def repeated_spans(docs: DataFrame, segments: Callable[[Texts], Segments], width: int, earlier_only: bool) -> DataFrame:
    """Per ``text_id``: the ``spans`` that windows found elsewhere cover, each as start * 2 ** 32 + end.

    ``docs`` has ``text_id``, ``doc_id`` and ``text``, and only texts can be null. With ``earlier_only``, a window
    counts if a document with a smaller ``doc_id`` has it; otherwise, if it starts at any other place, in the
    same text or another.

    The texts are read anew for each step, which costs less than to store what a step finds in them.
    """
    owners = lambda rows: [rows.column(x).to_numpy(zero_copy_only=False) for x in ("text_id", "doc_id")]

    def list_segments(texts: Texts, rows: pa.RecordBatch) -> list[np.ndarray]:
        s = segments(texts)
        return [owners(rows)[1][s.text], signed(s.anchor), signed(s.symbols.hashes(s.first, s.last + width))]

    found = scan(docs, "doc_id long, anchor long, whole long", list_segments)
    kinds = written(found.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc")), "segments")
    # Segments that others with the same anchor may share in part; one document stands for each kind.
    groups = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest"), F.min("doc").alias("least"), F.max("doc").alias("most"))
    unsettled = groups.where((F.col("kinds") > 1) & (F.expr("least < most") if earlier_only else F.expr("fewest = 1"))).select("anchor")
    in_question = _hashed(kinds.join(unsettled, "anchor").select("whole", "doc"))
    partial = bit_table(in_question, "both")

    def list_places(texts: Texts, rows: pa.RecordBatch) -> list[np.ndarray]:
        s, (ids, documents) = segments(texts), owners(rows)
        both = _both(s.symbols.hashes(s.first, s.last + width), documents[s.text])
        found = among(partial.value, both)
        return [ids[s.text[found]], signed(both[found]), (s.first - s.origin)[found]]

    if fill(partial.value) > MOST_FILLED:
        places = scan(docs, "text_id long, both long, place long", list_places).join(in_question, "both", "left_semi")
        docs = written(docs.join(places.groupBy("text_id").agg(F.collect_set("place").alias("places")), "text_id", "left"), "marked-texts")

    def windows(s: Segments, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the segments in question: their numbers, and the start and hash of each window."""
        if "places" in rows.schema.names:
            asked = np.flatnonzero(_marked(s, rows.column("places")))
        else:
            asked = np.flatnonzero(among(partial.value, _both(s.symbols.hashes(s.first, s.last + width), owners(rows)[1][s.text])))
        length = (s.last - s.first + 1)[asked]
        starts = np.arange(length.sum()) + np.repeat(s.first[asked] - np.cumsum(length) + length, length)
        return np.repeat(asked, length), starts, s.symbols.hashes(starts, starts + width)

    def list_windows(texts: Texts, rows: pa.RecordBatch) -> list[np.ndarray]:
        s, documents = segments(texts), owners(rows)[1]
        owner, _, hashes = windows(s, rows)
        return [documents[s.text[owner]] * earlier_only, signed(s.anchor[owner]), signed(hashes)]

    windows_found = scan(docs, "doc_id long, anchor long, whole long", list_windows)
    single = windows_found.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc"))
    shared = written(kinds.unionByName(single).where("n > 1").groupBy("anchor", "whole").agg(F.min("doc").alias("doc")), "shared")
    known = bit_table(shared, "whole")

    def list_spans(texts: Texts, rows: pa.RecordBatch) -> list[np.ndarray]:
        s, (ids, documents) = segments(texts), owners(rows)
        owner, starts, hashes = windows(s, rows)
        owner, first, last = np.append(np.arange(len(s.first)), owner), np.append(s.first, starts), np.append(s.last, starts)
        hashes = np.append(s.symbols.hashes(s.first, s.last + width), hashes)
        found = among(known.value, hashes)
        owner, begin, end = owner[found], first[found], last[found] + width
        text, origin = s.text[owner], s.origin[owner]
        if s.begins is not None:
            begin, end, origin = s.begins[begin], np.minimum(s.begins[end], texts.offsets[text + 1]), texts.offsets[text]
        return [ids[text], documents[text] * earlier_only, ((begin - origin) << 32) + end - origin, signed(s.anchor[owner]), signed(hashes[found])]

    spans = scan(docs, "text_id long, doc_id long, span long, anchor long, whole long", list_spans).join(shared, ["anchor", "whole"])
    if earlier_only:
        spans = spans.where("doc_id > doc")
    return spans.groupBy("text_id").agg(F.collect_list("span").alias("spans"))


def _marked(s: Segments, places: pa.ListArray) -> np.ndarray:
    """Which segments begin at one of the ``places`` of their text."""
    text = np.repeat(np.arange(len(places)), pc.fill_null(pc.list_value_length(places), 0))
    return np.isin((s.text << 40) | (s.first - s.origin), (text << 40) | places.flatten().to_numpy())


def _hashed(pairs: DataFrame) -> DataFrame:
    """One hash of each segment and the document that stands for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(signed(_both(*(x.to_numpy() for x in batch.columns))))], names=["both"])

    return pairs.mapInArrow(run, "both long")


def covered(spans: list[int] | None, length: int) -> np.ndarray:
    """Which of ``length`` symbols lie in one of the spans."""
    edges = np.zeros(length + 1, np.int64)
    if spans:
        both = np.array(spans, np.int64)
        np.add.at(edges, both >> 32, 1)
        np.add.at(edges, both & 0xFFFFFFFF, -1)
    return np.cumsum(edges[:-1]) > 0
