"""Shards of near equal size that keep documents with like metadata together: k-d tree partitioning.

All documents form one box over the metadata dimensions. A box is split at the weighted median of its
widest dimension, again and again, until each holds the bytes of one shard. Medians come from histograms
that Spark sums up, finer and finer around the cut, so only a bounded number of sums reaches the driver.
Documents that are equal in a dimension are ordered by a hash of their id; so a source with a third of all
documents is split like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import work_dir

POSITION_BITS = 20
TIE_BITS = 32
STEP_BITS = 13
#: Groups within a shard that are numbered apart from one another.
SLOT_BLOCKS = 1024


def hashed(value: Column) -> Column:
    """A place in a dimension for values without an order; equal values share it, null has its own."""
    return F.shiftrightunsigned(F.xxhash64(value), 64 - POSITION_BITS)


def scaled(value: Column, bits: int = 40) -> Column:
    """A place for a magnitude of up to ``2 ** bits``, by its logarithm."""
    top = (1 << POSITION_BITS) - 1
    return F.least(F.lit(top), F.greatest(F.lit(0), F.coalesce(F.log2(value + 1), F.lit(0.0)) * (top / bits))).cast("long")


@dataclass
class Box:
    """A part of the space: ``leaves`` shards from number ``first`` on; split if it has halves."""

    first: int
    leaves: int
    dimension: str = ""
    cut: int = 0
    halves: tuple[Box, Box] | None = None

    def number(self) -> Column:
        """The first shard of the undivided box that a row lies in."""
        if not self.halves:
            return F.lit(self.first)
        return F.when(_key(self.dimension) < self.cut, self.halves[0].number()).otherwise(self.halves[1].number())

    def undivided(self) -> list[Box]:
        return [x for half in self.halves for x in half.undivided()] if self.halves else [self]


def _key(dimension: str) -> Column:
    return F.shiftleft(F.col(dimension), TIE_BITS) + F.col("tie")


def _medians(rows: DataFrame, boxes: dict[int, Box], weights: dict[int, int]) -> None:
    """Set the cut of each box so that its halves weigh in proportion to their leaves."""
    shift = POSITION_BITS + TIE_BITS
    prefix = dict.fromkeys(boxes, 0)
    wanted = {k: weights[k] * (box.leaves // 2) / box.leaves for k, box in boxes.items()}
    key = F.coalesce(*(F.when(F.col("box") == k, _key(box.dimension)) for k, box in boxes.items()))
    keyed = rows.select("box", key.alias("key"), "size")
    while shift:
        step = min(STEP_BITS, shift)
        within = F.coalesce(*(F.when(F.col("box") == k, F.lit(p)) for k, p in prefix.items()))
        bins = keyed.where(F.shiftright("key", shift) == within).groupBy("box", F.shiftright("key", shift - step).alias("bin")).agg(F.sum("size").alias("size"))
        shift -= step
        sums: dict[int, list[tuple[int, int]]] = {k: [] for k in boxes}
        for r in bins.collect():
            sums[r["box"]].append((r["bin"], r["size"]))
        for k, found in sums.items():
            found.sort()
            for place, size in found:
                prefix[k] = place
                if wanted[k] <= size:
                    break
                wanted[k] -= size
            over = wanted[k] > size / 2
            boxes[k].cut = (place + over) << shift


def assign_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int = 24) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size`` in bytes, ``text_crc32``, ``shard`` and ``slot``.

    ``dimensions`` gives places of 0 to 2 ** 20 - 1 by name. The size is that of the UTF-8 text and 8 more; a
    null text counts as empty. Slots number the rows of a shard from 0 without gaps. Repeated rows each count.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64("doc_id", text), 64 - TIE_BITS).alias("tie"),
        *(place.alias(f"d{i}") for i, place in enumerate(dimensions.values())),
    ).checkpoint()
    names = [f"d{i}" for i in range(len(dimensions))]
    root = Box(0, shards)
    while wide := {x.first: x for x in root.undivided() if x.leaves > 1}:
        rows = narrow.withColumn("box", root.number()).where(F.col("box").isin(*wide))
        spread = rows.groupBy("box").agg(F.sum("size").alias("size"), *((F.max(x) - F.min(x)).alias(x) for x in names)).collect()
        for r in spread:
            wide[r["box"]].dimension = max(names, key=lambda x: r[x])
        filled = {r["box"]: wide[r["box"]] for r in spread}
        if filled:
            _medians(rows, filled, {r["box"]: r["size"] for r in spread})
        for box in wide.values():
            box.dimension = box.dimension or names[0]
            left = box.leaves // 2
            box.halves = Box(box.first, left), Box(box.first + left, box.leaves - left)
    placed = narrow.select("doc_id", "size", "text_crc32", root.number().alias("shard"), F.pmod("tie", F.lit(SLOT_BLOCKS)).alias("block"))
    counts = placed.groupBy("shard", "block").count()
    before = counts.select("shard", "block", (F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col("count")).alias("before"))
    slot = F.col("before") + F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")) - 1
    return placed.join(F.broadcast(before), ["shard", "block"]).select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))
