"""Sets of up to three items that occur together in many rows.

A set can only be frequent if all smaller ones within it are, so each size is counted from what the size before
has left. Each task marks the rows of a block that hold an item as bits; a set is in the rows whose bits all its
items share. So the work grows with the rows and the sets that can count, not with the sets that rows hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import work_dir

#: Rows whose bits a task holds at a time.
BLOCK = 1 << 14
#: Sets that are compared at a time.
STEP = 256


def _tally(names: dict[str, list[str]], sets: dict[str, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the rows (``group``, ``items``) of a task that have all items of a set: ``group``, ``place`` in ``sets``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {g: np.zeros(len(x), np.int64) for g, x in sets.items()}
        known = {g: pa.array(x, pa.string()) for g, x in names.items()}
        bits, filled = {}, dict.fromkeys(sets, 0)

        def add_up(g: str) -> None:
            words = np.packbits(bits.pop(g)[:, : -(-filled[g] // 64) * 64], axis=1).view(np.uint64)
            for i in range(0, len(sets[g]), STEP):
                of = sets[g][i : i + STEP]
                shared = words[of[:, 0]]
                for k in range(1, of.shape[1]):
                    shared &= words[of[:, k]]
                found[g][i : i + STEP] += np.bitwise_count(shared).sum(axis=1, dtype=np.int64)
            filled[g] = 0

        for batch in batches:
            groups = batch.column(0)
            for g in pc.unique(groups).to_pylist():
                rows = batch.column(1).filter(pc.equal(groups, g)) if g in sets else []
                for start in range(0, len(rows), BLOCK):
                    part = rows[start : start + BLOCK]
                    if filled[g] + len(part) > BLOCK:
                        add_up(g)
                    item = pc.index_in(part.flatten(), value_set=known[g])
                    row = pc.list_parent_indices(part).to_numpy()[item.is_valid().to_numpy(zero_copy_only=False)]
                    if g not in bits:
                        bits[g] = np.zeros((len(known[g]), BLOCK), bool)
                    bits[g][item.drop_null().to_numpy(), filled[g] + row] = True
                    filled[g] += len(part)
        for g in list(bits):
            add_up(g)
        for g, n in found.items():
            place = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([g] * len(place), pa.string()), pa.array(place), pa.array(n[place])], ["group", "place", "n"])

    return count


def count_given_sets(rows: DataFrame, group: str, names: dict[str, list[str]], sets: dict[str, np.ndarray]) -> DataFrame:
    """Rows of each ``group`` that have all items of a given set: ``group``, ``items`` and ``n``; none for sets in no row.

    ``sets`` has for each group an array with a set in each row, as places in the group's list in ``names``.
    """
    spark = rows.sparkSession
    sets = {g: x for g, x in sets.items() if len(x)}
    counts = rows.select(group, "items").mapInArrow(_tally(names, sets), "group string, place long, n long")
    counts = counts.groupBy("group", "place").agg(F.sum("n").alias("n"))
    shared = spark.sparkContext.broadcast((names, sets))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sets = shared.value
        for batch in batches:
            groups, places, n = batch.columns
            items = [[names[g][i] for i in sets[g][k]] for g, k in zip(groups.to_pylist(), places.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([groups, pa.array(items, pa.list_(pa.string())), n], [group, "items", "n"])

    return counts.mapInArrow(named, f"{group} string, items array<string>, n long")


def places_of(sets: DataFrame, group: str) -> tuple[dict[str, list[str]], dict[str, dict[int, np.ndarray]]]:
    """The items of each group's sets in order, and for each size the sets as places among them."""
    by_group: dict[str, list[list[str]]] = {}
    for row in sets.select(group, "items").collect():
        by_group.setdefault(row[0], []).append(row[1])
    names = {g: sorted({x for y in found for x in y}) for g, found in by_group.items()}
    places = {}
    for g, found in by_group.items():
        number = {x: i for i, x in enumerate(names[g])}
        coded = sorted([number[x] for x in y] for y in found)
        places[g] = {k: np.array([x for x in coded if len(x) == k], np.int64).reshape(-1, k) for k in (1, 2, 3)}
    return names, places


def _larger(sets: np.ndarray) -> np.ndarray:
    """Sets of one more item, all of whose parts are in ``sets`` (sorted): two that differ in their last item make one."""
    known, found = set(map(tuple, sets.tolist())), []
    starts = np.flatnonzero(np.append(True, (sets[1:, :-1] != sets[:-1, :-1]).any(axis=1)))
    for part in np.split(sets, starts[1:]):
        a, b = np.triu_indices(len(part), 1)
        made = np.column_stack([part[a], part[b, -1]])
        found.append(made if sets.shape[1] == 1 else made[[(x, y) in known for x, y in made[:, 1:].tolist()]])
    return np.concatenate(found)


def count_sets(rows: DataFrame, group: str, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of each ``group`` that have all items of a set: ``group``, ``items`` (sorted) and ``n``.

    ``rows`` has ``group`` and ``items``, each item once. ``keep`` gets the counts of one size at a time and returns
    those that count; larger sets are only formed from what it keeps. Every task must be able to hold these sets.
    """
    work_dir(rows.sparkSession)
    rows = rows.select(group, "items").checkpoint()
    counts = rows.select(group, F.explode("items").alias("_item")).groupBy(group, F.array("_item").alias("items")).agg(F.count("*").alias("n"))
    found = keep(counts).select(group, "items", "n").checkpoint()
    every = found
    for size in (1, 2):
        names, places = places_of(found, group)
        found = keep(count_given_sets(rows, group, names, {g: _larger(x[size]) for g, x in places.items()}))
        found = found.select(group, "items", "n").checkpoint()
        every = every.union(found)
    return every
