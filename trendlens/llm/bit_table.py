"""A set of hashes as a bit table of bounded size, small enough for every task.

Tasks ask it before they send rows: a hash whose bit isn't set is surely not in the set. Other rows go on to
an exact join or count. The table never grows beyond its bound; as it fills up, more rows pass and the results
stay the same. Each executor stores a copy, so small sets get small tables.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.texts import shuffles_deleted

#: Most bits, as a power of two: 16 MB.
BITS = 27
#: Tables are halved as long as no larger share of their bits is set.
ROOMY = 1 / 128


def bit_table(hashes: DataFrame, column: str) -> Broadcast:
    """The broadcast table of a column of longs; Spark joins the bits, so at most ``2 ** BITS`` reach the driver."""
    bits = BITS
    bit = F.expr(f"shiftleft(1L, CAST({column} & 63 AS INT))")
    with shuffles_deleted(hashes.sparkSession):
        words = hashes.groupBy(F.shiftrightunsigned(column, 70 - bits).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(_halved(table.view(np.uint64)))


def _halved(table: np.ndarray) -> np.ndarray:
    """The smallest roomy table of the same set; words that differ only in the last bit of their place become one."""
    while len(table) > 2:
        half = table[::2] | table[1::2]
        if fill(half) > ROOMY:
            break
        table = half
    return table


def among(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes can be in the set."""
    return (table[hashes >> np.uint64(65 - len(table).bit_length())] >> (hashes & np.uint64(63))) & np.uint64(1) == 1


def fill(table: np.ndarray) -> float:
    """The share of bits that are set, which is also the share of other hashes that pass."""
    return float(np.bitwise_count(table).sum()) / (64 * len(table))
