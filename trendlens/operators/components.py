"""Connected components of a graph held in a table.

Each round links every node to the least node around it, first for the neighbours above it, then for those
below; the graph turns into one star per component after a few rounds. Rows are only joined and counted by
Spark, and the hub of a large star is dealt out in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import work_dir

#: Parts into which the neighbours of a hub are dealt.
PARTS = 16
#: Neighbours that one task takes in any case; beyond them, a node with over a 500th of all links is a hub.
FEW = 10_000


def _with_least(edges: DataFrame, total: int) -> DataFrame:
    """``edges``, of which there are about ``total``, with ``least``, the least ``v`` of each ``u``."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"), F.count("*").alias("_n"))
    is_hub = F.col("_n") > max(FEW, total // 500)
    hubs = least.where(is_hub)
    # Links are counted from both ends, so there are a thousand hubs at most.
    dealt = edges.join(F.broadcast(hubs.select("u", F.lit(PARTS).alias("_parts"))), "u", "left")
    dealt = dealt.withColumn("part", F.coalesce(F.pmod(F.xxhash64("v"), F.col("_parts")), F.lit(0)).cast("int")).drop("_parts")
    parts = hubs.select("u", "least", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    return dealt.join(least.where(~is_hub).select("u", "least", F.lit(0).alias("part")).union(parts), ["u", "part"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (``u``, ``v``) that isn't the least of its component: ``node`` and that least ``root``."""
    work_dir(edges.sparkSession)
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct().checkpoint()
    state, total = None, edges.count()
    while True:
        both = _with_least(edges.union(edges.select("v", "u")), total)
        above = both.where("v > u").select(F.col("v").alias("u"), F.least("least", "u").alias("v")).distinct()
        below = _with_least(above, total)
        edges = below.select("u", F.col("least").alias("v")).union(below.where("v > least").select("v", "least")).distinct().checkpoint()
        before, state = state, edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        total = state[0]
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
