"""Top-n per group that stays bounded when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: str, order: list[Column], n: int, salt_col: str,
                    buckets: int = 64) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered in ``_rank`` from 1.

    A hot group (say one tag with a third of all rows) is first cut into ``buckets`` sub-groups by a
    hash of ``salt_col``; each keeps its own top n, and the final ranking sees at most
    ``n * buckets`` rows per group. The result is exact because any row of the overall top n is in
    the top n of its bucket.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets)))
    local = Window.partitionBy(group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= n).drop("_r", "_salt")
    final = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn("_rank", F.row_number().over(final).cast("int")).where(F.col("_rank") <= n)
