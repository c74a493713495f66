"""Unbroken runs of events by one account, however many events it has.

A window over all events of an account would put the busiest one into a single task. So events are first joined to
pieces within each hour, and only the pieces, a few an hour, are lined up per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.text import hour_start


def with_sessions(events: DataFrame, who: str, when: str, gap_minutes: int = 30) -> DataFrame:
    """``events`` with ``started_at``, the first event of the session that each belongs to.

    A session goes on while each event comes less than ``gap_minutes`` after the one before.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros(when)
    hour = Window.partitionBy(who, "_hour")
    new = F.coalesce(at - F.lag(at).over(hour.orderBy(when)) >= gap, F.lit(True))
    cut = events.withColumn("_hour", hour_start(F.col(when))).withColumn("_new", new.cast("int"))
    cut = cut.withColumn("_piece", F.sum("_new").over(hour.orderBy(when).rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    account = Window.partitionBy(who).orderBy("_first")
    pieces = cut.groupBy(who, "_hour", "_piece").agg(F.min(when).alias("_first"), F.max(when).alias("_last"))
    opens = F.coalesce(F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(account)) >= gap, F.lit(True))
    pieces = pieces.withColumn("_opens", F.when(opens, F.col("_first"))).withColumn("started_at", F.last("_opens", ignorenulls=True).over(account))
    joined = cut.join(pieces.select(who, "_hour", "_piece", "started_at"), [who, "_hour", "_piece"])
    return joined.select(*events.columns, "started_at")
