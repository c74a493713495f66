"""Tables that a stream changes row by row: the newest row of each key, from one small folder per micro-batch.

A micro-batch writes only the rows that it changes, to ``batch_id=N``. Every few batches, the newest rows are
merged into ``merged_before=N``, so a reader opens one merged folder and the few batches after it. Folders count
once Spark's ``_SUCCESS`` marker is in them. A batch that is run again reads what the batches before it left, and
writes its own folder again, so its rows come out the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.sources.snapshots import _hadoop_path, claim_folder

MERGE_EVERY = 16


class UpdateTable:
    """The table below ``folder`` with columns ``schema``, of which ``keys`` name a row.

    ``retain`` picks the rows that a merge still needs; without it, all stay. Folders that a merge has replaced
    are removed if this object wrote them; those of earlier runs stay where they are.
    """

    def __init__(self, folder: str, schema: str, keys: list[str], merge_every: int = MERGE_EVERY,
                 retain: Callable[[DataFrame], DataFrame] | None = None):
        self.folder, self.schema, self.keys = folder.rstrip("/"), schema, keys
        self.merge_every, self.retain = merge_every, retain
        self._written: dict[int, str] = {}

    def _folders(self, spark: SparkSession, prefix: str) -> list[int]:
        fs, root = _hadoop_path(spark, self.folder)
        if not fs.exists(root):
            return []
        names = [x.getPath().getName() for x in fs.listStatus(root)]
        numbers = [int(x.removeprefix(prefix)) for x in names if x.startswith(prefix) and x.removeprefix(prefix).isdigit()]
        return sorted(x for x in numbers if fs.exists(_hadoop_path(spark, f"{self.folder}/{prefix}{x}/_SUCCESS")[1]))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest row of each key, as of all batches or of those before one."""
        merged = [x for x in self._folders(spark, "merged_before=") if before is None or x <= before]
        start = merged[-1] if merged else 0
        later = [x for x in self._folders(spark, "batch_id=") if x >= start and (before is None or x < before)]
        reader = spark.read.schema(self.schema)
        rows = reader.parquet(f"{self.folder}/merged_before={start}") if merged else spark.createDataFrame([], self.schema)
        if not later:
            return rows
        named = spark.read.schema(f"{self.schema}, batch_id long").option("basePath", self.folder)
        changes = named.parquet(*(f"{self.folder}/batch_id={x}" for x in later))
        values = [x for x in rows.columns if x not in self.keys]
        newest = F.max_by(F.struct(*values), "batch_id").alias("_row")
        both = rows.withColumn("batch_id", F.lit(-1).cast("long")).unionByName(changes)
        return both.groupBy(*self.keys).agg(newest).select(*(x if x in self.keys else F.col("_row")[x].alias(x) for x in rows.columns))

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the rows that a micro-batch changed, and merge the table if it is time."""
        spark = changed.sparkSession
        claim_folder(spark, self.folder)
        path = f"{self.folder}/batch_id={batch_id}"
        changed.select(*spark.createDataFrame([], self.schema).columns).write.mode("overwrite").parquet(path)
        self._written[batch_id] = path
        if batch_id % self.merge_every == self.merge_every - 1:
            self.merge(spark, batch_id + 1)

    def merge(self, spark: SparkSession, before: int) -> None:
        rows = self.read(spark, before)
        rows = self.retain(rows) if self.retain else rows
        rows.write.mode("overwrite").parquet(f"{self.folder}/merged_before={before}")
        # The last few batches stay for a batch that may run again.
        for batch_id in [x for x in self._written if x < before - self.merge_every]:
            fs, path = _hadoop_path(spark, self._written.pop(batch_id))
            fs.delete(path, True)
