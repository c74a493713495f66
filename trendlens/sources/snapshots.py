"""Result snapshots: ``key<TAB>count`` text files published after every batch.

Writing: :class:`SnapshotWriter` puts each batch in its own folder ``batch_id=N`` as one ordered text
file, and Spark's committer adds the ``_SUCCESS`` marker only after the file is complete. A reader
takes the highest batch id that has the marker, so it never sees a half-written file. A replayed batch
that has its marker is left as it is, so each folder belongs to one checkpoint. The text writer is used because a CSV writer
would quote keys that begin with '#'.

Reading: stored snapshot lines are parsed leniently: one trailing ``\\r`` is dropped, the key is the
text before the first tab, and the count must be an optionally signed run of decimal digits that
fits in BIGINT (surrounding white space allowed). Other lines are counted as bad and dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_COUNT_RE = r"^[+-]?[0-9]+$"


# ---------------------------------------------------------------------------------------------
# Parsing stored lines


def parse_line(line: Column) -> Column:
    """``struct(key, n)`` for a good snapshot line, null for a bad one."""
    body = F.regexp_replace(line, "\r$", "")
    tab = F.instr(body, "\t")
    key = F.substring_index(body, "\t", 1)
    count = F.regexp_replace(F.substr(body, tab + 1), r"(?U)^\s+|\s+$", "")
    n = F.when(count.rlike(_COUNT_RE), count.try_cast("bigint"))
    return F.when((tab > 0) & n.isNotNull(), F.struct(key.alias("key"), n.alias("n")))


def read_result_snapshot(snapshot_lines: DataFrame) -> DataFrame:
    """Good lines of every stored snapshot: ``run_id, job, batch_id, line_no, key, n``.

    Each run also counts all and bad lines, as the observed metrics ``snapshot_lines``.
    """
    parsed = snapshot_lines.withColumn("_p", parse_line(F.col("line"))).observe(
        "snapshot_lines", F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_p").isNull()).alias("bad_lines"))
    return parsed.where(F.col("_p").isNotNull()).select(
        "run_id", "job", "batch_id", "line_no", F.col("_p.key").alias("key"), F.col("_p.n").alias("n"))


def current_batches(snapshot_lines: DataFrame) -> DataFrame:
    """Per job, the committed batch with the latest written_at (ties: higher run_id, then batch_id)."""
    newest = (
        snapshot_lines.where(F.col("committed"))
        .groupBy("job")
        .agg(F.max(F.struct("written_at", "run_id", "batch_id")).alias("_c"))
    )
    return newest.select("job", F.col("_c.run_id").alias("run_id"), F.col("_c.batch_id").alias("batch_id"))


def latest_committed_snapshot(snapshot_lines: DataFrame) -> DataFrame:
    """Good lines of each job's current snapshot: ``job, run_id, batch_id, line_no, key, n``."""
    good = read_result_snapshot(snapshot_lines)
    current = F.broadcast(current_batches(snapshot_lines))
    return good.join(current, ["job", "run_id", "batch_id"], "left_semi").select(
        "job", "run_id", "batch_id", "line_no", "key", "n")


def snapshot_retention(snapshot_lines: DataFrame, keep: int = 3) -> DataFrame:
    """Which stored batches to keep: per run the ``keep`` newest committed batches, every uncommitted
    batch newer than the newest committed one, and each job's current snapshot.

    Columns: ``run_id, job, batch_id, committed, keep_it``.
    """
    batches = snapshot_lines.groupBy("run_id", "job", "batch_id").agg(F.bool_and("committed").alias("committed"))
    by_run = Window.partitionBy("run_id")
    committed_rank = F.row_number().over(Window.partitionBy("run_id", "committed").orderBy(F.desc("batch_id")))
    newest_committed = F.max(F.when(F.col("committed"), F.col("batch_id"))).over(by_run)
    current = F.broadcast(current_batches(snapshot_lines).withColumn("_current", F.lit(True)))
    decided = batches.withColumn("_rank", committed_rank).withColumn("_newest", newest_committed)
    decided = decided.join(current, ["job", "run_id", "batch_id"], "left")
    keep_it = (
        (F.col("committed") & (F.col("_rank") <= keep))
        | (~F.col("committed") & (F.col("_newest").isNull() | (F.col("batch_id") > F.col("_newest"))))
        | F.coalesce(F.col("_current"), F.lit(False))
    )
    return decided.select("run_id", "job", "batch_id", "committed", keep_it.alias("keep_it"))


def retained_lines(snapshot_lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """The stored lines of the batches to keep, to be written as the pruned snapshot table."""
    kept = decisions.where(F.col("keep_it")).select("run_id", "batch_id")
    return snapshot_lines.join(kept, ["run_id", "batch_id"], "left_semi")


# ---------------------------------------------------------------------------------------------
# Writing and reading published files


def console_lines(rows: DataFrame) -> DataFrame:
    """Console form of a snapshot (``key, n, ord``): a batch-time header, then ``%-40s %d`` lines."""
    spark = rows.sparkSession
    header = spark.range(1).select(
        F.lit(0).alias("line_no"),
        F.format_string("----------- %s -----------",
                        F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")).alias("line"),
    )
    body = rows.select(
        (F.row_number().over(Window.orderBy("ord"))).cast("int").alias("line_no"),
        F.format_string("%-40s %d", "key", "n").alias("line"),
    )
    return header.unionByName(body)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def claim_folder(spark: SparkSession, folder: str) -> None:
    """Within a stream: refuse a folder that holds the batches of another stream.

    A stream with a fresh checkpoint counts as another one. Its batch numbers begin anew, so results that the
    folder already has would hide the new ones. Outside a stream, any folder will do.
    """
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query is None:
        return
    fs, mark = _hadoop_path(spark, f"{folder}/_stream={query}")
    if fs.exists(mark):
        return
    if fs.exists(mark.getParent()) and any(x.getPath().getName().startswith("_stream=") for x in fs.listStatus(mark.getParent())):
        raise ValueError(f"{folder} holds the results of a stream with another checkpoint; use a new folder")
    fs.create(mark).close()


class SnapshotWriter:
    """Versioned ``key<TAB>count`` publisher rooted at one folder.

    Rows handed to :meth:`write` carry ``key``, ``n`` and ``ord`` (line order). A snapshot is small
    by construction (a top list or a few keys per topic), so it is written as one ordered file.
    """

    def __init__(self, folder: str, keep: int = 3):
        self.folder = folder.rstrip("/")
        self.keep = keep
        self._written: list[int] = []

    def path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        claim_folder(rows.sparkSession, self.folder)
        fs, marker = _hadoop_path(rows.sparkSession, f"{self.path(batch_id)}/_SUCCESS")
        if fs.exists(marker):
            return
        lines = rows.select("ord", F.concat_ws("\t", F.col("key"), F.col("n").cast("string")).alias("value"))
        (lines.repartition(1).sortWithinPartitions("ord").select("value")
         .write.mode("overwrite").text(self.path(batch_id)))
        if batch_id not in self._written:
            self._written.append(batch_id)
        self.prune()

    def prune(self) -> None:
        """Remove versions this writer published earlier in this run, keeping the newest few."""
        if len(self._written) <= self.keep:
            return
        spark = SparkSession.getActiveSession()
        for batch_id in sorted(self._written)[: -self.keep]:
            fs, p = _hadoop_path(spark, self.path(batch_id))
            fs.delete(p, True)
            self._written.remove(batch_id)

    def read_lines(self, batch_id: int | None = None) -> DataFrame:
        """``line_no, line`` of one published batch (default: the newest complete one)."""
        spark = SparkSession.getActiveSession()
        if batch_id is None:
            batch_id = latest_complete_batch(spark, self.folder)
        if batch_id is None:
            return spark.createDataFrame([], "line_no int, line string")
        raw = spark.read.text(self.path(batch_id)).withColumn("_i", F.monotonically_increasing_id())
        return raw.select((F.row_number().over(Window.orderBy("_i")) - 1).cast("int").alias("line_no"),
                          F.col("value").alias("line"))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """The newest complete snapshot parsed back into ``line_no, key, n``."""
        lines = self.read_lines(batch_id).withColumn("_p", parse_line(F.col("line")))
        return lines.where(F.col("_p").isNotNull()).select("line_no", "_p.key", "_p.n")


def latest_complete_batch(spark: SparkSession, folder: str) -> int | None:
    """Highest ``batch_id=N`` under ``folder`` whose ``_SUCCESS`` marker exists."""
    fs, root = _hadoop_path(spark, folder)
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("batch_id="):
            continue
        try:
            n = int(name.split("=", 1)[1])
        except ValueError:
            continue
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(marker) and (best is None or n > best):
            best = n
    return best
