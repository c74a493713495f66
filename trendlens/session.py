"""Session-level helpers: the shared work folder and input parallelism."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, published snapshots and tables that cut lineage are written below it,
    so that every executor (and a restarted driver) can reach them. On a cluster the setting must
    be present; only a local session without it gets a fresh private folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="trendlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never used path below the shared work folder."""
    return f"{work_dir(spark)}/trendlens/{name}-{uuid.uuid4().hex[:12]}"


#: Session setting with the number of tasks that :func:`spread_rows` deals rows to; not set by default.
INPUT_TASKS = "spark.trendlens.inputTasks"


def spread_rows(df: DataFrame) -> DataFrame:
    """Deal rows out to as many tasks as the session setting ``spark.trendlens.inputTasks`` names.

    Spark reads tables in as many tasks as their files and row groups allow, which is right for archives.
    Only who reads a single small file with many cores gains from the setting and its extra shuffle.
    """
    tasks = df.sparkSession.conf.get(INPUT_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df
