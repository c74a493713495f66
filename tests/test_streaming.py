import json

import pytest
from pyspark.sql import functions as F
from trendlens.sources.feed import FEED_SCHEMA
from trendlens.sources.snapshots import SnapshotWriter

# Micro-batches of feed messages made up for the test; the last one holds only rejected messages.
BATCHES = [
    ["#COVID news #covid", "Forza  #Italia", "#italia, #covid19 covid", "a\t#nintendo", "race\n#FrenchGP"],
    ["nothing tracked", ""],
    ["#italia #italia", "#nintendo #fathersday"],
]
REJECTS = ['{"text":5}', "{", '{"limit":{"track":1}}']


def _land(spark, folder, texts, start, channel="trends", raw=False):
    values = texts if raw else [json.dumps({"text": t, "lang": "en", "id": start + i}) for i, t in enumerate(texts)]
    rows = [(start + i, channel, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, FEED_SCHEMA.simpleString().replace("struct<", "").rstrip(">").replace(":", " "))
    df.withColumn("received_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(folder)


def _land_at(spark, folder, items, start):
    """Land messages with given posting times (``Mon May 04 HH:MM:SS +0000 2026``)."""
    values = [json.dumps({"text": t, "lang": "en", "id": start + i,
                          "created_at": f"Mon May 04 {hh}:00:00 +0000 2026"}) for i, (hh, t) in enumerate(items)]
    rows = [(start + i, "trends", None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "seq_no long, channel string, received_at timestamp, value string")
    df.withColumn("received_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(folder)


def test_finished_snapshots_stay_as_they_are(spark, scratch):
    writer = SnapshotWriter(scratch, keep=2)
    rows = spark.createDataFrame([("#covid", 1, 1)], "key string, n long, ord int")
    writer.write(rows, 0)
    writer.write(rows.withColumn("n", F.lit(9)), 0)
    assert [r.n for r in writer.read(0).collect()] == [1]
