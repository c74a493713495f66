from pyspark.sql import functions as F

from trendlens.sources.snapshots import (
    SnapshotWriter,
    latest_committed_snapshot,
    latest_complete_batch,
    read_result_snapshot,
    snapshot_retention,
)

COLS = "run_id long, job string, batch_id long, written_at string, committed boolean, line_no int, line string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, COLS).withColumn("written_at", F.to_timestamp("written_at"))


def test_parse_rules(spark):
    lines = ["#covid\t12", "#covid\t12\r", "k\t 7", "k\t-3", "k\t+4", "k\t12.0", "k\tNaN", "k\t", "k 7", "",
             "a\tb\t3", "k\t99999999999999999999", "#x\t007"]
    df = _lines(spark, [(1, "trends", 0, "2026-05-04 00:00:00", True, i, s) for i, s in enumerate(lines)])
    got = {r.line_no: (r.key, r.n) for r in read_result_snapshot(df).collect()}
    assert got == {0: ("#covid", 12), 1: ("#covid", 12), 2: ("k", 7), 3: ("k", -3), 4: ("k", 4), 12: ("#x", 7)}


def test_current_batch_ignores_uncommitted_and_breaks_ties(spark):
    rows = [
        (1, "trends", 0, "2026-05-04 00:00:00", True, 0, "#a\t1"),
        (1, "trends", 1, "2026-05-04 00:00:05", False, 0, "#a\t9"),
        (2, "trends", 0, "2026-05-04 00:00:03", True, 0, "#a\t2"),
        (3, "trends", 4, "2026-05-04 00:00:03", True, 0, "#a\t3"),
        (3, "trends", 4, "2026-05-04 00:00:03", True, 1, "bad"),
        (7, "teams", 2, "2026-05-04 00:00:01", True, 0, "ferrariPositive\t4"),
    ]
    got = sorted(tuple(r) for r in latest_committed_snapshot(_lines(spark, rows)).collect())
    assert got == [("teams", 7, 2, 0, "ferrariPositive", 4), ("trends", 3, 4, 0, "#a", 3)]


def test_retention_keeps_newest_committed_and_newer_uncommitted(spark):
    rows = [(1, "trends", b, f"2026-05-04 00:00:0{b}", c, 0, "#a\t1")
            for b, c in [(0, True), (1, True), (2, False), (3, True), (4, True), (5, False), (6, False)]]
    got = {r.batch_id: r.keep_it for r in snapshot_retention(_lines(spark, rows), keep=2).collect()}
    assert got == {0: False, 1: False, 2: False, 3: True, 4: True, 5: True, 6: True}


def test_writer_round_trip_and_pruning(spark, scratch):
    writer = SnapshotWriter(f"{scratch}/snap", keep=2)
    rows = spark.createDataFrame([("#covid", 10, 1), ("#b", 3, 2), ("#a", 3, 3)], "key string, n long, ord int")
    for batch_id in range(4):
        writer.write(rows, batch_id)
    assert latest_complete_batch(spark, f"{scratch}/snap") == 3
    assert [tuple(r) for r in writer.read_lines().collect()] == [(0, "#covid\t10"), (1, "#b\t3"), (2, "#a\t3")]
    assert [tuple(r) for r in writer.read().collect()] == [(0, "#covid", 10), (1, "#b", 3), (2, "#a", 3)]
    import os

    assert sorted(os.listdir(f"{scratch}/snap")) == ["batch_id=2", "batch_id=3"]
    writer.write(rows, 3)
    assert [tuple(r) for r in writer.read_lines(3).collect()][0] == (0, "#covid\t10")
