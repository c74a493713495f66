from trendlens.sources.updates import UpdateTable


def test_newest_rows_through_merges_and_repeated_batches(spark, scratch):
    table = UpdateTable(f"{scratch}/t", "k string, n long", ["k"], merge_every=3, retain=lambda rows: rows.where("k != 'old'"))
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, n long")
    read = lambda *before: {r.k: r.n for r in table.read(spark, *before).collect()}
    assert read() == {}
    table.write(rows(("a", 1), ("old", 7)), 0)
    table.write(rows(("a", 2), ("b", 1)), 1)
    assert read() == {"a": 2, "b": 1, "old": 7} and read(1) == {"a": 1, "old": 7}
    table.write(rows(("c", 1)), 2)
    assert read() == {"a": 2, "b": 1, "c": 1}
    table.write(rows(("a", None)), 3)
    table.write(rows(("a", 5)), 3)  # the same batch, run again
    assert read() == {"a": 5, "b": 1, "c": 1} and read(3) == {"a": 2, "b": 1, "c": 1}
    for batch in range(4, 9):
        table.write(rows(("c", batch)), batch)
    assert read() == {"a": 5, "b": 1, "c": 8} and read(8) == {"a": 5, "b": 1, "c": 7}
