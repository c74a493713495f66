"""Sets of items that occur together, compared with counting each row's sets one by one."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F

from trendlens.operators import itemsets


def test_counts_over_several_blocks(monkeypatch):
    """Blocks of 64 rows, batches that don't fit into them, and a group without sets."""
    monkeypatch.setattr(itemsets, "BLOCK", 64)
    draw = random.Random(5)
    rows = [(draw.choice("xyz"), sorted(draw.sample("abcdefgh", draw.randrange(6)))) for _ in range(1000)]
    sets = [x for x in combinations(range(4), 3)]
    batches = [pa.RecordBatch.from_pylist([{"g": g, "items": x} for g, x in rows[i : i + 300]], pa.schema({"g": pa.string(), "items": pa.list_(pa.string())})) for i in range(0, 1000, 300)]
    count = itemsets._tally({"x": list("abcd"), "y": list("efgh")}, {"x": itemsets.np.array(sets), "y": itemsets.np.array(sets)})
    found = {(r["group"], r["place"]): r["n"] for b in count(iter(batches)) for r in b.to_pylist()}
    names = {"x": "abcd", "y": "efgh"}
    want = {(g, i): sum(h == g and {names[g][k] for k in s} <= set(x) for h, x in rows) for g in "xy" for i, s in enumerate(sets)}
    assert found == want


def test_rows_with_many_common_items(spark):
    """Each row holds thousands of sets of three; only what counts is compared."""
    draw = random.Random(6)
    rows = [("g", sorted(f"w{i:02}" for i in range(40) if draw.random() < (0.9 if i < 12 else 0.3))) for _ in range(300)]
    found = itemsets.count_sets(spark.createDataFrame(rows, "topic string, items array<string>"), "topic", lambda x: x.where(F.col("n") >= 200))
    want = Counter(s for _, x in rows for k in (1, 2, 3) for s in combinations(x, k))
    assert {tuple(r["items"]): r.n for r in found.collect()} == {s: n for s, n in want.items() if n >= 200}
