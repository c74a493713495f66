"""The manifest against a plain-Python tree, with small blocks so that small tables have several layers."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trendlens.llm import merkle_manifest


def joined(parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined(levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def proof(levels, place):
    """Siblings to the left and right, level by level."""
    found = []
    for nodes in levels[:-1]:
        low = place // 8 * 8
        found.append((nodes[low:place], nodes[place + 1 : low + 8]))
        place //= 8
    return found


def expected(rows):
    groups = {}
    for group, i, leaf, current in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1])):
        groups.setdefault(group, []).append((i, leaf, current))
    trees = {g: climb([x[1] for x in rows]) for g, rows in groups.items()}
    top = climb([x[-1][0] for x in trees.values()])
    for n, (group, members) in enumerate(groups.items()):
        for k, (i, leaf, current) in enumerate(members):
            siblings = proof(trees[group], k) + proof(top, n)
            node = current
            for left, right in siblings:
                node = joined([*left, node, *right])
            yield i, leaf, trees[group][-1][0], top[-1][0], joined(x for pair in siblings for side in pair for x in side), node, node == top[-1][0]


@pytest.mark.parametrize("height", [4, 1, 2])
def test_proofs_equal_those_of_a_plain_tree(spark, height):
    sizes = {None: 9, "": 1, "en": 300, "fr": 64, "é": 65, "z": 8, **{f"g{i}": 2 for i in range(6)}}
    rows, number = [], 0
    for group, size in sizes.items():
        for _ in range(size):
            number += 1
            i = number * 7919 % 10007
            rows.append((group, i, joined([str(i)]), joined([str(i), "changed" if i % 3 == 0 else ""])))
    table = spark.createDataFrame(rows, "group string, doc_id long, leaf string, current string").repartition(5)
    assert sorted(map(tuple, merkle_manifest.prove_rows(table, height).collect())) == sorted(expected(rows))


@pytest.mark.parametrize("size", [0, 1, 3])
def test_single_group_and_repeated_rows(spark, size):
    rows = [("only", 5, joined(["same"]), joined(["same"]))] * size
    table = spark.createDataFrame(rows, "group string, doc_id long, leaf string, current string")
    assert sorted(map(tuple, merkle_manifest.prove_rows(table).collect())) == sorted(expected(rows))


def test_row_digest(spark):
    row = spark.createDataFrame([(12, None, "é:", "")], "a long, b string, c string, d string")
    assert row.select(merkle_manifest.row_digest(*map(F.col, "abcd"))).first()[0] == joined(["2:12", "-", "3:é:", "0:"])
