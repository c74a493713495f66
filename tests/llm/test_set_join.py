"""Groups of similar shingle sets against all pairs of a small made-up corpus."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from trendlens.llm import set_join
from trendlens.llm.texts import chunks


def shingle_set(text):
    words = plain.WORD.findall(plain.lower(text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected(rows, percent):
    sets = [(i, shingle_set(x)) for i, x in rows]
    root = {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets:
        for k, b in sets:
            if i < k and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(k)))
                root[high] = low
    return {i: (len(a), top(i)) for i, a in sets}


def copies(seed, sizes, count):
    """Made-up texts and copies of them with more and more words replaced, chains of small steps among them."""
    draw, texts = random.Random(seed), []
    for size in sizes:
        words = [f"w{draw.randrange(5000)}" for _ in range(size)]
        for _ in range(count):
            texts.append(" ".join(words))
            if draw.random() < 0.7:
                words = words[:]
                for _ in range(draw.randrange(1 + size // 60) + 1):
                    words[draw.randrange(len(words))] = f"w{draw.randrange(5000)}"
                if draw.random() < 0.3:
                    words = words[draw.randrange(2) :] + ["end"]
    draw.shuffle(texts)
    return texts


ODD = [None, None, "", " \n", "x", "X", "x y", "x y z", "a b c d e f g h i j k", "a b c d e f g h i j k l", "q " * 400, "q " * 200, "Ü é", "ü é"]


@pytest.mark.parametrize("percent", [90, 75])
def test_groups_equal_those_of_all_pairs(spark, percent):
    rows = list(enumerate(ODD + copies(percent, [9, 11, 14, 25, 40, 60, 90, 150, 300, 700], 18)))
    docs = spark.createDataFrame([(i, x, "clash") for i, x in rows], "doc_id long, text string, component_id string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_groups(docs, percent).collect()}
    result = expected(rows, percent)
    assert found == result and 20 < len({x for _, x in result.values()}) < len(rows) - 20


def test_similar_sets_share_a_signature():
    texts = [x for x in copies(1, [10, 12, 18, 30, 55, 100, 240, 600], 20)]
    hashes, ends = set_join.shingles(next(chunks(pa.array(texts), 1 << 30)))
    owner, found = set_join.signatures(hashes, ends, 90)
    sets, own = [shingle_set(x) for x in texts], [set(found[owner == i].tolist()) for i in range(len(texts))]
    linked = [(i, k) for i in range(len(texts)) for k in range(i) if sets[i] != sets[k] and 100 * len(sets[i] & sets[k]) >= 90 * len(sets[i] | sets[k])]
    assert len(linked) > 50 and all(own[i] & own[k] for i, k in linked)
    assert np.array_equal(np.diff(ends), [len(x) for x in sets])


def test_rows_without_ids_and_empty_tables(spark):
    rows = [(None, "a b c d"), (None, None), (3, "a b c d"), (2, "A b c d"), (2, "A b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(r) for r in set_join.similar_groups(docs).collect() if r.doc_id is not None)
    assert found == [(2, 2, 2), (2, 2, 2), (3, 2, 2)]
    assert set_join.similar_groups(docs).count() == len(rows)
    assert set_join.similar_groups(docs.limit(0)).count() == 0
