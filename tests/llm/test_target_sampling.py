"""Importance resampling against a plain-Python version, on small texts made up here."""

import math
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from tests.llm import plain
from trendlens.llm import target_sampling

DOCS = "doc_id long, text string, rank string, features string"


def features(text, longest):
    words = plain.LETTERS_AND_DIGITS.findall(plain.lower(text or ""))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, longest, buckets, percent, least, seed):
    corpus, wanted = (Counter(x % buckets for t in texts for x in features(t, longest)[1]) for texts in ([t for _, t in rows], target))
    size, total = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (size + buckets) / ((corpus[b] + 1) * (total + buckets))))
    result, able = {}, []
    for i, text in rows:
        n_words, found = features(text, longest)
        weight = sum(gain(x % buckets) for x in found) // len(found) if found else 0
        h = int(sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        result[i] = [len(found), weight, score, None]
        if n_words >= least:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: len(able) * percent // 100], 1):
        result[i][3] = rank
    return {i: tuple(x) for i, x in result.items()}


TEXTS = [
    None, "", "\n\n", "?! ...", "One line\nOne line\none LINE", "Ünï cödé ☃ 12", "a\nb\nc\nd", "word " * 3000, "tail\r\nwith returns\x0band tabs\t",
    *(f"shared line of the page\nnumber {i % 7} of\nmany {'more words ' * (i % 5)}\nshared line of the page" for i in range(60)),
]
TARGET = ["shared words of the target", "more\nwords", None, ""]


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_like_the_plain_version(spark, longest):
    rows = [(i * 3, x) for i, x in enumerate(TEXTS)]
    docs = spark.createDataFrame([(i, x, "clash", "clash") for i, x in rows], DOCS).repartition(3)
    kind = target_sampling.Features(longest, 50)
    found = target_sampling.sample_like(docs, spark.createDataFrame([(x,) for x in TARGET], "text string"), 30, 10, 7, kind)
    result = {r.doc_id: (r.features.n_features, r.features.weight, r.score, r["rank"]) for r in found.collect()}
    assert result == expected(rows, TARGET, longest, 50, 30, 10, 7)
    assert sum(x[3] is not None for x in result.values()) > 5


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "x " * 30), (1, "x " * 30), (1, "x " * 30), (2, "y " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = target_sampling.sample_like(docs, docs.limit(0), percent=100).collect()
    assert sorted((r["rank"] or 0) for r in found) == [0, 1, 2, 3] and all((r["rank"] is None) == (r.doc_id is None) for r in found)
    assert target_sampling.sample_like(docs.limit(0), docs).count() == 0
