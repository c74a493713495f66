"""The corpus jobs on small tables made up here, against plain-Python versions of their whole results."""

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from tests.llm import plain
from tests.llm.test_operators import SHARED, TEXTS, prose
from trendlens.llm import queries

ITEMS = [("b", " ".join(SHARED.split()[20:45])), ("a", SHARED), ("c", None), ("d", prose("other", 30)), ("e", "x")]
HOSTS = ["com", "example.com", "www.example.com", "a.www.example.com", "notexample.com", "net", "b.net", "org", ""]
PATHS = ["", "/", "/en", "/en/", "/en/a", "/es/x/y", "/fr/", "/FR/", "/en/?q=/es/", "#/en/", "?/en/"]
#: Odd URLs, among them repeated ones, and hosts with every path.
URLS = [None, "", "example.com/en/", "://", *(f"{a}://{h.upper() if i % 3 else h}{p}" for i, h in enumerate(HOSTS) for p in PATHS for a in ("http", "")), "http://net/es/"]


def digest(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, x, [None, "aa", "bb"][i % 3], "hot" if i % 2 else None) for i, x in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return folder


def test_contamination_digests(spark, tables):
    found = {r.doc_id: tuple(r)[1:6] for r in queries.benchmark_contamination(spark, tables).collect()}
    for i, text in enumerate(TEXTS):
        words, hit, items = plain.contamination(text, ITEMS)
        assert found[i] == (words, hit, len(items), digest(",".join(items)), hit > 0 and 20 * hit >= words)


def test_digests_of_cut_texts(spark, tables):
    left = plain.without_byte_repeats(TEXTS)
    found = {r.doc_id: r for r in queries.repeated_bytes_removed(spark, tables).collect()}
    assert {i: (r.n_bytes - r.n_removed, r.kept_sha256) for i, r in found.items()} == {i: (len(x), digest(x)) for i, x in enumerate(left)}
    words = plain.without_word_repeats(list(enumerate(TEXTS)))
    found = {r.doc_id: (r.n_words - r.n_removed, r.kept_sha256) for r in queries.repeated_words_removed(spark, tables).collect()}
    assert found == {i: (len(plain.WORD.findall(x)), digest(x)) for i, x in words.items()}


def test_fingerprints(spark, tables):
    def fingerprint(text):
        words = plain.WORD.findall(plain.lower(text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {r.doc_id: r.fingerprint for r in queries.near_copy_groups(spark, tables).collect()}
    assert found == {i: f"{fingerprint(x):016x}" for i, x in enumerate(TEXTS)}


def test_shards_hold_whole_rows(spark, tables):
    found = queries.balanced_shards(spark, tables).collect()
    data = {i: (x or "").encode() for i, x in enumerate(TEXTS)}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {i: (len(x) + 8, zlib.crc32(x)) for i, x in data.items()}
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(TEXTS) and sorted((r.shard, r.slot) for r in found) == [(s, i) for s in sorted(sizes) for i in range(sizes[s])]


def test_url_verdicts(spark, tables):
    def judge(url):
        parts = re.match("(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (plain.lower(parts[1]), parts[2]) if parts else ("", "")
        fitting = [(len(h + p), h + p, v) for h, p, v in queries.URL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return host, path, *(max(fitting)[1:] if fitting else (None, "allow"))

    assert {r.page_id: tuple(r)[1:] for r in queries.url_verdicts(spark, tables).collect()} == {i: judge(x) for i, x in enumerate(URLS)}


def test_packed_ids_equal_those_of_the_tokenizer(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(x or "", add_special_tokens=False).ids, 2] for i, x in enumerate(TEXTS)}
    found = sorted(queries.packed_sequences(spark, tables).collect(), key=lambda r: (r.doc_id, r.piece))
    ends, used = dict.fromkeys(ids, 0), {}
    for r in found:
        assert r.start == ends[r.doc_id] and r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        ends[r.doc_id] += r.length
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ends == {i: len(x) for i, x in ids.items()}
    for pieces in used.values():
        places = [x for a, n in sorted(pieces) for x in range(a, a + n)]
        assert places == list(range(len(places))) and len(places) <= 1024


def test_languages_are_learned_from_other_documents(spark, tmp_path):
    """Texts of two made-up languages; a label of a held-out document changes nothing."""
    letters = {"aa": "abcde é", "bb": "defgh ü"}
    truth = {i: ("aa", "bb")[i % 2] for i in range(200)}
    texts = {i: "".join(random.Random(i).choices(letters[x], k=150)) for i, x in truth.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in truth}
    results = []
    for wrong in (None, "zz"):
        rows = [(i, texts[i], wrong or truth[i] if held_out[i] else truth[i]) for i in truth] + [(500, None, "aa"), (501, "12 !", None)]
        spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/{wrong}/documents.parquet")
        results.append({r.doc_id: r for r in queries.predicted_languages(spark, f"{tmp_path}/{wrong}").collect()})
    assert results[0] == results[1] and [results[0][i].lang_pred for i in (500, 501)] == ["und"] * 2
    assert all(results[0][i].held_out == x for i, x in held_out.items())
    assert sum(results[0][i].lang_pred == truth[i] for i, x in held_out.items() if x) >= 0.95 * sum(held_out.values())
