"""Corpus operators against plain-Python versions, on small texts made up here, odd ones among them."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeats
from tests.llm import plain
from trendlens.llm import bit_table, byte_repeats, decontamination, languages, packing, perplexity, repeats, rule_ledger, shards, simhash, url_rules, word_pairs, word_repeats
from trendlens.llm.texts import bucketed, discard, written
from trendlens.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, matches string"


def prose(seed, words, vocabulary=400):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioustrnlé") for _ in range(1 + draw.randrange(vocabulary) % 7)) for _ in range(words))


SHARED = prose("shared", 130)
TEXTS = [
    None, "", "   \n\t ", "!!! ###", "Ünïcode ☃ text", prose(1, 300), SHARED, SHARED, prose(2, 40) + " " + SHARED + "\n" + prose(3, 40),
    SHARED[30:] + " " + prose(4, 90), "same line here\n" * 60, prose(5, 3000) + SHARED, "a" * 900, prose(6, 5) + "\n" + "b " * 70,
    prose(1, 300), "x", "zero\0byte " * 20,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns that clash with those of results, null languages and a hot source."""
    rows = [(i, x, [None, "aa", "bb"][i % 3], "hot" if i % 2 else None, "clash") for i, x in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_matches_with_benchmark_items(spark, docs, empty):
    items = [(1, " ".join(SHARED.split()[20:45]).upper().replace("É", "é")), (2, "x"), (3, None), (4, prose(5, 3000)[200:320]), (4, "same line"), (5, "?!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 200):  # one block, and several passes
        found = decontamination.find_matches(docs, benchmark, block_bytes=block_bytes)
        assert found.columns == [*[x for x in docs.columns if x != "matches"], "matches"]
        for r in found.select("text", "matches.*", decontamination.hit_words().alias("hit")).collect():
            assert (r.n_words, r.hit, r["items"]) == plain.contamination(r.text, items)
    kept = {r.doc_id for r in decontamination.remove_contaminated(docs, benchmark).collect()}
    assert 6 not in kept and 15 not in kept and 5 in kept and 0 in kept
    assert decontamination.find_matches(empty, benchmark).count() == 0
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == len(TEXTS)


def test_quality_ledger(docs, empty):
    ledger = rule_ledger.rule_ledger(docs).cache()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r.doc_id: tuple(r[x] for x in names) for r in ledger.collect()} == {i: plain.quality(x) for i, x in enumerate(TEXTS)}
    failed = {r.doc_id for r in ledger.where(rule_ledger.fails("web-1")).collect()}
    assert {0, 1, 2, 3, 10} <= failed and not {5, 6, 8} & failed
    effect = {r.rule: r for r in rule_ledger.ablation(ledger, "web-1").collect()}
    assert effect["few_words"].n_failed == sum(plain.quality(x)[0] < 20 for x in TEXTS)
    assert all(r.n_failed_alone <= r.n_failed for r in effect.values())
    assert rule_ledger.rule_ledger(empty).count() == 0


def test_shards_are_near_equal_and_numbered(spark, empty):
    rows = [(i, "t" * (50 + i * 7 % 90), "en", "hot" if i % 3 else str(i)) for i in range(3000)] + [(7, None, None, None)] * 2
    many = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    places = {"source": shards.hashed(F.col("source")), "size": shards.scaled(F.length("text"))}
    found = shards.assign_shards(many, places, 7).collect()
    size, slots = dict.fromkeys(range(7), 0), {k: [] for k in range(7)}
    for r in found:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and max(size.values()) - min(size.values()) < 600
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert shards.assign_shards(empty, {"lang": shards.hashed(F.col("lang"))}, 4).count() == 0


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("example.com", "/en/a/", "allow"), ("net", "/fr/", "block"), ("net", "/fr/", "allow"), (None, "/", "block")]
    expected = {
        "http://WWW.Example.com/en/x?q#f": "example.com/en/", "https://example.com/en/a/b": "example.com/en/a/", "http://example.com/enx": "com/",
        "http://notexample.com/en/": "com/", "http://com": None, "http://a.b.net/fr/é": "net/fr/", "http://net/FR/": None, "example.com/en/": None, None: None, "": None, "http://x.com?/en/": None,
    }
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(expected)] + [(0, next(iter(expected)))], "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), parts=3).collect()
    assert sorted((r.page_id, r.rule or "") for r in found) == sorted([(i, x or "") for i, x in enumerate(expected.values())] + [(0, "example.com/en/")])
    assert {r.verdict for r in found if r.rule in ("net/fr/", "example.com/en/")} == {"block"}
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_repeats_are_cut(docs, empty):
    expected = plain.without_byte_repeats(TEXTS)
    assert {r.doc_id: bytes(r.kept) for r in byte_repeats.remove_repeats(docs).collect()} == dict(enumerate(expected))
    assert byte_repeats.drop_repeats(docs).columns == docs.columns
    words = {r.doc_id: r.kept.decode() for r in word_repeats.remove_repeats(docs).collect()}
    assert words == plain.without_word_repeats(list(enumerate(TEXTS)))
    assert byte_repeats.remove_repeats(empty).count() == word_repeats.remove_repeats(empty).count() == 0


def test_full_bit_tables_change_no_cut(docs, monkeypatch):
    """In tables of 128 bits these texts stand for a large corpus in large ones."""
    monkeypatch.setattr(bit_table, "BITS", 7)
    marked = []
    monkeypatch.setattr(repeats, "written", lambda df, name: marked.append(name) or written(df, name))
    assert {r.doc_id: bytes(r.kept) for r in byte_repeats.remove_repeats(docs).collect()} == dict(enumerate(plain.without_byte_repeats(TEXTS)))
    assert {r.doc_id: r.kept.decode() for r in word_repeats.remove_repeats(docs).collect()} == plain.without_word_repeats(list(enumerate(TEXTS)))
    assert marked.count("marked-texts") == 2


def test_cut_texts_keep_columns_with_any_name(spark):
    names = ["text_id", "spans", "n_bytes", "n_removed", "n_spans", "kept", "cut", "packed", "row"]
    rows = [(i, x, *(f"{name}{i}" for name in names)) for i, x in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, {', '.join(f'{x} string' for x in names)}")
    left = byte_repeats.drop_repeats(table)
    assert left.columns == table.columns and sorted(left.drop("text").collect()) == sorted(table.drop("text").collect())


def test_cuts_inside_characters_cost_only_these(spark):
    """The accented letters around the passage share a byte with each other, so the repeat ends inside them."""
    passage = prose("passage", 200)
    rows = [(1, f"one é{passage}é first"), (2, f"two \u00a9{passage}è second"), (3, "été")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in byte_repeats.drop_repeats(table).collect()} == {1: "one  first", 2: "two  second", 3: "été"}


def test_short_passages_stay_in_their_first_document(spark):
    passage = prose("short", 55)
    assert len(passage.encode()) < byte_repeats.WIDTH
    rows = [(3, f"été\n{passage}\n\tlast  words\n"), (1, f"first {passage}"), (2, f" {passage}"), (4, f"{passage[:99]}\n end"), (5, None), (None, passage)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = {3: "été\nlast  words\n", 1: rows[1][1], 2: " ", 4: rows[3][1], 5: "", None: passage}
    assert {r.doc_id: r.text for r in cut_repeats(spark, table, "").collect()} == left


def test_packing_round_trip(docs, empty):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.pack(packing.cut(packing.tokenize(docs.select("doc_id", "text"), ranks), 64), 64, open_sequences=3).collect()
    with open(ranks, "rb") as file:
        encoder = packing._encoder(file.read())
    for i, text in enumerate(TEXTS):
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == i])
        assert ids[-1] == packing.END_ID and encoder.decode(ids[:-1].tolist()) == (text or "")
    used = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in used.values():
        ends = [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(used) <= math.ceil(sum(r.length for r in rows) / 64) * 1.2 + 3
    assert packing.pack(packing.cut(packing.tokenize(empty, ranks))).count() == 0


def test_golay_keys_join_all_words_within_two_bits():
    draw = np.random.default_rng(7)
    words = draw.integers(0, 1 << 64, 300, dtype=np.uint64)
    for bits in ([3], [5, 60], [21, 22], [0, 1], [42, 43]):
        other = words ^ np.uint64(sum(1 << b for b in bits))
        keys = [simhash.candidate_keys(x) for x in (words, other)]
        for i in range(len(words)):
            assert set(keys[0][1][keys[0][0] == i]) & set(keys[1][1][keys[1][0] == i])


def test_near_copies(spark, docs, empty):
    found = {r.doc_id: r for r in simhash.near_copies(docs).collect()}
    ids = list(found)
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            near = [root[b] for b in ids if ((found[a].fingerprint ^ found[b].fingerprint) & (2**64 - 1)).bit_count() <= 2]
            root[a] = min(near)
    assert {i: r.component_id for i, r in found.items()} == root
    assert found[0].fingerprint == 0 and found[7].component_id == 6 and found[14].component_id == 5
    assert {r.doc_id for r in simhash.keep_one_of_each(docs).collect()} == set(root.values())
    assert simhash.near_copies(empty).count() == 0


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i * 37 % 101, (i + 1) * 37 % 101) for i in range(100)] + [(200, 201), (201, 200), (300, 300)], "u long, v long")
    assert {r.node: r.root for r in connected_components(path).collect()} == {**dict.fromkeys(range(1, 101), 0), 201: 200}


def test_language_on_held_out_texts(spark, docs, empty):
    letters = {"aa": "abcde é", "bb": "defgh ü"}
    made = lambda lang, seed: "".join(random.Random(f"{lang}{seed}").choices(letters[lang], k=120))
    rows = [(made(lang, i), lang) for lang in letters for i in range(40)] + [(None, "aa"), ("abc", None)]
    model = languages.train_languages(spark.createDataFrame(rows, "text string, lang string"))
    fresh = spark.createDataFrame([(made(lang, i), lang) for lang in letters for i in range(100, 200)], "text string, truth string")
    assert languages.predict_language(fresh, model).where("language.lang_pred = truth").count() >= 198
    found = {r.doc_id: r.language for r in languages.predict_language(docs, model).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["und"] * 4 and all(0 <= x.score <= 1 for x in found.values())
    nothing = languages.train_languages(empty)
    assert {r.language.lang_pred for r in languages.predict_language(docs, nothing).collect()} == {"und"}
    assert not {0, 1, 2, 3} & {r.doc_id for r in languages.keep_identified(docs, model).collect()}


def test_language_of_short_texts_ignores_their_neighbours(spark):
    rows = [("abab" * 9, "aa"), ("acbc" * 9, "bb"), ("bcab" * 9, "cc")]
    model = languages.train_languages(spark.createDataFrame(rows, "text string, lang string").coalesce(1))
    texts = [x for other in ("abab", "cbcb", "bcab", "caca") for x in ("ab", other * 5, "a", other)] + ["ab", "a"]
    found = languages.predict_language(spark.createDataFrame([(x,) for x in texts], "text string").coalesce(1), model).collect()
    assert all(len({r.language for r in found if r.text == x}) == 1 for x in ("a", "ab"))


def test_all_languages_are_learned(spark, monkeypatch):
    """103 languages of a letter each; smaller matrices and more passes give the same result."""
    rows = [(chr(0x4E00 + i) * 20, f"l{i:03}") for i in range(103)]
    table = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    results = []
    for size in (languages.AT_ONCE, 40, 200):
        monkeypatch.setattr(languages, "AT_ONCE", size)
        results.append({r.lang: r.language for r in languages.predict_language(table, languages.train_languages(table)).collect()})
    assert all(lang == found.lang_pred for lang, found in results[0].items()) and len(results[0]) == 103
    assert all(abs(found.score - x[lang].score) < 1e-9 for x in results[1:] for lang, found in results[0].items())


def test_perplexity(spark, docs, empty):
    usual = [(i, prose(i, 60), "aa") for i in range(300)]
    strange = [(1000 + i, "".join(random.Random(i).choices("XQ#zwkj%", k=300)), "aa") for i in range(20)]
    table = spark.createDataFrame(usual + strange + [(2000, None, None), (2001, "x", None)], "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 300, 2)], "doc_id long")
    kept = {r.doc_id for r in perplexity.judge_perplexity(table, trusted).where("kept").collect()}
    assert not kept & {1000 + i for i in range(20)} and not kept & {2000, 2001} and len(kept) > 270
    model = perplexity.train(table.where("doc_id < 300"))
    assert np.allclose(np.exp(model.log_probs.astype(float)).reshape(-1, 1 << perplexity.KIND_BITS).sum(axis=1), 1, atol=1e-3)
    assert perplexity.judge_perplexity(docs, trusted.limit(0)).where("kept").count() == sum(len(x or "") > 3 for x in TEXTS)
    assert perplexity.judge_perplexity(empty, trusted).count() == 0


def test_perplexity_knows_all_pairs_of_trusted_texts(spark, monkeypatch):
    """The same words in the usual order and in another, spelled alike; the broadcast table changes no result."""
    draw = random.Random(5)
    names = ["".join(draw.choices("aeioustrnl", k=6)) for _ in range(400)]
    usual = [" ".join(names[(a + k) % 400] for k in range(40)) for a in (draw.randrange(400) for _ in range(300))]
    mixed = [" ".join(draw.sample(names, 40)) for _ in range(30)]
    table = spark.createDataFrame([(i, x, "aa") for i, x in enumerate(usual + mixed)] + [(0, usual[0], "aa")], "doc_id long, text string, lang string")
    found = []
    for size in (word_pairs.FREQUENT, 300, 0):
        monkeypatch.setattr(word_pairs, "FREQUENT", size)
        found.append(sorted((r.doc_id, r.perplexity) for r in perplexity.judge_perplexity(table, spark.range(200).withColumnRenamed("id", "doc_id")).collect()))
    assert np.allclose(found[0], found[1], rtol=1e-4) and np.allclose(found[0], found[2], rtol=1e-4)
    assert min(x for i, x in found[0] if i >= 300) > max(x for i, x in found[0] if i < 300)


def test_small_sets_have_small_bit_tables(spark):
    table = bit_table.bit_table(spark.range(1000).select(F.xxhash64("id").alias("h")), "h").value
    hashes = np.array([r.h for r in spark.range(2000).select(F.xxhash64("id").alias("h")).collect()], np.int64).view(np.uint64)
    found = bit_table.among(table, hashes)
    assert found[:1000].all() and found[1000:].mean() < 0.05 and table.nbytes <= 1 << 15


def test_discarded_tables_leave_no_files(spark):
    kept, gone = (written(spark.range(9), name) for name in ("kept", "gone"))
    path = gone.inputFiles()[0].removeprefix("file://")
    assert os.path.exists(path)
    discard(gone)
    assert not os.path.exists(os.path.dirname(path)) and kept.count() == 9


def test_words_that_trusted_texts_avoid(spark):
    """The foul words are made up here and spelled like all others."""
    draw, common = random.Random(3), prose("common", 300).split()
    clean = [" ".join(draw.choices(common, k=80)) for _ in range(900)]
    foul = [f"{x} anstel {x} rousel" for x in clean[600:700]]
    rows = [(i, x, "aa") for i, x in enumerate(clean[:600] + foul + clean[700:])] + [(None, foul[0], None), (650, foul[50], "aa"), (2000, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    verdicts = perplexity.judge_perplexity(table, spark.range(600).withColumnRenamed("id", "doc_id")).collect()
    foul_ids = {None, *range(600, 700)}
    assert len(verdicts) == len(rows)
    assert all((r.avoided > r.most_avoided) == (r.doc_id in foul_ids) for r in verdicts)
    assert not {r.doc_id for r in verdicts if r.kept} & {*foul_ids, 2000}


def test_texts_meet_the_weights_in_slices_without_moving_them_again(spark):
    """Only one slice of the texts is shuffled at a time, so disk use stays below the size of all their words."""
    numbers = spark.range(1000).withColumnRenamed("id", "gram")
    parts = list(word_pairs.in_slices(numbers, "gram"))
    assert len(parts) > 1 and all(0 < x.count() < 500 for x in parts)
    table = bucketed(parts, "numbers", "gram", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = numbers.repartition(3, "gram").join(table, "gram", "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and sorted(x.gram for x in joined.collect()) == list(range(1000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    discard(table)
