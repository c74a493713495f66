"""Groups of documents whose sets of word shingles have a Jaccard similarity of nine tenths or more.

Signatures find the candidates. Sets are compared in bands of similar size; within a band, two sets that are
similar enough differ in at most k shingles. All possible shingles are cut into (k + 1) / 2 partitions by their
hash, so in one of them the sets differ in at most one shingle; that one is cut into three again, and two of
these three are equal in both sets. Each set has a signature for every pair of thirds of every partition, and
similar sets share one at least. A set close to the next band's sizes has signatures there as well.

Equal sets are compared once, as a class. Of classes that share a signature, each is first compared with one
other, in a tree. What this links needs no further comparison, so large groups of near copies never turn
into all their pairs. Only where a signature still joins several groups, their members are compared across the
groups, in blocks: by parity bits, which can rule a link out but never lose one, and then by the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from trendlens.llm.texts import NOT_SPACE, Spans, Texts, annotate, chunks, compressed, free_shuffles, mixed, scan, signed, totals
from trendlens.operators.components import connected_components
from trendlens.session import new_work_path, work_dir

WORDS = 3
PERCENT = 90
#: Sizes of a band differ by a quarter at most.
BAND = 1.25
#: Parity bits of a set, a power of two.
PARITY_BITS = 1024
#: Members of a signature that are compared with the same one at first.
FAN = 256
#: Members of a signature that a task holds at once.
HELD = 1 << 22
#: Members of a signature that a task compares with each other at a time.
BLOCK = 4096

SET = StructType().add("n", LongType()).add("a", LongType()).add("b", LongType()).add("parity", BinaryType())


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles, and where those of each text end; fewer words make one shingle."""
    words = texts.words(NOT_SPACE, lower=True)
    width = np.minimum(WORDS, words.counts)
    starts = np.flatnonzero(words.left >= width[words.text])
    hashes = Spans(words.hashes()).hashes(starts, starts + width[words.text[starts]])
    ends = np.cumsum(np.append(0, np.where(width > 0, words.counts - width + 1, 0)))
    for low, high in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        hashes[low:high].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[ends[:-1][np.diff(ends) > 0]] = True
    return hashes[new], np.append(0, np.cumsum(new))[ends]


def describe_sets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and its set's size ``n``, 128-bit hash ``a``, ``b`` and ``parity`` bits."""

    def describe(texts: Texts, rows: pa.RecordBatch) -> pa.Array:
        hashes, ends = shingles(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(ends))
        odd = np.bincount(owner * PARITY_BITS + (hashes % np.uint64(PARITY_BITS)).astype(np.int64), minlength=len(texts) * PARITY_BITS) & 1
        parity = np.packbits(odd.astype(bool)).reshape(len(texts), -1)
        columns = [np.diff(ends), _set_hash(hashes, ends), totals(signed(mixed(~hashes)), ends)]
        return pa.StructArray.from_arrays([*map(pa.array, columns), pa.array([x.tobytes() for x in parity], pa.binary())], names=SET.names)

    return annotate(docs.select("doc_id", "text"), "found", SET, describe, drop=("text",)).select("doc_id", "found.*")


def _set_hash(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return totals(signed(hashes), ends)


def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Least size and number of partitions of each band, from the smallest sets that can be linked without being equal."""
    low, lows, parts = -(-percent // (100 - percent)), [], []
    while low < 1 << 40:
        high = max(low, int(low * BAND), low * 100 // percent)
        differ = 2 * high * (100 - percent) // (100 + percent)
        lows.append(low)
        parts.append(differ // 2 + 1)
        low = high + 1
    return np.array(lows), np.array(parts)


def signatures(hashes: np.ndarray, ends: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the set and signature, for all sets; similar sets that aren't equal share a signature."""
    lows, parts = size_bands(percent)
    sizes = np.diff(ends)
    own = np.flatnonzero(sizes >= lows[0])
    band = np.searchsorted(lows, sizes[own], "right") - 1
    near = 100 * sizes[own] >= percent * lows[band + 1]
    owner, band = np.append(own, own[near]), np.append(band, band[near] + 1)
    lengths, split = sizes[owner], parts[band]
    at = np.arange(lengths.sum()) + np.repeat(ends[owner] - np.cumsum(lengths) + lengths, lengths)
    mine, first = hashes[at], np.cumsum(split) - split
    part = ((mine >> np.uint64(32)) * np.repeat(split, lengths).astype(np.uint64)) >> np.uint64(32)
    third = ((mine & np.uint64(0xFFFFFFFF)) * np.uint64(3)) >> np.uint64(32)
    sums = np.zeros((split.sum(), 3), np.uint64)
    np.add.at(sums.reshape(-1), (np.repeat(first, lengths) + part.astype(np.int64)) * 3 + third.astype(np.int64), mixed(mine))
    place = np.arange(len(sums)) - np.repeat(first, split)
    name = mixed(((np.repeat(band, split) << 40) + place).astype(np.uint64))
    found = mixed((sums.sum(axis=1, dtype=np.uint64) + name)[:, None] - sums + np.arange(3, dtype=np.uint64))
    return np.repeat(owner, split * 3), found.reshape(-1)


def shared_signatures(docs: DataFrame, percent: int) -> DataFrame:
    """Classes ``a`` of sets that share a signature, by ``join``, each with another one, ``parent``.

    Signatures that the same classes share count once.
    """

    def sign(texts: Texts, rows: pa.RecordBatch) -> list[np.ndarray]:
        hashes, ends = shingles(texts)
        names = _set_hash(hashes, ends)
        owner, found = signatures(hashes, ends, percent)
        once = np.zeros(len(names), bool)
        once[np.unique(names, return_index=True)[1]] = True
        return [signed(found)[once[owner]], names[owner[once[owner]]]]

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets, split = np.zeros(0, np.int64), np.zeros(0, np.int64), None

        def joined(upto: int) -> pa.RecordBatch:
            key, one = keys[:upto], sets[:upto]
            new = np.ones(upto, bool)
            new[1:] = (key[1:] != key[:-1]) | (one[1:] != one[:-1])
            key, one = key[new], one[new]
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
            size = np.diff(np.append(first, len(key)))
            in_parts = key[first] == split if split is not None else np.zeros(len(first), bool)
            members = np.add.reduceat(mixed(one.view(np.uint64)), first) if len(first) else np.zeros(0, np.uint64)
            name = np.where(in_parts, key[first], signed(mixed(members + size.astype(np.uint64))))
            place = np.arange(len(key)) - np.repeat(first, size)
            parent = one[np.repeat(first, size) + place // FAN]
            kept = np.repeat((size > 1) | in_parts, size)
            return pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (np.repeat(name, size), one, parent)], names=["join", "a", "parent"])

        for batch in batches:
            keys, sets = np.append(keys, batch.column("signature").to_numpy()), np.append(sets, batch.column("a").to_numpy())
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if len(keys) - whole > HELD:  # a signature of very many sets goes on in parts
                yield joined(whole)
                keys, sets, split = keys[whole:], sets[whole:], keys[-1]
                whole = len(keys)
            if whole >= 100_000:
                yield joined(whole)
                keys, sets = keys[whole:], sets[whole:]
        yield joined(len(keys))

    signed_sets = scan(docs, "signature long, a long", sign)
    return signed_sets.repartition("signature").sortWithinPartitions("signature", "a").mapInArrow(share, "join long, a long, parent long").distinct()


def _possible(n: np.ndarray, other: np.ndarray, differ: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes can be similar enough if they differ in ``differ`` shingles at least."""
    return np.maximum(differ, np.abs(n - other)) * (100 + percent) <= (100 - percent) * (n + other)


def _bits(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def possible_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Of pairs ``u``, ``v`` with sizes ``n``, ``m`` and parity bits ``p``, ``q``: those that can be linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = (batch.column(x).to_numpy() for x in "nm")
            differ = np.bitwise_count(_bits(batch.column("p")) ^ _bits(batch.column("q"))).sum(axis=1, dtype=np.int64)
            yield batch.select(["u", "v"]).filter(pa.array(_possible(n, m, differ, percent)))

    return pairs.select("u", "v", "n", "m", "p", "q").mapInArrow(run, "u long, v long")


def linked_pairs(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Of pairs of documents ``u``, ``v``: those whose sets are similar enough, by their whole texts."""
    spark = docs.sparkSession
    path, texts_path = new_work_path(spark, "pairs"), new_work_path(spark, "texts")
    pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where("u < v").distinct().write.parquet(path)
    pairs = spark.read.parquet(path)
    asked = pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
    asked_path = new_work_path(spark, "asked")
    asked.write.parquet(asked_path)
    compressed(docs.join(spark.read.parquet(asked_path), "doc_id", "left_semi")).write.parquet(texts_path)
    texts = spark.read.parquet(texts_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist(), strict=True):
                both = pa.array([zstandard.decompress(one), zstandard.decompress(other)], pa.binary())
                hashes, ends = shingles(next(chunks(both, 1 << 40)))
                union = len(np.unique(hashes))
                linked.append(100 * (ends[2] - union) >= percent * union)
            yield batch.select(["u", "v"]).filter(pa.array(linked, pa.bool_()))

    joined = pairs.join(texts.toDF("u", "one"), "u").join(texts.toDF("v", "other"), "v")
    return joined.select("u", "v", "one", "other").mapInArrow(run, "u long, v long").checkpoint()


def pairs_across(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``u``, ``v`` of members of the same ``join`` that can be linked but have different ``root``.

    ``members`` has ``join``, ``doc_id``, ``root``, ``n`` and ``parity``. Large joins are dealt out as pairs of blocks.
    """
    groups = members.groupBy("join").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("size"))
    groups = groups.where("least < most").select("join", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(groups, "join").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.withColumn("task", F.xxhash64("join", F.least("own", "other"), F.greatest("own", "other"))).withColumn("alone", F.expr("own = other"))
    columns = ["task", "own", "alone", "doc_id", "root", "n", "parity"]

    def compare(rows: pa.RecordBatch) -> pa.RecordBatch:
        own, doc, root, n = (rows.column(x).to_numpy() for x in ("own", "doc_id", "root", "n"))
        alone, bits, found = rows.column("alone")[0].as_py(), _bits(rows.column("parity")), [np.zeros((0, 2), np.int64)]
        for i in range(len(doc) - 1):
            rest = slice(i + 1, None)
            ask = i + 1 + np.flatnonzero((root[rest] != root[i]) & (alone | (own[rest] != own[i])))
            differ = np.bitwise_count(bits[ask] ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = ask[_possible(n[ask], n[i], differ, percent)]
            found.append(np.stack([np.full(len(near), doc[i]), doc[near]], axis=1))
        pairs = np.concatenate(found)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.concat_batches([rest, batch]) if rest is not None else batch
            tasks = rows.column("task").to_numpy()
            cuts = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1).tolist()]
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                yield compare(rows.slice(low, high - low))
            rest = rows.slice(cuts[-1])
        if rest is not None and len(rest):
            yield compare(rest)

    return dealt.select(columns).repartition("task").sortWithinPartitions("task").mapInArrow(run, "u long, v long").distinct()


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the least id that links lead to.

    Words end at ASCII white space and are compared in ASCII lower case. Two documents are linked if their sets
    of three-word shingles share ``percent`` or more of their union; fewer words make one shingle. A text
    without words, or null, is linked with nothing. Rows with the same id are one document with several texts;
    a row without an id takes no part and has no ``component_id``.
    """
    spark = docs.sparkSession
    work_dir(spark)
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    path = new_work_path(spark, "sets")
    describe_sets(docs).write.parquet(path)
    sets = spark.read.parquet(path)
    classes = sets.where("n > 0 and doc_id is not null").groupBy("a", "b").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("parity").alias("parity")).checkpoint()
    members = shared_signatures(known, percent).checkpoint()
    free_shuffles(spark)
    one = classes.select("a", F.col("doc_id").alias("u"), "n", F.col("parity").alias("p"))
    other = classes.select(F.col("a").alias("parent"), F.col("doc_id").alias("v"), F.col("n").alias("m"), F.col("parity").alias("q"))
    tree = members.where("a != parent").select("a", "parent").distinct().join(one, "a").join(other, "parent")
    links = linked_pairs(possible_pairs(tree, percent), known, percent)
    roots = connected_components(links)
    rooted = classes.join(roots, classes["doc_id"] == roots["node"], "left").select("a", "doc_id", "n", "parity", F.coalesce("root", "doc_id").alias("root"))
    across = linked_pairs(pairs_across(members.select("join", "a").join(rooted, "a"), percent), known, percent)
    roots = connected_components(links.union(across))
    named = classes.join(roots, classes["doc_id"] == roots["node"], "left").select("a", "b", F.coalesce("root", "doc_id").alias("component_id"))
    found = sets.select("doc_id", "n", "a", "b").join(named, ["a", "b"], "left")
    found = found.select("doc_id", F.col("n").alias("n_shingles"), F.expr("if(doc_id is null, null, coalesce(component_id, doc_id))").alias("component_id"))
    return found
