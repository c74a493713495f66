"""Near-duplicate documents by SimHash, with candidates from the Golay code.

Fingerprints of 64 bits are cut into three segments. If two of them differ in at most two bits, one segment
is equal in both (three segments, two errors), and the next one differs in two bits at most. For that one
the perfect Golay code of 23 bits gives keys that tolerate errors: all codewords within four bits of the
segment, of which there are one or six. Two segments at distance two have a word between them that lies
within three bits of some codeword, and so within four of it both; they share a key. Fingerprints that share
an equal segment and a codeword are then compared in full.

Equal fingerprints take part once. Within a group of candidates, links are found through the words one bit
away, which two fingerprints share exactly if they differ in two bits or fewer. So work and links grow with
the size of a group, not with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from trendlens.llm.texts import Texts, annotate, mixed, signed
from trendlens.operators.components import connected_components
from trendlens.session import work_dir

SHINGLE_WORDS = 3
SEED = 42
SEGMENTS = (22, 21, 21)
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011
#: Words one bit away that are held at once.
HELD = 1 << 22


def fingerprints(docs: DataFrame, into: str = "fingerprint", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the SimHash of each ``text`` as a long.

    It takes the XXH64 of each run of three words in ASCII lower case, repeats included, and sets the bits
    that more than half of them have. Fewer words make one run; a null text or one without words gives 0.
    """

    def fingerprint(texts: Texts, rows: pa.RecordBatch) -> pa.Array:
        hashes, counts = [], []
        for text in texts.each():
            words = text.lower().split()
            runs = zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False) if len(words) > SHINGLE_WORDS else [words] if words else []
            found = [xxhash.xxh64_intdigest(b" ".join(x), SEED) for x in runs]
            hashes += found
            counts.append(len(found))
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ends = np.cumsum(counts)
        most = [2 * bits[end - n : end].sum(axis=0, dtype=np.int64) > n for n, end in zip(counts, ends, strict=True)]
        packed = np.packbits(np.array(most, bool).reshape(-1, 64), axis=1, bitorder="little")
        return pa.array(np.ascontiguousarray(packed).view("<i8").ravel())

    return annotate(docs, into, LongType(), fingerprint, drop=drop)


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 12 upper bits, and by remainder the error patterns of up to 4 bits (6 or fewer, then -1)."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    upper = np.array([remainder(x << 11) for x in range(1 << 12)])
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            word = sum(1 << x for x in places)
            errors[upper[word >> 11] ^ (word & 0x7FF)].append(word)
    return upper, np.array([x + [-1] * (6 - len(x)) for x in errors])


def golay_keys(segments: np.ndarray) -> np.ndarray:
    """The numbers of the codewords within 4 bits of each 23-bit word; six columns, -1 where there are fewer."""
    upper, errors = _golay()
    pattern = errors[upper[segments >> 11] ^ (segments & 0x7FF)]
    return np.where(pattern < 0, -1, (segments[:, None] ^ pattern) >> 11)


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place in ``prints`` and key; any two fingerprints within two bits share a key."""
    shifts = np.cumsum((0, *SEGMENTS[:-1]))
    parts = [(prints >> np.uint64(s)).astype(np.int64) & ((1 << width) - 1) for s, width in zip(shifts.tolist(), SEGMENTS, strict=True)]
    places, keys = [], []
    for i, part in enumerate(parts):
        near = golay_keys(parts[(i + 1) % 3])
        place, column = np.nonzero(near >= 0)
        places.append(place)
        keys.append((i << 60) | (part[place] << 12) | near[place, column])
    return np.concatenate(places), np.concatenate(keys)


def _links(keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Pairs that link all fingerprints within two bits of one another under the same key; keys are sorted."""
    same = keys[1:] == keys[:-1]
    shared = np.append(same, False) | np.append(False, same)
    keys, prints = keys[shared], prints[shared]
    salt, found = mixed(keys.view(np.uint64)), [np.zeros((0, 2), np.uint64)]
    steps = [np.uint64(0), *(np.uint64(1 << b) for b in range(64))]
    passes = 1 + len(keys) * len(steps) // HELD
    for turn in range(passes):
        words, owners = [], []
        for step in steps:
            word = mixed((prints ^ step) + salt)
            mine = np.flatnonzero(word % np.uint64(passes) == turn)
            words.append(word[mine])
            owners.append(mine)
        words, owners = np.concatenate(words), np.concatenate(owners)
        order = np.argsort(words, kind="stable")
        words, owners = words[order], prints[owners[order]]
        pairs = np.stack([owners[:-1], owners[1:]], axis=1)[words[1:] == words[:-1]]
        differ = np.bitwise_count(pairs[:, 0] ^ pairs[:, 1])
        found.append(np.unique(np.sort(pairs[(differ > 0) & (differ <= 2)], axis=1), axis=0))
    return np.concatenate(found)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``u``, ``v`` that join all distinct values of ``fingerprint`` within two bits of one another."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            places, keys = candidate_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[places])], names=["key", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def linked(upto: int) -> pa.RecordBatch:
            pairs = signed(_links(keys[:upto], values[:upto].view(np.uint64)))
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["u", "v"])

        for batch in batches:
            keys, values = np.append(keys, batch.column("key").to_numpy()), np.append(values, batch.column("fingerprint").to_numpy())
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole >= 100_000:  # the last key may go on in the next batch
                yield linked(whole)
                keys, values = keys[whole:], values[whole:]
        yield linked(len(keys))

    keyed = prints.select("fingerprint").distinct().mapInArrow(expand, "key long, fingerprint long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "u long, v long").distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` and ``component_id``, the least id of its group.

    Documents are in a group if steps of two differing bits or fewer lead from one to the other. Rows with the
    same id count as one document each; a group without any id has a null ``component_id``.
    """
    work_dir(docs.sparkSession)
    prints = fingerprints(docs.select("doc_id", "text"), drop=("text",)).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    roots = connected_components(link_fingerprints(distinct))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")).checkpoint()
    named = rooted.join(least, "root").select("fingerprint", "component_id").checkpoint()
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Drop all near copies but the one with the least ``doc_id``; documents without an id stay."""
    copies = near_copies(docs).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
