"""Token sequences of a fixed length from whole documents, packed online with best fit.

Documents are tokenised where they lie. Only one longer than a sequence is cut, so that all its pieces but
the first fill a sequence each. The pieces then go through bounded-space best fit: a task keeps a fixed
number of open sequences, found by their free space in a bitset; a piece goes where it leaves the least
space, and when too many are open the fullest one closes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from trendlens.llm.texts import Texts, annotate

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 4096
END_ID = 2

#: How the vocabulary's texts are split before merging; given with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def tokenize(docs: DataFrame, ranks_file: str, end_id: int = END_ID, into: str = "ids", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the token ids of each ``text`` and a final ``end_id`` as little-endian unsigned 32-bit numbers.

    ``ranks_file`` is a vocabulary of byte strings and their ranks, read on the driver. A null text is empty.
    """
    with open(ranks_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(texts: Texts, rows: pa.RecordBatch) -> pa.Array:
        encoder = _encoder(shared.value)
        return pa.array([np.array([*encoder.encode_ordinary(x.decode()), end_id], "<u4").tobytes() for x in texts.each()], pa.binary())

    return annotate(docs, into, BinaryType(), encode, drop=drop)


def cut(tokenized: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of at most ``size`` tokens: ``piece``, ``start`` and ``length``, with its own ``ids``."""
    tokens = (F.length("ids") / 4).cast("long")
    first = (tokens - 1) % size + 1
    pieces = tokenized.withColumn("__first", first).withColumn("piece", F.explode(F.sequence(F.lit(0), ((tokens - first) / size).cast("int"))))
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.col("__first") + (F.col("piece") - 1) * size).cast("long")
    length = F.when(F.col("piece") == 0, F.col("__first")).otherwise(F.lit(size)).cast("long")
    return (
        pieces.withColumns({"start": start, "length": length})
        .withColumn("ids", F.substring(F.col("ids"), (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")))
        .drop("__first")
    )


class OpenSequences:
    """The open sequences of one task, by free space; bit f of ``spaces`` is set if one has f tokens free."""

    def __init__(self, size: int, most: int) -> None:
        self.size, self.most = size, most
        self.spaces, self.by_space, self.open, self.made = 0, [[] for _ in range(size + 1)], 0, 0

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes to, and its offset there."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence, self.made = self.size, self.made, self.made + 1
        left = space - length
        if left:
            if self.open == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.size - space


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, a ``piece`` and a ``length`` of 1 to ``size``.

    Tasks pack apart from one another; their order of pieces is fixed, so that a repeated task gives the same
    sequences. Equal rows are packed as often as they occur.
    """
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(size, open_sequences), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([sequences.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])], names=schema.names)

    return pieces.repartition("doc_id", "piece").sortWithinPartitions("doc_id", "piece", "length").mapInArrow(run, schema)
