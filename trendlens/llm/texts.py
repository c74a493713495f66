"""Whole texts as numpy byte arrays inside Arrow tasks: words, hashes and row-wise results.

Spark partitions the rows; the helpers here only turn the texts of one Arrow batch into flat arrays, so
that per-word work runs in numpy instead of a Python loop. A null text counts as an empty one.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, lru_cache
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from trendlens.session import new_work_path

#: Bytes of text that are turned into arrays at once; a longer document is taken alone.
CHUNK_BYTES = 1 << 18

#: Session setting that deletes the shuffle files of a query at its end.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Where :func:`written` put the tables that are still in use.
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_ODD = 0x9E3779B97F4A7C15
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: By byte: part of a word that ends at ASCII white space.
NOT_SPACE = ~_SPACES
#: By byte: letter or digit of ASCII, or part of any character beyond it.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 0x80 else True for b in range(256)])
#: By byte: the same byte with A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, base, np.uint64) for base in (_ODD, pow(_ODD, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Spans:
    """64-bit hashes of any spans of one sequence, each from two running sums."""

    def __init__(self, values: np.ndarray) -> None:
        up, self._down = _powers(1 << max(18, len(values).bit_length()))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def rolling(self, length: int) -> np.ndarray:
        """Of the span of ``length`` at each place that has one."""
        n = max(0, len(self._sums) - length)
        return mixed((self._sums[length:] - self._sums[:n]) * self._down[:n] + np.uint64(length))


@dataclass
class Texts:
    """Some texts of a batch: their bytes one after another and where each text begins and ends."""

    data: np.ndarray
    offsets: np.ndarray
    rows: slice

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def each(self) -> Iterator[bytes]:
        whole = self.data.tobytes()
        return (whole[a:b] for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True))

    def words(self, part: np.ndarray, lower: bool = False) -> Words:
        """Runs of bytes for which ``part`` holds; a run never crosses texts."""
        data = LOWER[self.data] if lower else self.data
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = part[data]
        full = self.offsets[:-1][np.diff(self.offsets) > 0]
        first = inside[1:-1] & ~inside[:-2]
        first[full] = inside[1:-1][full]
        last = inside[1:-1] & ~inside[2:]
        ends = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        last[ends] = inside[1:-1][ends]
        starts = np.flatnonzero(first)
        return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Words of some texts; those of text i are ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def text(self) -> np.ndarray:
        """Of each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def left(self) -> np.ndarray:
        """Of each word, how many words its text has from there on."""
        return self.offsets[self.text + 1] - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        return Spans(_BYTE_VALUES[self.data]).hashes(self.starts, self.ends)


def byte_spans(texts: Texts) -> Spans:
    return Spans(_BYTE_VALUES[texts.data])


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a column in order, cut between texts so that a chunk has about ``size`` bytes."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        high = min(high, len(column))
        yield Texts(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], slice(low, high))
        low = high


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets; 0 where there is nothing."""
    sums = np.zeros(len(values) + 1, np.result_type(values.dtype, np.int64) if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def lists(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def annotate(
    df: DataFrame,
    into: str,
    kind: DataType,
    function: Callable[[Texts, pa.RecordBatch], pa.Array],
    text: str = "text",
    drop: Iterable[str] = (),
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add column ``into`` with what ``function`` returns for each text; an earlier column of that name goes.

    ``function`` gets some texts and the rows they come from. Rows keep their other columns, but for those
    named in ``drop``; no row is added, lost or moved to another task.
    """
    gone = {x.lower() for x in (into, *drop)}
    place = [x.lower() for x in df.columns].index(text.lower())
    kept = [i for i, x in enumerate(df.columns) if x.lower() not in gone]
    schema = StructType([*(df.schema[i] for i in kept), StructField(into, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(place), size):
                rows = batch.slice(texts.rows.start, len(texts))
                made = function(texts, rows)
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in kept), made], names=schema.names)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def scan(df: DataFrame, schema: str, function: Callable[[Texts, pa.RecordBatch], list[np.ndarray]], text: str = "text", size: int = CHUNK_BYTES) -> DataFrame:
    """New rows of numbers (int, long or float), any number for each text, from the columns that ``function`` returns."""
    place = df.columns.index(text)
    fields = [x.split() for x in schema.split(",")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "float": pa.float32()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(place), size):
                made = function(texts, batch.slice(texts.rows.start, len(texts)))
                arrays = [pa.array(x, kinds[kind]) for x, (_, kind) in zip(made, fields, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])

    return df.mapInArrow(run, schema)


def compressed(df: DataFrame, into: str = "packed", text: str = "text") -> DataFrame:
    """Put compressed texts into column ``into`` in place of ``text``, for joins that move whole texts."""
    compress = lambda texts, rows: pa.array([zstandard.compress(x) for x in texts.each()], pa.binary())
    return annotate(df, into, BinaryType(), compress, text=text, drop=(text,))


def stored(column: pa.Array) -> Iterator[Texts]:
    """The texts of a column, which can hold plain or compressed ones."""
    if not pa.types.is_binary(column.type):
        yield from chunks(column)
        return
    for packed in chunks(column, CHUNK_BYTES // 4):
        yield from chunks(pa.array([zstandard.decompress(x) for x in packed.each()], pa.binary()))


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps; it does so when the driver's JVM collects garbage.

    Queries made under :func:`shuffles_deleted` need no such call.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in here delete their shuffle files as soon as they end, so each should run only once."""
    before = spark.conf.get(DELETE_SHUFFLES, "false")
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder, which cuts its lineage.

    Unlike a checkpoint it is compressed, and Spark knows its size when it plans joins, so it broadcasts small ones.
    """
    path = new_work_path(df.sparkSession, name)
    with shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    return table


def bucketed(parts: Iterable[DataFrame], name: str, column: str, buckets: int) -> DataFrame:
    """Like :func:`written`, but one table of several parts, each made after the one before it, in buckets by ``column``.

    Joins by this column don't move the table again, if they put the other side into as many partitions.
    """
    spark = SparkSession.active()
    path = new_work_path(spark, name)
    entry = f"trendlens_{path.rsplit('-', 1)[-1]}"
    for part in parts:
        with shuffles_deleted(spark):
            part.repartition(buckets, column).write.format("parquet").bucketBy(buckets, column).option("path", path).mode("append").saveAsTable(entry)
    table = spark.table(entry)
    spark.sql(f"DROP TABLE {entry}")  # only the name; the files stay
    _PATHS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`written` returned, once no later step reads them."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_PATHS.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def rising(hashes: np.ndarray) -> np.ndarray:
    """The places of hashes in rising order of their first bits, which numpy finds much faster than the full order.

    The other bits hold the place while sorting, so equal hashes can rarely have another one between them.
    """
    places = np.uint64((1 << len(hashes).bit_length()) - 1)
    return (np.sort((hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)) & places).astype(np.int64)


def signed(hashes: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's longs."""
    return hashes.view(np.int64)
