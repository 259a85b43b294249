"""Array arithmetic over batches of texts, shared by the corpus operators.

Operators that look at every word or byte of a corpus work on whole Arrow batches: the
texts of a batch are one byte array, and words, windows and hashes are numpy arrays over
it. What they send to other tasks is *dealt*: one row per batch and target partition
carries all its entries in array columns, so Spark moves a few thousand rows instead of
one per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)
#: Texts are handled in pieces of about this many bytes (or one longer text at a time).
PIECE_BYTES = 2_000_000
#: Order key of rows without a doc_id: they come after all others.
LAST_KEY = (1 << 63) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_rng = np.random.default_rng(20)
_PLACES = _rng.integers(0, 1 << 63, 1 << 16, dtype=np.int64).astype(U64) * U64(2) + U64(1)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as (key, mark, doc_id, text): key orders documents, and mark tells apart
    rows that share a doc_id but not the text. Null texts become empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_KEY)).alias("key"),
        F.hash(text).alias("mark"),
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
    )


def some_documents(docs: DataFrame, n: int) -> DataFrame:
    """About ``n`` rows of ``docs`` that a hash of their doc_id chooses, ``n`` at most. The hashes
    are ranked first, so whole texts are read for the chosen rows only."""
    order = F.xxhash64("doc_id")
    last = docs.select(order.alias("h")).orderBy("h").limit(n).agg(F.max("h")).first()[0]
    return docs.where(order <= F.lit(last)).limit(n)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, one after another, and the n + 1 offsets into them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most ``size`` bytes of the column, or one row."""
    for batch in batches:
        ends = texts(batch[column])[1][1:]
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def rest(batch: pa.RecordBatch, *without: str) -> dict[str, pa.Array]:
    """The columns of a batch but for some, for use in a new one."""
    return {name: batch[name] for name in batch.schema.names if name not in without}


def passed_on(df: DataFrame, without: str, more: str) -> StructType:
    """The schema of ``df`` without one column, and ``more`` (as DDL) after it."""
    return StructType([field for field in df.schema if field.name != without] + StructType.fromDDL(more).fields)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (the finalizer of MurmurHash3)."""
    h = h ^ (h >> U64(33))
    h *= U64(0xFF51AFD7ED558CCD)
    h ^= h >> U64(33)
    h *= U64(0xC4CEB9FE1A85EC53)
    h ^= h >> U64(33)
    return h


def rolling(values: np.ndarray, k: int) -> np.ndarray:
    """A hash of every k consecutive values (uint64), in about 2 log2(k) array passes."""
    if len(values) < k:
        return np.zeros(0, U64)
    out, size, block, span, power = None, 0, values, 1, int(BASE)
    left = k
    while True:
        if left & 1:
            if out is None:
                out = block
            else:
                n = len(values) - size - span + 1
                out = out[:n] * U64(power) + block[size : size + n]
            size += span
        left >>= 1
        if not left:
            return mix(out)
        block = block[:-span] * U64(power) + block[span:]
        span, power = span * 2, power * power % (1 << 64)


def words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data`` and the first word of each text (n + 1
    entries). ``space`` flags the byte values that separate words; a word never crosses
    from one text into the next."""
    gap = space[data]
    inside = ~gap
    first = inside.copy()
    first[1:] &= gap[:-1]
    last = inside.copy()
    last[:-1] &= gap[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, U64)
    lengths = ends - starts
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts[1:]], np.diff(np.r_[0, starts[1:], len(data)]))
    value = (data.astype(U64) + U64(1)) * _PLACES[place & 0xFFFF]
    if lengths.max() > 0xFFFF:
        value *= ((place >> 16) * 2 + 1).astype(U64)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    value[np.cumsum(inside[:-1]) == 0] = 0
    return mix(np.add.reduceat(value, starts) + lengths.astype(U64) * BASE)


def owner(bounds: np.ndarray) -> np.ndarray:
    """The index of the text that each entry belongs to, from n + 1 bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def deal(bucket: np.ndarray, n: int, text: np.ndarray, keys: dict[str, np.ndarray], entries: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket in use. ``entries`` go out as arrays, in their order. ``text`` is
    the text of each entry (ascending); ``keys`` hold one value per text and are sent once
    for each text and bucket, with the number of its entries in ``n``."""
    order = np.argsort(bucket.astype(np.uint16) if n < 65536 else bucket, kind="stable")
    bucket, text = bucket[order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    used, at = np.unique(bucket, return_index=True)
    bounds = pa.array(np.r_[at, len(order)].astype(np.int32))
    head_bounds = pa.array(np.searchsorted(heads, np.r_[at, len(order)]).astype(np.int32))
    columns = {"bucket": pa.array(used.astype(np.int32))}
    for name, values in keys.items():
        columns[name] = pa.ListArray.from_arrays(head_bounds, pa.array(values[text[heads]]))
    columns["n"] = pa.ListArray.from_arrays(head_bounds, pa.array(np.diff(np.r_[heads, len(order)]).astype(np.int32)))
    for name, values in entries.items():
        columns[name] = pa.ListArray.from_arrays(bounds, pa.array(values[order]))
    return pa.RecordBatch.from_pydict(columns)


def gather(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """All dealt entries that reached a task, as one array for each column. Keys are given
    for each text again; ``text`` numbers them for the entries."""
    parts: dict[str, list[np.ndarray]] = {}
    for batch in batches:
        for name, column in zip(batch.schema.names, batch.columns, strict=True):
            if name != "bucket":
                parts.setdefault(name, []).append(column.flatten().to_numpy(zero_copy_only=False))
            else:
                parts.setdefault(name, []).append(column.to_numpy(zero_copy_only=False))
    out = {name: np.concatenate(values) for name, values in parts.items()}
    if out:
        out["text"] = np.repeat(np.arange(len(out["n"])), out["n"])
    return out


def per_text(text: np.ndarray, keys: dict[str, np.ndarray], entries: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per text (ascending in ``text``) with its keys and arrays of its entries."""
    new = np.ones(len(text), bool)
    new[1:] = text[1:] != text[:-1]
    heads = np.flatnonzero(new)
    bounds = pa.array(np.r_[heads, len(text)].astype(np.int32))
    columns = {name: pa.array(values[text[heads]]) for name, values in keys.items()}
    columns |= {name: pa.ListArray.from_arrays(bounds, pa.array(values)) for name, values in entries.items()}
    return pa.RecordBatch.from_pydict(columns)
