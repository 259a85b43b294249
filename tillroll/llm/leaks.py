"""Benchmark items inside training documents, by size-partitioned MinHash containment search.

A short item is a tiny part of a long document, too small for MinHash to notice. So items are
partitioned by size, and for each size documents are cut into overlapping windows of four
times that size at most: a passage with the item then makes up a fixed share of some window,
and one of the hash functions finds it all but surely. What it finds is compared exactly. Items
with fewer words than a shingle are looked up as they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import mix, owner, passed_on, pieces, rest, rolling, texts, word_hashes, words
from tillroll.session import run_dir

U64 = np.uint64
#: Hash functions. A window with the fifth part of its shingles from an item is missed once in 1,200.
HASHES = 32
#: Items are looked for in blocks of about this many bytes of text, each sent to all tasks.
BLOCK_BYTES = 16_000_000
#: Items with fewer words are found only where they are the whole text.
SHORTEST = 3
_TIMES = np.random.default_rng(9).integers(1, 1 << 62, HASHES).astype(U64) * U64(2) + U64(1)


def shingles(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``k``-word shingles of each text, in order, and the n + 1 bounds between
    the texts. Case does not count. A text with fewer words is one shingle, one without words
    has none."""
    data, offsets = texts(pc.utf8_lower(column))
    starts, ends, first = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    size = np.diff(first)
    n = np.where(size < k, size > 0, size - k + 1)
    bounds = np.r_[0, np.cumsum(n)]
    out = np.zeros(bounds[-1], U64)
    own = owner(bounds)
    at = first[own] + np.arange(len(out)) - bounds[own]
    for length in range(1, k + 1):
        which = (size[own] >= k) if length == k else (size[own] == length)
        if which.any():
            out[which] = rolling(hashes, length)[at[which]] ^ U64(k - length)
    return out, bounds


def short_windows(column: pa.Array, size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row of each text, equal to the shingle of a text with
    just these words, and the text of each."""
    data, offsets = texts(pc.utf8_lower(column))
    starts, ends, first = words(data, offsets)
    own = owner(first)
    found = rolling(word_hashes(data, starts, ends), size) ^ U64(k - size)
    inside = own[: len(found)] == own[size - 1 :]
    return found[inside], own[: len(found)][inside]


class Items:
    """A block of benchmark items, ready to be looked for."""

    def __init__(self, ids: list, column: pa.Array, k: int) -> None:
        found, bounds = shingles(column, k)
        parts = [np.unique(found[a:b]) for a, b in zip(bounds, bounds[1:])]
        kept = [i for i, x in enumerate(parts) if len(x)]
        self.ids, self.parts = [ids[i] for i in kept], [parts[i] for i in kept]
        #: Items shorter than a shingle, by their number of words.
        self.short: dict[int, dict[int, list[int]]] = {}
        sizes = np.diff(words(*texts(pc.utf8_lower(column)))[2])
        for at, i in enumerate(kept):
            if SHORTEST <= sizes[i] < k:
                self.short.setdefault(int(sizes[i]), {}).setdefault(int(self.parts[at][0]), []).append(at)
        self.levels = {}
        size = np.array([int(len(x)).bit_length() for x in self.parts], int)
        for level in sorted(set(size.tolist())):
            which = np.flatnonzero(size == level)
            low = np.stack([[_minhash(self.parts[i], h).min() for i in which] for h in range(HASHES)])
            order = low.argsort(1, kind="stable")
            self.levels[level] = (np.take_along_axis(low, order, 1), which[order])


def _minhash(values: np.ndarray, h: int) -> np.ndarray:
    return (values * _TIMES[h] >> U64(32)).astype(np.uint32)


def candidates(items: Items, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Distinct (text, item) pairs of which a window and the item share a MinHash value."""
    pairs = [np.zeros((0, 2), int)]
    blocks = {}
    for level in items.levels:  # blocks of 2 ** level shingles; a window is two of them
        n = -(-np.diff(bounds) // (1 << level))
        at = np.r_[0, np.cumsum(n)]
        own = owner(at)
        blocks[level] = bounds[own] + ((np.arange(at[-1]) - at[own]) << level), own
    for h in range(HASHES if len(found) else 0):
        low = _minhash(found, h)
        for level, (keys, which) in items.levels.items():
            starts, own = blocks[level]
            window = np.minimum.reduceat(low, starts)
            same = own[1:] == own[:-1]
            window[:-1][same] = np.minimum(window[:-1], window[1:])[same]
            at = np.searchsorted(keys[h], window)
            end = np.searchsorted(keys[h], window, "right")
            for i in np.flatnonzero(end > at):
                pairs.append(np.stack([np.full(end[i] - at[i], own[i]), which[h, at[i] : end[i]]], 1))
    return np.unique(np.concatenate(pairs), axis=0)


def _search(docs: DataFrame, items: Items, k: int, least: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found, bounds = shingles(batch["text"], k)
            rows: list[list[dict]] = [[] for _ in range(len(batch))]
            for text, item in candidates(items, found, bounds).tolist():
                part = items.parts[item]
                share = float(np.isin(part, found[bounds[text] : bounds[text + 1]]).mean())
                if share >= least:
                    rows[text].append({"item_id": items.ids[item], "containment": share})
            for size, wanted in items.short.items():
                values, own = short_windows(batch["text"], size, k)
                which = np.isin(values, np.array(list(wanted), U64))
                for text, value in sorted(set(zip(own[which].tolist(), values[which].tolist()))):
                    known = {x["item_id"] for x in rows[text]}
                    rows[text] += [{"item_id": items.ids[i], "containment": 1.0} for i in wanted[value] if items.ids[i] not in known]
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
            yield pa.RecordBatch.from_pydict(rest(batch, "text") | {"found": pa.array(rows, kind)})

    return docs.mapInArrow(run, passed_on(docs, "text", "found array<struct<item_id: long, containment: double>>"))


def benchmark_items(benchmark: DataFrame, k: int = 5) -> Iterator[Items]:
    """The rows of ``benchmark`` (item_id, text) in blocks of about BLOCK_BYTES. Items without
    text or words are left out."""
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / BLOCK_BYTES))
    for i in range(n):
        block = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).toArrow()
        yield Items(block["item_id"].to_pylist(), block["text"].combine_chunks(), k)


def leaks(docs: DataFrame, benchmark: DataFrame, k: int = 5, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) for every document with at least ``least`` of the distinct
    ``k``-word shingles of an item. Items of three words or more, but fewer than ``k``, are found
    wherever a document has all of them in a row, shorter ones only in equal texts. Repeated
    rows of ``docs`` repeat their result; documents without leaks, with null texts too, have no
    row. Each block of items is searched for and let go before the next."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    folder = run_dir(docs.sparkSession, "leaks")
    for i, items in enumerate(benchmark_items(benchmark, k)):
        _search(docs, items, k, least).select("doc_id", F.inline("found")).write.parquet(f"{folder}/block={i}")
    return docs.sparkSession.read.parquet(folder).drop("block")


def without_leaks(docs: DataFrame, benchmark: DataFrame, k: int = 5, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, with all their columns."""
    columns = docs.columns
    for items in benchmark_items(benchmark, k):
        rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
        docs = _search(rows, items, k, least).where(F.size("found") == 0).select("row.*").select(columns)
    return docs
