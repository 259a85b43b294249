"""Repeated byte strings of a corpus, from a sparse suffix array.

Every string of ``length`` bytes holds a 32-byte anchor that its content alone chooses, so equal
strings share it. Only the suffixes that start at anchors are sorted. Splitters from a sample
range-partition them by their leading token, the first eight bytes; each bucket sorts its
suffixes by one key after another. Equal suffixes have equal leading tokens and never lie on
two sides of a boundary.

A run of neighbouring strings with the same anchor is compared as one. Only where suffixes agree
on the anchor but not on the whole run are its strings compared one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import mix, rolling, some_documents, texts
from tillroll.llm.exchange import answered, earlier, grouped, least_docs, looked_up, order_keys, packed, together, unpacked

U64 = np.uint64
ANCHOR = 32
LAST = np.iinfo(np.int64).max


@dataclass
class Runs:
    """The runs of strings that share an anchor: first start, number, text, and as sort keys the
    leading token, the anchor and the whole run."""

    start: np.ndarray
    n: np.ndarray
    text: np.ndarray
    token: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray


def sliding_min(values: np.ndarray, k: int) -> np.ndarray:
    span = 1
    size = len(values) - k + 1
    while span * 2 <= k:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:size], values[k - span : k - span + size])


def starts_of(offsets: np.ndarray, length: int) -> np.ndarray:
    """Where a string of ``length`` bytes fits into its text."""
    n = np.maximum(np.diff(offsets) - length + 1, 0)
    return np.repeat(offsets[:-1] - np.cumsum(n) + n, n) + np.arange(n.sum())


def anchored(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    none = np.zeros(0, np.int64)
    start = starts_of(offsets, length)
    if not len(start):
        return Runs(none, none, none, *[np.zeros(0, U64)] * 3)
    wide = data.astype(U64) + U64(1)
    hashes = rolling(wide, ANCHOR)
    bits = U64(len(hashes).bit_length())
    low = sliding_min((hashes >> bits << bits) | np.arange(len(hashes), dtype=U64), length - ANCHOR + 1)
    at = (low & ((U64(1) << bits) - U64(1))).astype(np.int64)[start]
    text = np.searchsorted(offsets, start, "right") - 1
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])])
    n = np.diff(np.r_[new, len(start)])
    start, at, text = start[new], at[new], text[new]
    # Three pieces of half a string or more cover the longest run.
    size = n + length - 1
    piece = -(-(2 * length - ANCHOR) // 3)
    parts = rolling(wide, piece)
    whole = mix(parts[start] + mix(parts[start + (size - piece) // 2] + mix(parts[start + size - piece] + size.astype(U64))))
    token = np.zeros(len(at), U64)
    for i in range(8):
        token = token << U64(8) | data[at + i].astype(U64)
    return Runs(start, n, text, token, hashes[at], whole)


def splitters(docs: DataFrame, length: int, buckets: int, sample: int = 500) -> np.ndarray:
    """Boundaries between buckets: quantiles of the leading tokens in ``sample`` documents."""
    some = some_documents(docs.select("doc_id", "text"), sample).select("text").toArrow()
    if not len(some):
        return np.zeros(0, U64)
    tokens = np.unique(anchored(*texts(some["text"].combine_chunks()), length).token)
    return tokens[np.linspace(0, len(tokens), buckets + 1).astype(int)[1:-1]] if len(tokens) > buckets else tokens


def without_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text):
    ``kept`` are the bytes of the text in no string of ``length`` bytes that also starts earlier,
    in a document with a smaller doc_id or before in the same one. ``n_spans`` counts the
    removed runs.

    Strings are judged on the texts as given and lie within one document. Rows with the same
    doc_id, or without one, don't take bytes from each other; documents without a doc_id come
    last. A null text has no bytes. ``length`` must be 64 or more.
    """
    rows, buckets = grouped(docs)
    cuts = splitters(rows, length, buckets)

    def suffixes(table: pa.Table) -> pa.Table:
        data, offsets = texts(table["text"].combine_chunks())
        runs = anchored(data, offsets, length)
        docs = order_keys(table)[runs.text]
        order = np.lexsort((docs, runs.whole))
        order = order[np.flatnonzero(np.r_[True, runs.whole[order][1:] != runs.whole[order][:-1]])] if len(order) else order
        bucket = np.searchsorted(cuts, runs.token[order], "right")
        return packed(table["g"][0].as_py(), buckets, runs.whole[order], {"anchors": runs.anchor[order], "docs": docs[order]}, bucket)

    def compare(arrays: dict, row: np.ndarray) -> tuple[np.ndarray, dict]:
        order = np.lexsort((arrays["docs"], arrays["keys"], arrays["anchors"]))
        anchor, whole, docs = (arrays[x][order] for x in ("anchors", "keys", "docs"))
        first = np.r_[True, whole[1:] != whole[:-1]]
        least = docs[np.flatnonzero(first)[np.cumsum(first) - 1]]
        group = np.cumsum(np.r_[True, anchor[1:] != anchor[:-1]]) - 1
        unlike = np.bincount(group, first)[group] > 1
        out = np.where(least < docs, least, np.where(unlike, LAST, -1))
        back = np.empty(len(out), np.int64)
        back[order] = out
        which = np.flatnonzero(back >= 0)
        return which, {"docs": back[which]}

    def single(table: pa.Table, found: pa.Table) -> pa.Table:
        data, offsets = texts(table["text"].combine_chunks())
        runs = anchored(data, offsets, length)
        far, _ = unpacked(found, {"keys": U64, "docs": np.int64})
        some = np.isin(runs.whole, far["keys"][far["docs"] == LAST])
        start, n, text = runs.start[some], runs.n[some], runs.text[some]
        at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        hashes = rolling(data.astype(U64) + U64(1), length)[at] if len(at) else np.zeros(0, U64)
        keys, least, _ = least_docs(hashes, order_keys(table)[np.repeat(text, n)])
        return packed(found["g"][0].as_py() if len(found) else table["g"][0].as_py(), buckets, keys, {"docs": least})

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        data, offsets = texts(table["text"].combine_chunks())
        runs, docs = anchored(data, offsets, length), order_keys(table)
        gone = np.zeros(len(data) + 1, np.int64)
        if len(runs.start):
            far, row = unpacked(found, {"keys": U64, "docs": np.int64})
            one = found["single"].to_numpy().astype(bool)[row] if len(found) else np.zeros(0, bool)
            # Strings are equal only if their anchors are: others need no look at single ones.
            _, back, count = np.unique(runs.anchor, return_inverse=True, return_counts=True)
            some = (count > 1)[back] | np.isin(runs.whole, far["keys"][~one & (far["docs"] == LAST)])
            start, n, text = runs.start[some], runs.n[some], np.repeat(runs.text[some], runs.n[some])
            start = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            own = docs[text]
            hashes = rolling(data.astype(U64) + U64(1), length)[start]
            order = np.argsort(hashes, kind="stable")
            sorted_text, new = text[order], np.r_[True, hashes[order][1:] != hashes[order][:-1]]
            new = new[: len(start)]
            heads = np.flatnonzero(new)
            least = np.minimum(np.minimum.reduceat(own[order], heads) if len(heads) else own, looked_up(far["keys"][one], far["docs"][one], hashes[order][heads], LAST))
            before = np.empty(len(start), bool)
            again = np.r_[False, ~new[1:] & (sorted_text[1:] == sorted_text[:-1])][: len(start)]
            before[order] = (least[np.cumsum(new) - 1] < own[order]) | again
            run = looked_up(far["keys"][~one], far["docs"][~one], runs.whole, LAST)
            whole = run < docs[runs.text]
            n = runs.n[whole]
            at = np.r_[start[before], np.repeat(runs.start[whole] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            np.add.at(gone, at, 1)
            np.add.at(gone, at + length, -1)
        gone = np.cumsum(gone)[:-1] > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[1:-1][offsets[1:-1] < len(data)]
        begins[inner] = gone[inner]
        total = lambda x: np.diff(np.r_[0, np.cumsum(x)][offsets]).astype(np.int64)
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(offsets), "n_removed": total(gone), "n_spans": total(begins), "kept": pa.array(kept, pa.binary())})

    sorted_rows = rows.groupBy("g").applyInArrow(suffixes, "bucket int, g int, keys binary, anchors binary, docs binary")
    runs = answered(sorted_rows, {"keys": U64, "anchors": U64, "docs": np.int64}, compare, ["docs"])
    strings = together(rows, runs, single, "bucket int, g int, keys binary, docs binary")
    found = answered(strings, {"keys": U64, "docs": np.int64}, earlier, ["docs"])
    both = runs.withColumn("single", F.lit(0)).union(found.withColumn("single", F.lit(1)))
    return together(rows, both, remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
