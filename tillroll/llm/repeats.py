"""Long passages that repeat between documents, found with fixed-block anchors.

Every document is cut into non-overlapping blocks of half a window, so each window holds a
whole block of whatever document it also stands in. These blocks are the index; every rolling
run of as many words probes it. Hits extend to the exact windows around them, and a window
belongs to the smallest doc_id that has it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.columns import owner, rolling, texts, word_hashes, words
from tillroll.llm.exchange import answered, earlier, grouped, least_docs, looked_up, order_keys, packed, together, unpacked

U64 = np.uint64


def _runs(hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of k words within one text starts, and its hash."""
    found = rolling(hashes, k)
    own = owner(first)
    at = np.arange(len(found))
    at = at[own[at] == own[at + k - 1]] if len(found) else at
    return at, found[at]


def _words(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = texts(table["text"].combine_chunks())
    starts, ends, first = words(data, offsets)
    return data, starts, ends, first, word_hashes(data, starts, ends)


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs`` (doc_id, text): ``kept`` is
    the text, words joined by one space, without the words in any run of ``window`` words that
    also stands in a document with a smaller doc_id.

    Runs are judged on the texts as given. Words are what lies between ASCII white space. Rows
    with the same doc_id, or without one, don't take words from each other; documents without
    a doc_id come last. A null text has no words.
    """
    half = window // 2
    rows, buckets = grouped(docs)

    def probe(table: pa.Table) -> pa.Table:
        _, _, _, first, hashes = _words(table)
        at, runs = _runs(hashes, first, half)
        own = owner(first)
        runs = runs % U64(buckets << 32)
        block = (at - first[own[at]]) % half == 0
        keys, _, several = least_docs(runs, order_keys(table)[own[at]])
        flags = np.isin(keys, runs[block]).astype(np.uint8) + np.uint8(2) * several
        return packed(table["g"][0].as_py(), buckets, keys, {"flags": flags}, short=True)

    def shared(arrays: dict, row: np.ndarray) -> tuple[np.ndarray, dict]:
        _, back, count = np.unique(arrays["keys"], return_inverse=True, return_counts=True)
        block = np.bincount(back, arrays["flags"] & 1) > 0
        several = (count > 1) | (np.bincount(back, arrays["flags"] & 2) > 0)
        return np.flatnonzero((block & several)[back]), {}

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        if not len(table):
            return packed(0, buckets, np.zeros(0, U64), {"docs": np.zeros(0, np.int64)})
        _, _, _, first, hashes = _words(table)
        at, runs = _runs(hashes, first, half)
        found = at[np.isin(runs % U64(buckets << 32), unpacked(hits, {"keys": U64})[0]["keys"])]
        near = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(near, np.maximum(found - (window - half), 0), 1)
        np.add.at(near, found + 1, -1)
        near = np.cumsum(near) > 0
        at, runs = _runs(hashes, first, window)
        some = near[at]
        keys, least, _ = least_docs(runs[some], order_keys(table)[owner(first)[at[some]]])
        return packed(table["g"][0].as_py(), buckets, keys, {"docs": least})

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        data, starts, ends, first, hashes = _words(table)
        at, runs = _runs(hashes, first, window)
        docs = order_keys(table)[owner(first)[at]]
        keys, least, _ = least_docs(runs, docs)
        far, _ = unpacked(found, {"keys": U64, "docs": np.int64})
        least = np.minimum(least, looked_up(far["keys"], far["docs"], keys, np.iinfo(np.int64).max))
        gone = at[least[np.searchsorted(keys, runs)] < docs]
        cover = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(cover, gone, 1)
        np.add.at(cover, gone + window, -1)
        stays = np.cumsum(cover)[:-1] == 0
        text, kept = data.tobytes(), []
        for a, b in zip(first, first[1:]):
            some = np.flatnonzero(stays[a:b]) + a
            kept.append(b" ".join([text[x:y] for x, y in zip(starts[some].tolist(), ends[some].tolist())]).decode())
        n = np.diff(first)
        left = np.diff(np.r_[0, np.cumsum(stays)][first])
        return pa.table({"doc_id": table["doc_id"], "n_words": n.astype(np.int64), "n_removed": (n - left).astype(np.int64), "kept": pa.array(kept, pa.string())})

    probes = rows.groupBy("g").applyInArrow(probe, "bucket int, g int, keys binary, flags binary")
    hits = answered(probes, {"keys": np.uint32, "flags": np.uint8}, shared, [], buckets)
    windows = together(rows, hits, extend, "bucket int, g int, keys binary, docs binary")
    found = answered(windows, {"keys": U64, "docs": np.int64}, earlier, ["docs"])
    return together(rows, found, remove, "doc_id long, n_words long, n_removed long, kept string")
