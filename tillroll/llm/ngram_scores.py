"""How usual a text is for the corpus: stupid-backoff scores from the counts of n-grams.

The counts of all documents lie in tables partitioned by hash. The n-grams of each group of
documents are joined with them, and the scores are summed for each document. A document's own
n-grams don't count for it, so that rare text scores low.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import owner, rolling, texts, word_hashes, words
from tillroll.llm.exchange import grouped, together

U64 = np.uint64
BACKOFF = 0.4
#: Words in the longest n-grams.
LONGEST = 3
#: Bits that are sent of each hash. The bucket tells more of it and has a few million n-grams however
#: large the corpus is, so that about one in 300,000 is taken for another.
KEY = 40
#: Bytes that are sent of each count.
COUNT = 4


def _grams(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A row for each length up to LONGEST with the hash of the n-gram that ends at each word (0
    where the text has too few words before it), and where the texts start."""
    data, offsets = texts(table["text"].combine_chunks())
    starts, ends, first = words(data, offsets)
    out = np.zeros((LONGEST, len(starts)), U64)
    out[0] = word_hashes(data, starts, ends)
    place = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
    for k in range(1, LONGEST):
        out[k, k:] = rolling(out[0], k + 1)
        out[k, place < k] = 0
    return out, first


def _planes(values: np.ndarray, width: int) -> bytes:
    """The low bytes of 64-bit values: all first ones, then all second ones, and so on. High
    bytes are mostly equal to their neighbours, so that they compress well side by side."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _values(planes: list[bytes], width: int) -> np.ndarray:
    """The values of several results of :func:`_planes`, one after another."""
    out = np.zeros((sum(map(len, planes)) // width, 8), np.uint8)
    at = 0
    for x in planes:
        n = len(x) // width
        out[at : at + n, :width] = np.frombuffer(x, np.uint8).reshape(width, n).T
        at += n
    return out.view("<u8").ravel().astype(np.int64)


def _steps(values: np.ndarray) -> bytes:
    """Ascending values as the differences between them, bit by bit: all lowest bits first. No more
    bits are kept than the largest difference has, and its highest ones are mostly 0."""
    steps = np.diff(values, prepend=U64(0)).astype("<u8")
    width = max(1, int(steps.max()).bit_length())
    bits = np.unpackbits(steps.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :width]
    return np.packbits(bits.T, axis=1, bitorder="little").tobytes()


def _ascending(steps: bytes, n: int) -> np.ndarray:
    """The ``n`` values that :func:`_steps` was given."""
    bits = np.unpackbits(np.frombuffer(steps, np.uint8).reshape(-1, -(-n // 8)), axis=1, count=n, bitorder="little")
    out = np.zeros((n, 8), np.uint8)
    found = np.packbits(bits.T, axis=1, bitorder="little")
    out[:, : found.shape[1]] = found
    return np.cumsum(out.view("<u8").ravel(), dtype=U64)


def backoff_scores(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, score) for every row of ``docs`` (doc_id, text): score is the mean
    natural logarithm of the stupid-backoff score of each word after the two before.

    An n-gram that only this text has falls back to 0.4 times the score of the next shorter
    one, and a word that only this text has to 0.4 times a single occurrence. Repeated rows
    count as other texts. Texts without words, null ones too, have no score.
    """
    rows, buckets = grouped(docs)
    spaced = F.split(F.translate("text", "\t\n\x0b\f\r", "     "), " ")
    size = rows.agg(F.sum(F.size(F.array_remove(spaced, "")))).first()[0] or 0

    def count(table: pa.Table) -> pa.Table:
        keys, n = np.unique(_grams(table)[0], return_counts=True)
        bucket = (keys % U64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        used, at = np.unique(bucket[order], return_index=True)
        parts = [order[a:b] for a, b in zip(at, np.r_[at[1:], len(order)])]
        # The high bits beside the bucket tell n-grams apart; answers come back in the same order.
        return pa.table({
            "bucket": pa.array(used, pa.int32()),
            "g": pa.array(np.full(len(used), table["g"][0].as_py()), pa.int32()),
            "keys": pa.array([_steps(keys[x] >> U64(64 - KEY)) for x in parts], pa.binary()),
            "n": pa.array([_planes(n[x], COUNT) for x in parts], pa.binary()),
        })

    def total(table: pa.Table) -> pa.Table:
        cuts = np.cumsum([0] + [len(x.as_py()) // COUNT for x in table["n"]])
        keys = [_ascending(x.as_py(), n) for x, n in zip(table["keys"], np.diff(cuts))]
        _, back = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(back, _values(table["n"].to_pylist(), COUNT)).astype(np.int64)[back]
        return pa.table({"g": table["g"], "bucket": table["bucket"], "n": pa.array([_planes(sums[a:b], COUNT) for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        grams, first = _grams(table)
        own, n = owner(first), np.diff(first)
        keys, back = np.unique(grams.ravel(), return_inverse=True)
        totals = np.zeros(len(keys), np.int64)
        totals[np.argsort((keys % U64(buckets)).astype(np.int32), kind="stable")] = _values(found.sort_by("bucket")["n"].to_pylist(), COUNT)
        # Less what the same text has; an n-gram that occurs once is its own.
        others = totals[back] - 1
        more = np.flatnonzero(others)
        _, same, here = np.unique(back[more] * len(n) + np.tile(own, LONGEST)[more], return_inverse=True, return_counts=True)
        others[more] -= here[same] - 1
        others = others.reshape(grams.shape)
        value = np.where(others[0] > 0, others[0], BACKOFF) / np.maximum(size - n, 1)[own]
        for k in range(1, LONGEST):
            before = np.roll(others[k - 1], 1)
            seen = (others[k] > 0) & (before > 0)
            value = np.where(grams[k] == 0, value, np.where(seen, others[k] / np.maximum(before, 1), BACKOFF * value))
        mean = np.bincount(own, np.log(value), len(n)) / np.maximum(n, 1)
        return pa.table({"doc_id": table["doc_id"], "n_words": n.astype(np.int64), "score": pa.array(mean, mask=n == 0)})

    counts = rows.groupBy("g").applyInArrow(count, "bucket int, g int, keys binary, n binary")
    totals = counts.groupBy("bucket").applyInArrow(total, "g int, bucket int, n binary")
    return together(rows, totals, score, "doc_id long, n_words long, score double")
