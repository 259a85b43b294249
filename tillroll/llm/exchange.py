"""Asking the whole corpus about hashes, without a row for each of them.

Documents are dealt to groups of a few megabytes. A group sends its distinct hashes to buckets
as packed arrays, one row for each bucket. A bucket sees every group's copy of its hashes and
sends its answers back to the groups, where they meet the texts again.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import LAST_KEY

GROUP_BYTES = 3_000_000
U64 = np.uint64
Arrays = dict[str, np.ndarray]


def grouped(docs: DataFrame) -> tuple[DataFrame, int]:
    """(g, doc_id, text) for every row of ``docs``, and the number of buckets that suits the
    size of the corpus. Null texts become empty. ``g`` hashes id and text, so many rows
    without a doc_id spread over all groups."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil(total / GROUP_BYTES) + 1
    return rows.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("g"), "doc_id", "text"), max(8, math.ceil(n / 3))


def order_keys(table: pa.Table) -> np.ndarray:
    """doc_id as numbers; a missing one comes after all others."""
    return table["doc_id"].fill_null(LAST_KEY).to_numpy()


def packed(g: int, buckets: int, keys: np.ndarray, more: Arrays, bucket: np.ndarray | None = None, short: bool = False) -> pa.Table:
    """A row for each bucket with its part of ``keys`` and of the arrays beside them. Unless
    ``bucket`` is given, the remainder of a key names its bucket. ``short`` keys lie
    below ``buckets << 32``; what is left of them beside the bucket is sent in 32 bits."""
    if bucket is None:
        bucket = (keys % U64(buckets)).astype(np.int64)
    if short:
        keys = (keys // U64(buckets)).astype(np.uint32)
    order = np.argsort(bucket, kind="stable")
    used, at = np.unique(bucket[order], return_index=True)
    ends = np.r_[at[1:], len(order)]
    out = {"bucket": pa.array(used.astype(np.int32)), "g": pa.array(np.full(len(used), g, np.int32))}
    for name, values in {"keys": keys, **more}.items():
        values = values[order]
        out[name] = pa.array([values[a:b].tobytes() for a, b in zip(at, ends)], pa.binary())
    return pa.table(out)


def unpacked(table: pa.Table, kinds: dict[str, type]) -> tuple[Arrays, np.ndarray]:
    """The arrays of all rows one after another, and the row of each entry."""
    out = {name: np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds.items()}
    sizes = [len(x.as_py()) // np.dtype(kinds["keys"]).itemsize for x in table["keys"]]
    return out, np.repeat(np.arange(len(sizes)), sizes)


def answered(questions: DataFrame, kinds: dict[str, type], answer: Callable[[Arrays, np.ndarray], tuple[np.ndarray, Arrays]], names: list[str], buckets: int = 0) -> DataFrame:
    """``answer`` gets all entries of a bucket and their rows, and returns which entries are
    answered and the arrays ``names`` for them. The result has g, keys and these.
    Short keys (see :func:`packed`) are made whole again with the number of ``buckets``."""

    def run(table: pa.Table) -> pa.Table:
        arrays, row = unpacked(table, kinds)
        which, found = answer(arrays, row)
        cuts = np.searchsorted(row[which], np.arange(len(table) + 1))
        if buckets:
            arrays["keys"] = arrays["keys"].astype(U64) * U64(buckets) + U64(table["bucket"][0].as_py())
        out = {"g": table["g"]}
        for name, values in {"keys": arrays["keys"][which], **found}.items():
            out[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
        return pa.table(out).filter(pa.array(np.diff(cuts) > 0))

    schema = "g int, keys binary" + "".join(f", {name} binary" for name in names)
    return questions.groupBy("bucket").applyInArrow(run, schema)


def together(docs: DataFrame, answers: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``run`` on each group's documents and the answers to it."""
    return docs.groupBy("g").cogroup(answers.groupBy("g")).applyInArrow(run, schema)


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int) -> np.ndarray:
    """The value of each wanted key; ``keys`` need no order but are distinct."""
    if not len(keys):
        return np.full(len(wanted), missing, values.dtype)
    order = np.argsort(keys)
    at = np.minimum(np.searchsorted(keys, wanted, sorter=order), len(keys) - 1)
    return np.where(keys[order[at]] == wanted, values[order[at]], missing)


def least_docs(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, the smallest doc of each, and whether it has others."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    ends = np.r_[heads[1:], len(keys)] - 1
    return keys[heads], docs[heads], docs[heads] != docs[ends] if len(heads) else np.zeros(0, bool)


def earlier(arrays: Arrays, row: np.ndarray) -> tuple[np.ndarray, Arrays]:
    """The entries whose key a smaller doc has in another group, with the smallest."""
    keys, back = np.unique(arrays["keys"], return_inverse=True)
    least = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(least, back, arrays["docs"])
    which = np.flatnonzero(least[back] < arrays["docs"])
    return which, {"docs": least[back[which]]}
