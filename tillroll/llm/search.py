"""Ranked search for the documents that match a set of queries best.

Documents are indexed once: how often each holds the terms of the queries. Tasks then work
through the index in shards. In a shard every term has an impact list, which is what the term
adds to the score of its documents, highest first. A query reads its terms' lists side by side
(Best Position Algorithm): a document that turns up in one list is looked up in all others
directly, and every list keeps its best position, up to which all its documents are known. No
unknown document scores more than the sum of the impacts at the best positions, so the search
stops when that is strictly below the kth score found so far.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import LAST_KEY
from tillroll.session import run_dir

#: Queries are searched for in blocks of about this many bytes of text.
BLOCK_BYTES = 1 << 20
#: Long texts are cut into terms in steps of about this many bytes.
STEP_BYTES = 1 << 20
#: Bytes of a shard's table of positions (documents x terms), and most entries of its lists.
TABLE_BYTES = 1 << 26
SHARD_ENTRIES = 1 << 22
#: Weights are given in thousandths, and the share of a term's occurrences in a million.
SCALE = 1000

_GAP = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_FOLD = bytes(ord(" ") if _GAP.fullmatch(bytes([i])) else i + 32 if 65 <= i <= 90 else i for i in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text (UTF-8) in lists of bounded size. A term is a run of ASCII letters and
    digits and of all characters beyond ASCII; A-Z count as a-z."""
    at = 0
    while at < len(text):
        cut = _GAP.search(text, at + STEP_BYTES)
        end = cut.start() if cut else len(text)
        yield text[at:end].translate(_FOLD).split()
        at = end


def search_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, times) for every document with a term: the number of its terms, those in
    ``vocabulary`` by number, and how often it holds them. Written to the shared folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"]:
                n, counted = 0, Counter()
                for part in terms(text.as_py() or b""):
                    n += len(part)
                    counted.update(filter(vocabulary.__contains__, part))
                sizes.append(n)
                found.append(counted)
            bounds = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            numbers = pa.array([vocabulary[t] for x in found for t in x], pa.int32())
            times = pa.array([n for x in found for n in x.values()], pa.int64())
            lists = [pa.ListArray.from_arrays(bounds, x) for x in (numbers, times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    path = run_dir(docs.sparkSession, "search")
    rows.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<long>").where("n > 0").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Best:
    """The best k rows of each query so far, highest score first, equal ones by id. ``least`` is
    the lowest score that counts."""

    def __init__(self, queries: int, k: int, least: int = 1) -> None:
        self.k, self.least = k, least
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(queries)]

    def bar(self, query: int) -> int:
        """What a row must score at least to get in: the kth score, once there is one."""
        scores = self.found[query][1]
        return int(scores[-1]) if len(scores) == self.k else self.least

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        high = scores >= self.bar(query)
        if high.any():
            ids, scores = (np.concatenate(x) for x in zip(self.found[query], (ids[high], scores[high])))
            first = np.lexsort((ids, -scores))[: self.k]
            self.found[query] = ids[first], scores[first]


class Shard:
    """The impact lists of some documents, and the position of each document in every list."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int) -> None:
        order = np.lexsort((doc, -impact, term))
        self.ids, self.doc, self.impact = ids, doc[order], impact[order]
        self.ends = np.cumsum(np.bincount(term, minlength=n_terms))
        self.starts = np.r_[0, self.ends[:-1]]
        #: One more than the position, as 0 means that the list lacks the document.
        self.place = np.zeros((n_terms, len(ids)), np.uint16)
        self.place[term[order], self.doc] = np.arange(len(order)) - self.starts[term[order]] + 1

    def search(self, query: np.ndarray, best: Best, number: int) -> None:
        """Adds the documents of this shard that belong to the best of a query (its terms)."""
        starts = self.starts[query]
        sizes = self.ends[query] - starts
        position = np.zeros(len(query), np.int64)  # up to here all of a list is known
        known = np.zeros(len(self.ids), bool)
        step = 8
        while (position < sizes).any():
            at = position[:, None] + np.arange(step)
            inside = at < sizes[:, None]
            read = np.unique(self.doc[(starts[:, None] + at)[inside]])
            read = read[~known[read]]
            known[read] = True
            places = self.place[np.ix_(query, read)]
            impacts = np.where(places > 0, self.impact[np.maximum(starts[:, None] + places - 1, 0)], 0)
            best.add(number, self.ids[read], impacts.sum(0))
            position = np.minimum(position + step, sizes)
            for i in np.flatnonzero(position < sizes):  # direct accesses may have reached what follows
                later = known[self.doc[starts[i] + position[i] : self.ends[query[i]]]]
                position[i] += len(later) if later.all() else later.argmin()
            last = np.where(position < sizes, self.impact[starts + np.minimum(position, sizes) - 1], 0)
            if last.sum() < best.bar(number):
                return
            step *= 2


def _shards(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, length: int) -> Iterator[Shard]:
    most = int(np.clip(TABLE_BYTES // (2 * max(len(weights), 1)), 1, (1 << 16) - 1))
    held: list[tuple[np.ndarray, ...]] = []

    def shard() -> Shard:
        ids, n, sizes, term, times = (np.concatenate(x) for x in zip(*held))
        doc = np.repeat(np.arange(len(ids)), sizes)
        m = 100 - 90 + 90 * n * documents // length
        impact = weights[term] * (SCALE**3 * times // (SCALE * times + 8 * m[doc]))
        return Shard(ids, doc, term, impact, len(weights))

    rows = entries = 0
    for batch in batches:
        at = 0
        while at < len(batch):
            sizes = np.diff(batch["terms"].offsets.to_numpy())[at:]
            take = max(1, min(most - rows, int(np.searchsorted(np.cumsum(sizes), SHARD_ENTRIES - entries, "right"))))
            part = batch.slice(at, take)
            flat = [part[x].flatten().to_numpy() for x in ("terms", "times")]
            held.append((part["doc_id"].fill_null(LAST_KEY).to_numpy(), part["n"].to_numpy(), sizes[:take], *flat))
            at, rows, entries = at + take, rows + len(part), entries + len(flat[0])
            if rows >= most or entries >= SHARD_ENTRIES or at < len(batch):
                yield shard()
                held, rows, entries = [], 0, 0
    if held:
        yield shard()


def _search_block(docs: DataFrame, texts: list[bytes], k: int) -> DataFrame:
    """(query, doc_id, score): for every text, by number, the best k documents of each task."""
    words = [{t for part in terms(x) for t in part} for x in texts]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*words)))}
    index = search_index(docs, vocabulary)
    total = index.agg(F.count("*").alias("documents"), F.sum("n").alias("length")).first()
    documents, length = total["documents"], total["length"] or 0
    weights = np.zeros(len(vocabulary), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[r["term"]] = math.floor(SCALE * math.log((2 * documents + 2) / (2 * r["count"] + 1)))
    queries = [np.array(sorted(vocabulary[t] for t in x), np.int64) for x in words]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries), k)
        for shard in _shards(batches, weights, documents, length):
            for number, query in enumerate(queries):
                shard.search(query, best, number)
        for number, (ids, scores) in enumerate(best.found):
            yield pa.RecordBatch.from_pydict({"query": pa.array(np.full(len(ids), number)), "doc_id": pa.array(ids), "score": pa.array(scores)})

    return index.mapInArrow(run, "query long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` rows of ``docs`` (doc_id, text) that score highest
    for each row of ``items`` (item_id, text), from rank 1.

    A score above 0 is needed, and equal scores are ranked by doc_id, null last. Null texts
    have no terms; they don't count as documents, and no document matches them. Repeated rows
    of ``docs`` are documents of their own, repeated rows of ``items`` are one item.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    folder = run_dir(docs.sparkSession, "ranked")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _search_block(docs, [r["text"].encode() for r in rows], k)
        ids = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "query long, item_id long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(ids, "query")
        named = F.when(F.col("doc_id") < LAST_KEY, F.col("doc_id")).alias("doc_id")
        ranked.select("item_id", "rank", named, "score").write.parquet(f"{folder}/block={block}")
    return docs.sparkSession.read.parquet(folder).drop("block")
