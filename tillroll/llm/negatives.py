"""Hard negatives: for anchor vectors, rows of other labels that score close to the positives.

Anchors are searched for in blocks. The anchors of a block form a minimum spanning tree. A
row's score at a child anchor differs from that at the parent by no more than the distance of
the two anchors times the row's norm, so the scores known at the root bound all others, edge by
edge. Only rows whose bounds reach into the window of interest are scored exactly, which also
makes the bounds of the next anchors tight again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.search import Best
from tillroll.session import run_dir

#: Most anchors in a block, about, and most bounds (anchors x rows) that a task keeps.
BLOCK = 4096
BOUNDS = 1 << 22
#: Squared norms from here on don't allow exact scores in 64 bits.
LONGEST = 2.0**56
#: Sums below this are exact in doubles.
EXACT = 2.0**53
LEAST = -(1 << 62)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part: components are ``scale`` times those of
    ``embedding``, rounded down."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(~odd)
    scaled = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    norm = F.aggregate(F.transform("embedding", lambda x: scale * x.cast("double")), F.lit(0.0), lambda a, x: a + x * x)
    return usable.where(norm < LONGEST).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), width), np.int64)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


class Anchors:
    """A block of anchors and their minimum spanning tree, parents before children."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        n = len(ids)
        near, parent, left, order = np.full(n, np.inf), np.full(n, -1), np.ones(n, bool), []
        node = 0
        while len(order) < n:
            order.append(node)
            left[node] = False
            apart = np.sqrt(((points - points[node]).astype(float) ** 2).sum(1))
            closer = left & (apart < near)
            near[closer], parent[closer] = apart[closer], node
            node = int(np.where(left, near, np.inf).argmin()) if left.any() else -1
        place = np.argsort(order)
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        self.parent = np.where(parent[order] < 0, -1, place[parent[order]])
        #: The distance to the parent, and a little more for what doubles round away.
        self.edge = near[order] + 1e-9 * np.sqrt((self.points.astype(float) ** 2).sum(1))

    def scores(self, vectors: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every anchor the positions in ``vectors`` that ``wanted`` (anchor, lower and upper
        bounds of the scores) selects, with their scores."""
        norms = np.sqrt((vectors.astype(float) ** 2).sum(1))
        points = self.points.astype(vectors.dtype)
        low = np.empty((len(self.ids), len(vectors)))
        high = np.empty_like(low)
        for i, parent in enumerate(self.parent):
            if parent < 0:
                low[i] = high[i] = vectors @ points[i]
            else:
                reach = self.edge[i] * norms
                low[i], high[i] = low[parent] - reach, high[parent] + reach
            at = np.flatnonzero(wanted(i, low[i], high[i]))
            exact = vectors[at] @ points[i]
            low[i, at] = high[i, at] = exact
            yield i, at, exact.astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], width: int, kind: type, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), size):
            part = batch.slice(at, size)
            yield part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], width).astype(kind)


def _search(rows: DataFrame, anchors: Anchors, kind: type, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> DataFrame:
    """(slot, vec_id, score): in each task the best ``k`` rows for every slot. An anchor has one
    slot for each column of ``low`` and ``high``, the least and highest score allowed; its rows
    have the anchor's label, or any other."""
    slots = low.shape[1]
    least, most = low.min(1), high.max(1)
    size = max(BOUNDS // len(anchors.ids), 256)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(low.size, k, LEAST)
        for ids, labels, vectors in _chunks(batches, anchors.points.shape[1], kind, size):

            def wanted(i: int, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
                bar = max(least[i], min(best.bar(i * slots + j) for j in range(slots)))
                return ((labels == anchors.labels[i]) == same) & (ids != anchors.ids[i]) & (upper >= bar) & (lower <= most[i])

            for i, at, scores in anchors.scores(vectors, wanted):
                for j in range(slots):
                    inside = (scores >= low[i, j]) & (scores <= high[i, j])
                    best.add(i * slots + j, ids[at[inside]], scores[inside])
        for slot, (ids, scores) in enumerate(best.found):
            if len(ids):
                yield pa.RecordBatch.from_pydict({"slot": pa.array(np.full(len(ids), slot)), "vec_id": pa.array(ids), "score": pa.array(scores)})

    found = rows.mapInArrow(run, "slot long, vec_id long, score long")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` are (vec_id, embedding, label) with whole numbers as labels and distinct ids, and
    ``anchor`` tells which are anchors. Scores are inner products of the components times
    ``scale``, rounded down; equal ones are ordered by vec_id. An anchor's positives are the
    ``positives`` best other rows of its label. For each, the result has the ``negatives`` best
    rows of other labels whose score is within the ``window``, in percent of the positive's.

    Rows take no part if their id, label, vector or one of its components is null or not
    finite, or if the scaled vector's norm is 2**28 or more. Shorter vectors count as if they
    ended in zeros. Rows with an anchor's own id are never its positives or negatives.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "negatives")
    whole_vectors(rows.withColumn("anchor", anchor), scale).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    chosen = vectors.where(anchor)
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    sizes = vectors.agg(F.max(F.size("vector")).alias("width"), F.max(squares).alias("norm")).first()
    kind = np.float64 if (sizes["norm"] or 0) < EXACT else np.int64
    blocks = math.ceil(chosen.count() / BLOCK)
    nothing = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    out = spark.createDataFrame([], nothing)
    for block in range(blocks):
        found = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not len(found):
            continue
        ids, labels = (found[x].to_numpy() for x in ("vec_id", "label"))
        anchors = Anchors(ids, labels, matrix(found["vector"].combine_chunks(), sizes["width"]))
        everything = np.full((len(ids), 1), 1 << 62)
        best = _search(vectors, anchors, kind, -everything, everything, True, positives).toPandas()
        # A positive's slot; a slot without a positive has an empty window.
        low, high = np.full((len(ids), positives), 1 << 62), np.full((len(ids), positives), LEAST)
        low[best["slot"], best["rank"] - 1] = -(-window[0] * best["score"] // 100)
        high[best["slot"], best["rank"] - 1] = window[1] * best["score"] // 100
        close = _search(vectors, anchors, kind, low, high, False, negatives)
        known = spark.createDataFrame(
            [(int(s * positives + r - 1), int(anchors.ids[s]), int(p), int(x)) for s, p, x, r in best[["slot", "vec_id", "score", "rank"]].itertuples(index=False)],
            "slot long, anchor_id long, positive_id long, positive_score long",
        )
        result = close.join(known, "slot").select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        result.write.parquet(f"{folder}/found/block={block}")
        out = spark.read.parquet(f"{folder}/found").drop("block")
    return out
