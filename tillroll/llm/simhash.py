"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, so two fingerprints that differ in at most r bits agree
completely on some of the blocks that the bits are cut into. Fingerprints that share such
blocks form a shard. Each shard is searched with a BK-tree: the children of a node are keyed
by their Hamming distance to it, and a search follows only the edges within the radius.
The trees stay in the tasks that hold their shards, as nothing bounds their total size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import star_components
from tillroll.llm.columns import LAST_KEY, passed_on, rest
from tillroll.session import materialize

SEED = 42
#: Shingles are hashed, and searches run, in steps of this many.
STEP = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one text (UTF-8), as described in :func:`fingerprints`."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    ends = ends[shingle - 1 :].tolist()
    hashed, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), STEP):
        part = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts[at : at + STEP], ends[at : at + STEP])], "<u8")
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """The columns of ``docs`` but its ``text``, and the fingerprint ``fp`` of that.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and every run of
    ``shingle`` words is hashed with XXH64 (seed 42). A bit of ``fp`` is 1 if it is set in
    over half of the hashes. A text with fewer words is one shingle; a null text or one
    without words has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(x.as_py() or b"", shingle) for x in batch["text"]]
            yield pa.RecordBatch.from_pydict(rest(batch, "text") | {"fp": pa.array(np.array(found, np.uint64).view(np.int64))})

    docs = docs.withColumn("text", F.col("text").cast("string").cast("binary"))
    return docs.mapInArrow(run, passed_on(docs, "text", "fp long"))


def bk_links(fps: np.ndarray, shard: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``fps`` (uint64) within ``radius`` bits of each other, searched
    in one BK-tree for each value of ``shard``. All trees grow and are searched level by
    level at once."""
    order = np.argsort(shard, kind="stable")
    fps, shard = fps[order], shard[order]
    parent, edge = np.full(len(fps), -1), np.zeros(len(fps), np.int64)
    left = np.arange(len(fps))
    slot = np.unique(shard, return_inverse=True)[1].astype(np.int64)
    root_of = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])[slot] if len(fps) else left
    while len(left):
        by = np.argsort(slot, kind="stable")
        left, slot = left[by], slot[by]
        first = np.r_[True, slot[1:] != slot[:-1]]
        node = left[np.flatnonzero(first)[np.cumsum(first) - 1]]
        left, node = left[~first], node[~first]
        edge[left] = np.bitwise_count(fps[left] ^ fps[node])
        parent[left] = node
        slot = node * 65 + edge[left]
    # Items with the same parent and distance hang below the first of them.
    key = parent * 65 + edge
    child = np.flatnonzero(parent >= 0)
    child = child[np.argsort(key[child], kind="stable")]
    keys = key[child]
    for at in range(0, len(fps), STEP):
        query = np.arange(at, min(at + STEP, len(fps)))
        node = root_of[query]
        while len(query):
            apart = np.bitwise_count(fps[query] ^ fps[node]).astype(np.int64)
            near = (apart <= radius) & (node < query)
            if near.any():
                yield order[query[near]], order[node[near]]
            low = np.searchsorted(keys, node * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(keys, node * 65 + np.minimum(apart + radius, 64), "right")
            n = high - low
            query = np.repeat(query, n)
            node = child[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]


def joined(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n items, the first item that it is linked to, directly or not."""
    label = np.arange(n)
    for a, b in links:
        while True:
            low = np.minimum(label[a], label[b])
            if (label[a] == label[b]).all():
                break
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while (label != (deeper := label[label])).any():
                label = deeper
    return label


def _masks(radius: int) -> list[int]:
    """Bit masks of which two fingerprints within ``radius`` agree on at least one: the bits
    are cut into radius + 2 blocks, and each mask takes two of them."""
    cuts = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]


def near_fingerprints(fps: DataFrame, radius: int = 4) -> DataFrame:
    """(fp, component_id) for the distinct fingerprints of ``fps`` (fp, low) that have others
    within ``radius`` bits: the least ``low`` of all that are linked, directly or through others.

    A task passes on what joins its shards together, not all pairs, so a large group of
    copies gives as many rows as it has fingerprints.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(_masks(radius))])
    shards = fps.select("fp", "low", F.explode(masks).alias("s")).select("fp", "low", F.xxhash64("s.i", "s.part").alias("shard"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [tuple(b[x].to_numpy() for x in ("fp", "low", "shard")) for b in batches]
        if not parts:
            return
        fp, low, shard = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(shard, kind="stable")
        fp, low, shard = fp[order], low[order], shard[order]
        same = shard[1:] == shard[:-1]
        kept = np.r_[same, False] | np.r_[False, same] if len(fp) > 1 else np.zeros(len(fp), bool)
        fp, low, shard = fp[kept], low[kept], shard[kept]
        label = joined(len(fp), bk_links(fp.view(np.uint64), shard, radius))
        far = np.flatnonzero(label != np.arange(len(fp)))
        to = label[far]
        yield pa.RecordBatch.from_pydict({"low": pa.array(low[far]), "fp": pa.array(fp[far]), "to_low": pa.array(low[to]), "to_fp": pa.array(fp[to])})

    links = shards.repartition("shard").mapInArrow(run, "low long, fp long, to_low long, to_fp long")
    # Nodes are in order of their least document, so a component's smallest node already names it.
    nodes = links.select(F.struct("low", "fp").alias("u"), F.struct(F.col("to_low").alias("low"), F.col("to_fp").alias("fp")).alias("v"))
    return star_components(nodes).select("node.fp", F.col("root.low").alias("component_id"))


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The columns of ``docs`` but its ``text``, with ``fp`` and ``component_id``: the smallest
    doc_id that is reachable over fingerprints within ``radius`` bits.

    Equal fingerprints always link, those of empty texts too. Repeated rows stay. A null
    doc_id never names a component unless all its members have none.
    """
    marked = materialize(fingerprints(docs, shingle))
    own = marked.groupBy("fp").agg(F.coalesce(F.min("doc_id").cast("long"), F.lit(LAST_KEY)).alias("low"))
    found = near_fingerprints(own, radius)
    lowest = F.coalesce("component_id", "low")
    members = own.join(found, "fp", "left").select("fp", F.when(lowest < LAST_KEY, lowest).alias("component_id"))
    # Stored, so that Spark can split the copies of one text between tasks where they join.
    return marked.join(materialize(members), "fp")


def one_of_each_group(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) without near-duplicates: of each group the row
    with the smallest doc_id stays, of equal rows one. All columns are kept."""
    columns = docs.columns
    keyed = docs.select(F.struct("*").alias("row")).withColumn("key", F.xxhash64("row"))
    found = simhash_groups(keyed.select("key", F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text")), shingle, radius)
    # Groups whose documents all lack a doc_id have no component_id; their fingerprints tell them apart.
    group = F.coalesce(F.col("component_id"), F.col("fp")).alias("g"), F.col("component_id").isNull().alias("unnamed")
    first = found.groupBy(*group).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("least")).select("least.key")
    equal = Window.partitionBy("key").orderBy("key")
    kept = keyed.join(first, "key", "left_semi").withColumn("n", F.row_number().over(equal)).where("n = 1")
    return kept.select("row.*").select(columns)
