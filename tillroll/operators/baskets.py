"""Market-basket analysis: frequent product sets and product pairs.

A basket is the set of distinct StockCodes on one invoice. Frequent sets of any
size are counted over baskets kept as bits; frequent pairs alone are counted
as a co-occurrence matrix. Neither lists the pairs inside a basket.
Before mining, products below the support threshold are removed from every
basket: no set containing them can be frequent, and the number of products that
survive is bounded by (average basket size / minimum support share), so even an
invoice with a huge number of lines collapses to a bounded basket.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize, stored

#: Baskets in one block of bits, and sets that are counted at once.
BLOCK_BASKETS, MOST_CANDIDATES = 20_000, 1_000_000


def min_count(n_baskets: int, share_per_mille: int, floor: int = 2) -> int:
    """Smallest basket count meeting ``count ≥ max(floor, share × n)``, computed in integers."""
    return max(floor, (share_per_mille * n_baskets + 999) // 1000)


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (InvoiceNo, StockCode) pairs: repeated lines do not change a basket."""
    return lines.select("InvoiceNo", "StockCode").where(F.col("StockCode").isNotNull()).distinct()


def _blocks(pdf: pd.DataFrame, n_items: int) -> pd.DataFrame:
    """Some baskets as one row: for each product a bit string that says which of them hold it."""
    basket, known = pd.factorize(pdf["InvoiceNo"], use_na_sentinel=False)
    held = np.zeros((n_items, -(-len(known) // 64) * 64), bool)
    held[pdf["idx"].to_numpy(), basket] = True
    return pd.DataFrame({"bits": [np.packbits(held, axis=1).tobytes()]})


def _supports(candidates: np.ndarray, n_items: int):
    """Per partition of blocks: in how many baskets each candidate (a row of product numbers) is."""

    def run(batches):
        total = np.zeros(len(candidates), np.int64)
        for pdf in batches:
            for data in pdf["bits"]:
                bits = np.frombuffer(data, np.uint64).reshape(n_items, -1)
                step = max(1, 2_000_000 // bits.shape[1])
                for at in range(0, len(candidates), step):
                    some = candidates[at : at + step]
                    both = bits[some[:, 0]]
                    for column in some.T[1:]:
                        both &= bits[column]
                    total[at : at + step] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        which = np.flatnonzero(total)
        yield pd.DataFrame({"id": which, "n": total[which]})

    return run


def _grown(sets: np.ndarray) -> np.ndarray:
    """Every set (sorted rows of product numbers) with the last product of each later set that
    differs from it in the last one only. All larger frequent sets are among them."""
    new = np.r_[True, (sets[1:, :-1] != sets[:-1, :-1]).any(axis=1)]
    ends = np.r_[np.flatnonzero(new)[1:], len(sets)][np.cumsum(new) - 1]
    more = ends - np.arange(len(sets)) - 1
    left = np.repeat(np.arange(len(sets)), more)
    right = np.arange(len(left)) - np.repeat(np.cumsum(more) - more, more) + left + 1
    return np.column_stack([sets[left], sets[right, -1]])


def frequent_sets(items: DataFrame, share_per_mille: int) -> tuple[DataFrame, DataFrame, int]:
    """Finds every product set contained in at least ``max(2, share × baskets)`` baskets.

    Returns (itemsets with ``items`` sorted ascending and ``freq``, per-product basket
    counts, number of baskets). ``items`` is the output of ``basket_items``.

    Sets grow by one product at a time. Baskets are kept as bits, 64 in a word, so a task counts
    a set with a few array operations. The frequent sets themselves are held by the driver:
    their number depends on the share, not on the number of baskets.
    """
    spark = items.sparkSession
    # The (invoice, product) pairs are read several times: written once to the shared folder.
    items = materialize(items)
    n_baskets = items.select("InvoiceNo").distinct().count()
    threshold = min_count(n_baskets, share_per_mille)
    counts = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("baskets"))
    # At most (average basket size / minimum share) products are frequent, however large the catalogue.
    frequent = sorted(counts.where(F.col("baskets") >= threshold).collect(), key=lambda r: r["StockCode"].encode())
    schema = "items array<string>, freq bigint"
    if not frequent:
        return spark.createDataFrame([], schema), counts, n_baskets
    codes, n_items = [r["StockCode"] for r in frequent], len(frequent)
    index = spark.createDataFrame(list(enumerate(codes)), "idx int, StockCode string")
    n_blocks = max(spark.sparkContext.defaultParallelism, -(-n_baskets // BLOCK_BASKETS))
    numbered = items.join(F.broadcast(index), "StockCode").select("InvoiceNo", "idx", F.pmod(F.xxhash64("InvoiceNo"), F.lit(n_blocks)).alias("block"))
    blocks = materialize(numbered.groupBy("block").applyInPandas(lambda pdf: _blocks(pdf, n_items), "bits binary"))

    found = [([r["StockCode"]], r["baskets"]) for r in frequent]
    candidates = _grown(np.arange(n_items)[:, None])
    while len(candidates):
        kept = []
        for at in range(0, len(candidates), MOST_CANDIDATES):
            some = candidates[at : at + MOST_CANDIDATES]
            partial = blocks.mapInPandas(_supports(some, n_items), "id long, n long")
            rows = partial.groupBy("id").agg(F.sum("n").alias("n")).where(F.col("n") >= threshold).collect()
            rows.sort()
            kept.append(some[[r["id"] for r in rows]])
            found += [([codes[i] for i in some[r["id"]]], r["n"]) for r in rows]
        sets = np.concatenate(kept)
        candidates = _grown(sets) if len(sets) else sets
    return spark.createDataFrame(found, schema), counts, n_baskets


def frequent_itemsets(lines: DataFrame, share_per_mille: int = 10) -> DataFrame:
    """Every product set on at least ``max(2, share × baskets)`` invoices (default 1 %)."""
    sets, _, _ = frequent_sets(basket_items(lines), share_per_mille)
    return sets


def _cooccurrence(n_items: int):
    """Per partition (rows sorted by invoice): the upper triangle of XᵀX, where X is
    the invoice × product 0/1 matrix, as (a, b, n) rows with n > 0."""

    def gram(pdf: pd.DataFrame) -> np.ndarray:
        _, row = np.unique(pdf["InvoiceNo"].to_numpy(), return_inverse=True)
        x = np.zeros((row.max() + 1, n_items), dtype=np.float32)
        x[row, pdf["idx"].to_numpy()] = 1.0
        return (x.T @ x).astype(np.int64)

    def run(batches):
        acc = np.zeros((n_items, n_items), dtype=np.int64)
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            # An invoice may continue in the next batch: hold its rows back.
            last = pdf["InvoiceNo"].iloc[-1]
            tail = pdf["InvoiceNo"] == last
            carry = pdf[tail]
            done = pdf[~tail]
            if len(done):
                acc += gram(done)
        if carry is not None and len(carry):
            acc += gram(carry)
        a, b = np.nonzero(np.triu(acc, 1))
        yield pd.DataFrame({"a": a.astype(np.int32), "b": b.astype(np.int32), "n": acc[a, b]})

    return run


def product_pairs(lines: DataFrame, share_per_mille: int = 5) -> DataFrame:
    """Pairs of products on at least ``max(2, share × baskets)`` invoices (default 0.5 %),
    with support, both confidences and lift.

    A pair can only be frequent if both products are, so baskets are first pruned to
    frequent products (at most 200 × the average basket size of them at 0.5 %). The
    pairs are then counted as the co-occurrence matrix XᵀX: each task builds the 0/1
    invoice × product matrix of its invoices with numpy and adds its Gram matrix;
    Spark sums the per-task counts. No list of the pairs inside a basket is made.
    """
    spark = lines.sparkSession
    items = stored(basket_items(lines), "product_pairs")
    n = items.select("InvoiceNo").distinct().count()
    threshold = min_count(n, share_per_mille)
    counts = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = counts.where(F.col("baskets") >= threshold)
    # Products numbered in code order, so a < b in number means a < b in code.
    index = materialize(frequent.withColumn("idx", (F.row_number().over(Window.orderBy("StockCode")) - 1).cast("int")))
    n_items = index.count()
    if n_items < 2:
        return spark.createDataFrame(
            [],
            "item_a string, item_b string, pair_invoices bigint, support double, "
            "confidence_ab double, confidence_ba double, lift double",
        )
    incidence = (
        items.join(F.broadcast(index.select("StockCode", "idx")), "StockCode")
        .select("InvoiceNo", "idx")
        .repartition("InvoiceNo")
        .sortWithinPartitions("InvoiceNo")
    )
    partial = incidence.mapInPandas(_cooccurrence(n_items), "a int, b int, n long")
    pairs = partial.groupBy("a", "b").agg(F.sum("n").alias("pair_invoices")).where(F.col("pair_invoices") >= threshold)
    a = index.select(F.col("idx").alias("a"), F.col("StockCode").alias("item_a"), F.col("baskets").alias("_na"))
    b = index.select(F.col("idx").alias("b"), F.col("StockCode").alias("item_b"), F.col("baskets").alias("_nb"))
    total = F.lit(float(n))
    support = F.col("pair_invoices") / total
    return (
        pairs.join(F.broadcast(a), "a")
        .join(F.broadcast(b), "b")
        .select(
            "item_a",
            "item_b",
            "pair_invoices",
            support.alias("support"),
            (F.col("pair_invoices") / F.col("_na")).alias("confidence_ab"),
            (F.col("pair_invoices") / F.col("_nb")).alias("confidence_ba"),
            (support / ((F.col("_na") / total) * (F.col("_nb") / total))).alias("lift"),
        )
    )
