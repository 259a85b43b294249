"""Orders in which many customers come to buy products."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize, stored

#: Customers in one block of visits, and sequences that are counted at once.
BLOCK_CUSTOMERS, MOST_CANDIDATES = 4_000, 1_000_000


def _visits(bought: pa.Table) -> pa.Table:
    """Some customers' purchases as one row: the number of the visit and of the product of each.

    Visits are numbered by customer and time. The number before a customer's first visit is
    left free: it stands for the time before they bought anything.
    """
    customer = np.unique(bought["CustomerID"].to_numpy(), return_inverse=True)[1]
    time = bought["InvoiceDate"].cast(pa.int64()).to_numpy()
    order = np.lexsort((time, customer))
    customer, time = customer[order], time[order]
    later = np.r_[False, (customer[1:] != customer[:-1]) | (time[1:] != time[:-1])]
    visit = (np.cumsum(later) + customer + 1).astype(np.int32)
    item = bought["idx"].to_numpy()[order].astype(np.int32)
    return pa.table({"visit": [visit.tobytes()], "item": [item.tobytes()]})


def _next_visits(visit: np.ndarray, item: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``items`` and each visit, the customer's next visit that bought it (0: none);
    and the free numbers before the first visits."""
    size = visit[-1] + 1
    free = np.ones(size, bool)
    free[visit] = False
    starts = np.flatnonzero(free)
    ends = np.repeat(np.r_[starts[1:], size], np.diff(np.r_[starts, size]))
    after = np.full((len(items), size), size, np.int32)
    kept = np.isin(item, items)
    after[np.searchsorted(items, item[kept]), visit[kept] - 1] = visit[kept]
    after = np.minimum.accumulate(after[:, ::-1], axis=1)[:, ::-1]
    return np.where(after < ends, after, 0), starts


def _followers(candidates: np.ndarray):
    """Per partition of blocks: how many customers follow each candidate (sorted rows of product numbers)."""
    items, rows = np.unique(candidates, return_inverse=True)
    rows = rows.reshape(candidates.shape)
    new = np.flatnonzero(np.r_[True, (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)])
    groups = list(zip(new, np.r_[new[1:], len(rows)]))

    def run(batches):
        total = np.zeros(len(rows), np.int64)
        for pdf in batches:
            for visit, item in zip(pdf["visit"], pdf["item"]):
                after, starts = _next_visits(np.frombuffer(visit, np.int32), np.frombuffer(item, np.int32), items)
                for low, high in groups:
                    at = starts
                    for x in rows[low, :-1]:
                        at = after[x][at]
                        at = at[at > 0]
                    total[low:high] += np.count_nonzero(after[np.ix_(rows[low:high, -1], at)], axis=1)
        which = np.flatnonzero(total)
        yield pd.DataFrame({"id": which, "n": total[which]})

    return run


def _grown(sequences: list[tuple]) -> list[tuple]:
    """Every sequence with the last product of each one that starts as it goes on after its first
    product. All longer sequences that enough customers follow are among them."""
    following = defaultdict(list)
    for s in sequences:
        following[s[:-1]].append(s[-1])
    return [s + (x,) for s in sequences for x in following[s[1:]]]


def purchase_sequences(lines: DataFrame, share: float = 0.2, least: int = 2) -> DataFrame:
    """(items, customers, share) for every sequence of two or more products that at least
    ``share`` of all customers, and ``least`` of them, bought in that order at different times.

    Sequences grow one product at a time. A task follows a sequence for a block of customers at
    once: from the earliest visit at which each has completed it to their next one with the
    product that comes after. So only counts are exchanged, not customers with their sequences.
    The frequent sequences themselves are held by the driver: their number depends on the
    share, not on the number of customers.
    """
    spark = lines.sparkSession
    dated = lines.where("CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL").select("CustomerID", "StockCode", "InvoiceDate")
    dated = stored(dated, "purchase_sequences")
    total = dated.select("CustomerID").distinct().count()
    enough = max(least, total * share)
    # No more customers than lines have a product, so only products with enough lines are looked at by customer.
    often = dated.groupBy("StockCode").count().where(F.col("count") >= enough).select("StockCode")
    customers = dated.join(F.broadcast(often), "StockCode").groupBy("StockCode").agg(F.count_distinct("CustomerID").alias("n"))
    # At most (average products of a customer / share) products are common, however large the catalogue.
    codes = sorted(r["StockCode"] for r in customers.where(F.col("n") >= enough).collect())
    index = spark.createDataFrame(list(enumerate(codes)), "idx int, StockCode string")
    n_blocks = max(spark.sparkContext.defaultParallelism, -(-total // BLOCK_CUSTOMERS))
    block = F.pmod(F.xxhash64("CustomerID"), F.lit(n_blocks)).alias("block")
    bought = dated.join(F.broadcast(index), "StockCode").select("CustomerID", "idx", "InvoiceDate", block)
    blocks = materialize(bought.groupBy("block").applyInArrow(_visits, "visit binary, item binary"))

    found, candidates = [], [(a, b) for a in range(len(codes)) for b in range(len(codes))]
    while candidates:
        frequent = []
        for at in range(0, len(candidates), MOST_CANDIDATES):
            some = candidates[at : at + MOST_CANDIDATES]
            partial = blocks.mapInPandas(_followers(np.array(some)), "id long, n long")
            rows = partial.groupBy("id").agg(F.sum("n").alias("n")).where(F.col("n") >= enough).collect()
            frequent += [(some[r["id"]], r["n"]) for r in sorted(rows)]
        found += [([codes[i] for i in s], n, n / total) for s, n in frequent]
        candidates = _grown([s for s, _ in frequent])
    return spark.createDataFrame(found, "items array<string>, customers bigint, share double")
