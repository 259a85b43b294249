"""Matching returned units to the purchases they came from."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reports import RETURN_PREFIX, safe_invoice_time

KEYS = ["CustomerID", "StockCode"]
MATCH_SCHEMA = (
    "CustomerID double, StockCode string, return_invoice string, purchase_invoice string, "
    "returned_at timestamp_ntz, purchased_at timestamp_ntz, units bigint"
)


def take_latest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gives each return the latest purchased units still open.

    Rows come sorted by customer, product and time, so open purchases form a stack: a
    purchase goes on top and a return takes from the top. Only the open purchases of the
    current customer and product are held, however many rows they have.
    """
    current, stack = None, []
    for batch in batches:
        out = []
        for customer, product, invoice, purchase, time, units in batch.itertuples(index=False):
            if (customer, product) != current:
                current, stack = (customer, product), []
            if purchase:
                stack.append([invoice, time, units])
                continue
            while units and stack:
                top = stack[-1]
                taken = min(units, top[2])
                out.append((customer, product, invoice, top[0], time, top[1], taken))
                units -= taken
                top[2] -= taken
                if not top[2]:
                    stack.pop()
            if units:
                out.append((customer, product, invoice, None, time, None, units))
        columns = [*KEYS, "return_invoice", "purchase_invoice", "returned_at", "purchased_at", "units"]
        result = pd.DataFrame(out, columns=columns)
        yield result.astype({"returned_at": "datetime64[us]", "purchased_at": "datetime64[us]"})


def match_returns(raw: DataFrame) -> DataFrame:
    """One row per return invoice and purchase invoice it takes units from, and one with no
    purchase for units that nothing explains.

    Units are added up per customer, product and invoice. Returns are served by time, each
    from strictly earlier purchases, latest first. Returns without a customer or a readable
    time match nothing. Only customers' products with a return are sorted and matched.
    """
    is_return = F.col("InvoiceNo").startswith(RETURN_PREFIX)
    lines = raw.where((is_return & (F.col("Quantity") < 0)) | (~is_return & (F.col("Quantity") > 0)))
    sums = lines.groupBy(*KEYS, "InvoiceNo", (~is_return).alias("purchase")).agg(
        F.min(safe_invoice_time()).alias("time"), F.sum(F.abs("Quantity")).alias("units")
    )
    events = sums.select(*KEYS, "InvoiceNo", "purchase", "time", "units")
    usable = F.col("CustomerID").isNotNull() & F.col("time").isNotNull()
    returned = lines.where(is_return & F.col("CustomerID").isNotNull()).select(*KEYS).distinct()
    # At equal times returns come first, as only strictly earlier purchases count.
    matched = (
        events.where(usable)
        .join(returned, KEYS, "left_semi")
        .repartition(*KEYS)
        .sortWithinPartitions(*KEYS, "time", "purchase", "InvoiceNo")
        .mapInPandas(take_latest, MATCH_SCHEMA)
    )
    unmatched = events.where(~F.col("purchase") & ~usable).select(
        *KEYS,
        F.col("InvoiceNo").alias("return_invoice"),
        F.lit(None).cast("string").alias("purchase_invoice"),
        F.col("time").alias("returned_at"),
        F.lit(None).cast("timestamp_ntz").alias("purchased_at"),
        "units",
    )
    return matched.unionByName(unmatched)
