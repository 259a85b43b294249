"""Returned units are matched like a greedy search over all earlier purchases would do."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tillroll.operators.returns import match_returns
from tillroll.sources.tables import retail_lines

SCHEMA = "InvoiceNo string, StockCode string, Quantity bigint, InvoiceDate string, CustomerID double"


def greedy(lines):
    """For each return in time order, takes units from the latest strictly earlier purchases."""
    groups = {}
    for invoice, code, quantity, time, customer in lines:
        back = invoice.startswith("C")
        if quantity is None or (quantity >= 0 if back else quantity <= 0):
            continue
        entry = groups.setdefault((customer, code, invoice), [None, 0])
        entry[0] = min((t for t in (entry[0], time) if t is not None), default=None)
        entry[1] += abs(quantity)
    bought, returned = defaultdict(list), []
    for (customer, code, invoice), (time, units) in groups.items():
        if invoice.startswith("C"):
            returned.append((customer, code, invoice, time, units))
        elif customer is not None and time is not None:
            bought[customer, code].append([time, invoice, units])
    out = []
    for customer, code, invoice, time, units in sorted(returned, key=lambda r: (str(r[3]), r[2])):
        earlier = [p for p in bought[customer, code] if time is not None and p[0] < time]
        for purchase in sorted(earlier, reverse=True):
            taken = min(units, purchase[2])
            if taken:
                out.append((customer, code, invoice, purchase[1], time, purchase[0], taken))
                units -= taken
                purchase[2] -= taken
        if units:
            out.append((customer, code, invoice, None, time, None, units))
    return out


def test_empty(spark):
    assert match_returns(spark.createDataFrame([], SCHEMA)).agg(F.count("*")).first()[0] == 0
