"""Models and approximate answers: held-out quality, shapes, and error bounds."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.operators import cleaning, rfm
from tillroll.sources import tables


@pytest.fixture(scope="module")
def strict(spark):
    return cleaning.clean_strict(tables.retail_lines(spark, os.path.join(data_root(), "sf0.01")))


def test_approximate_quantiles_within_rank_error(strict):
    table = rfm.customer_rfm(strict)
    got = {r.Country: r for r in rfm.approx_spend_quantiles(table).collect()}
    spends = {}
    for r in table.select(F.col("Country"), "Monetary").collect():
        key = None if r.Country is None else r.Country.strip("  ").upper()
        spends.setdefault(key, []).append(r.Monetary)
    for country, values in spends.items():
        values.sort()
        n = len(values)
        row = got[country]
        assert row.customers == n
        for p, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
            target = math.ceil(p * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
