"""The cube's counts of invoices and customers on small made-up rows."""

from datetime import datetime
from itertools import product

from tillroll.operators import cube

LINES = "Country string, StockCode string, InvoiceDate timestamp_ntz, InvoiceNo string, CustomerID double, TotalPrice double"


def _rows():
    """Invoices and customers that meet several countries, months and products, and missing values."""
    when = [datetime(2024, 1, 5), datetime(2024, 2, 5), None]
    places = ["France", " france", "Spain", None]
    return [(places[i * i % 4 if i % 3 else i // 5 % 4], "ABC"[i % 7 % 3], when[i * i % 5 % 3], str(i % 6), float(i % 4), i / 4) for i in range(90)]


def test_each_level_counts_invoices_and_customers_anew(spark):
    rows, expected = _rows(), {}
    for country, code, time, invoice, customer, _ in rows:
        values = (country and country.strip().upper(), code, time and time.date().replace(day=1))
        for total in product((False, True), repeat=3):
            cell = (*[None if t else v for v, t in zip(values, total)], *[total[0], total[1], total[2]])
            expected.setdefault(cell, []).append((invoice, customer))
    found = cube.revenue_cube(spark.createDataFrame(rows, LINES)).collect()
    got = {(r.Country, r.StockCode, r.month, r.all_countries, r.all_products, r.all_months): (r.lines, r.invoices, r.customers) for r in found}
    assert len(found) == len(got)
    assert got == {k: (len(v), len({i for i, _ in v}), len({c for _, c in v})) for k, v in expected.items()}


def test_only_sums_are_repeated_for_the_levels(spark):
    """Counting distinct values beside each other would repeat every line for each of them and each level."""
    plan = cube.revenue_cube(spark.createDataFrame(_rows(), LINES))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Expand [") == 2
