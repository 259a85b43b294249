"""Revenue by country, product and month with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import clean_string, exact_money
from tillroll.session import stored
from tillroll.sources.monthly import month_of

COLUMNS = ["Country", "StockCode", "month", "all_countries", "all_products", "all_months", "lines", "revenue", "invoices", "customers"]


def _counted_once(rows: DataFrame, by: list[str], key: str, name: str) -> DataFrame:
    """Adds marks that make a count of distinct ``key`` values a plain sum.

    ``rows`` has one row for each ``by``, ``key``, Country and month. At each level one row of a
    key is marked: one for each country and month, for each country, for each month, and in all.
    """

    def first(kept: list[str], order: list[str]) -> Column:
        return (F.row_number().over(Window.partitionBy(key, *by, *kept).orderBy(*order)) == 1).cast("bigint")

    return rows.withColumns({
        f"{name}_each": F.lit(1).cast("bigint"),
        f"{name}_all": first([], ["Country", "month"]),
        f"{name}_country": first(["Country"], ["month"]),
        f"{name}_month": first(["month"], ["Country"]),
    })


def _levels(lines: DataFrame, by: list[str]) -> DataFrame:
    """The four levels that keep or total countries and months, for each value of ``by``."""
    cell = [*by, "Country", "month"]
    sums = {"amount": F.sum("amount"), "n": F.sum("n")}
    parts = []
    for key, name in (("InvoiceNo", "invoices"), ("CustomerID", "customers")):
        kept = sums if name == "invoices" else {}
        # Few lines share a product and an invoice or customer, so they are sent on as they are.
        rows = lines.select(*cell, key, *kept).repartition(*by, key) if by else lines
        rows = rows.groupBy(*cell, key).agg(*[c.alias(k) for k, c in kept.items()]) if kept else rows.select(*cell, key).distinct()
        marks = [f"{name}_{level}" for level in ("each", "all", "country", "month")]
        parts.append(_counted_once(rows, by, key, name).groupBy(*cell).agg(*[F.sum(c).alias(c) for c in (*kept, *marks)]))
    cells = parts[0].unionByName(parts[1], allowMissingColumns=True)

    no_country, no_month = F.grouping("Country") == 1, F.grouping("month") == 1

    def distinct(name: str) -> Column:
        total = {level: F.sum(f"{name}_{level}") for level in ("each", "all", "country", "month")}
        return F.when(no_country & no_month, total["all"]).when(no_country, total["month"]).when(no_month, total["country"]).otherwise(total["each"])

    sets = [[*by, *kept] for kept in (["Country", "month"], ["Country"], ["month"], [])]
    return cells.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in cell]).agg(
        F.sum("n").alias("lines"),
        F.round(F.sum("amount"), 2).cast("double").alias("revenue"),
        distinct("invoices").alias("invoices"),
        distinct("customers").alias("customers"),
        no_country.alias("all_countries"),
        no_month.alias("all_months"),
    )


def revenue_cube(strict_lines: DataFrame) -> DataFrame:
    """Lines, revenue, invoices and customers for each combination of country, product and month,
    each of which is kept or totalled.

    A totalled column is null and flagged by ``all_...``, which tells it apart from a missing
    value. Invoices and customers are counted anew at every level: lines are first summed up to
    countries, products and months with marks that count each invoice and customer once, so
    only these few sums are repeated for the levels, never the lines.
    """
    lines = strict_lines.select(
        clean_string("Country").alias("Country"), "StockCode", month_of("InvoiceDate").alias("month"),
        "InvoiceNo", "CustomerID", exact_money("TotalPrice").alias("amount"), F.lit(1).alias("n"),
    )
    lines = stored(lines, "revenue_cube")
    products = _levels(lines, ["StockCode"]).withColumn("all_products", F.lit(False))
    totals = _levels(lines, []).withColumns({"StockCode": F.lit(None).cast("string"), "all_products": F.lit(True)})
    return products.select(COLUMNS).unionByName(totals.select(COLUMNS))
