"""One document per customer for a customer API."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import clean_string, exact_money
from tillroll.operators.reports import RETURN_PREFIX

SCHEMA = (
    "CustomerId bigint, spend double, invoices bigint, first_purchase timestamp_ntz, last_purchase timestamp_ntz, "
    "countries array<string>, top_products array<string>, returned_units bigint"
)


def _by_spend(parts: DataFrame, name: str, out: str, most: int | None = None) -> DataFrame:
    """(CustomerId, out): the values of a column in order of the customer's spend, largest first,
    equal spend by the text."""
    spend = parts.where(F.col(name).isNotNull()).groupBy("CustomerId", name).agg(F.sum("spend").alias("spend"))
    if most is not None:
        order = Window.partitionBy("CustomerId").orderBy(F.desc("spend"), name)
        spend = spend.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most)
    found = F.sort_array(F.collect_list(F.struct((-F.col("spend")).alias("less"), F.col(name).alias("value"))))
    return spend.groupBy("CustomerId").agg(F.transform(found, lambda x: x["value"]).alias(out))


def customer_profiles(raw: DataFrame, strict_lines: DataFrame, top: int = 5) -> DataFrame:
    """Spend, invoices, first and last purchase, countries, favourite products and returned units
    of every customer with a cleaned line. Returns come from the raw lines, as cleaning drops them."""
    lines = strict_lines.select(
        F.col("CustomerID").cast("bigint").alias("CustomerId"), "InvoiceNo", "InvoiceDate", "StockCode",
        clean_string("Country").alias("Country"), exact_money("TotalPrice").alias("spend"),
    )
    totals = lines.groupBy("CustomerId").agg(
        F.round(F.sum("spend"), 2).cast("double").alias("spend"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.min("InvoiceDate").alias("first_purchase"),
        F.max("InvoiceDate").alias("last_purchase"),
    )
    returned = raw.where(F.col("InvoiceNo").startswith(RETURN_PREFIX)).groupBy(F.col("CustomerID").cast("bigint").alias("CustomerId"))
    returned = returned.agg((-F.sum("Quantity")).alias("returned_units"))
    found = totals.join(_by_spend(lines, "Country", "countries"), "CustomerId", "left")
    found = found.join(_by_spend(lines, "StockCode", "top_products", top), "CustomerId", "left").join(returned, "CustomerId", "left")
    nothing = F.array().cast("array<string>")
    return found.select(
        "CustomerId", "spend", "invoices", "first_purchase", "last_purchase",
        F.coalesce("countries", nothing).alias("countries"), F.coalesce("top_products", nothing).alias("top_products"),
        F.coalesce("returned_units", F.lit(0)).alias("returned_units"),
    )
