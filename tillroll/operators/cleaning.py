"""Cleaning profiles for raw invoice lines.

Two profiles exist because two deployments cleaned differently:

* ``clean_basic`` (local runs) keeps lines with a customer and a positive quantity.
  Prices of zero or below and missing descriptions survive.
* ``clean_strict`` (cloud runs) also needs a description and a positive price, and
  adds the unrounded line total ``TotalPrice``.

Neither removes repeated lines: repeats are real purchases as far as the export knows.
Both turn a NaN price and the description token ``NA`` into null first, then filter,
then parse InvoiceDate, so a bad date on a dropped line never fails a run, while a bad
date on a kept line does (ANSI parsing raises). ``quarantine_lines`` instead routes
every failing line, bad dates included, to a rejected set with the first rule it broke.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    INVOICE_DATE_PATTERN,
    invoice_time_unparseable,
    nan_to_null,
    parse_invoice_time,
    token_to_null,
)

# Rejection reasons of strict cleaning, in the order the rules are checked.
REJECT_REASONS = [
    "customer_missing",
    "description_missing",
    "quantity_not_positive",
    "price_not_positive",
    "date_unparseable",
]


def normalize_missing(df: DataFrame) -> DataFrame:
    """NaN prices and the ``NA`` description token become null; columns keep their order."""
    return df.withColumns(
        {
            "UnitPrice": nan_to_null("UnitPrice"),
            "Description": token_to_null("Description"),
        }
    )


def basic_keep() -> Column:
    return F.col("CustomerID").isNotNull() & (F.col("Quantity") > 0)


def strict_keep() -> Column:
    return (
        F.col("CustomerID").isNotNull()
        & F.col("Description").isNotNull()
        & (F.col("Quantity") > 0)
        & (F.col("UnitPrice") > 0)
    )


def clean_basic(raw: DataFrame, date_pattern: str = INVOICE_DATE_PATTERN) -> DataFrame:
    """Local profile: customer present, quantity positive, InvoiceDate parsed."""
    df = normalize_missing(raw)
    return df.where(basic_keep()).withColumn(
        "InvoiceDate", parse_invoice_time("InvoiceDate", date_pattern)
    )


def clean_strict(raw: DataFrame, date_pattern: str = INVOICE_DATE_PATTERN) -> DataFrame:
    """Cloud profile: customer and description present, quantity and price positive,
    ``TotalPrice = Quantity × UnitPrice`` added, InvoiceDate parsed."""
    df = normalize_missing(raw).where(strict_keep())
    return df.withColumn("InvoiceDate", parse_invoice_time("InvoiceDate", date_pattern)).withColumn(
        "TotalPrice", F.col("Quantity") * F.col("UnitPrice")
    )


def reject_reason(date_pattern: str = INVOICE_DATE_PATTERN) -> Column:
    """The first strict-cleaning rule a raw line fails, or null when it passes every rule."""
    desc = token_to_null("Description")
    price = nan_to_null("UnitPrice")
    return (
        F.when(F.col("CustomerID").isNull(), F.lit(REJECT_REASONS[0]))
        .when(desc.isNull(), F.lit(REJECT_REASONS[1]))
        .when(F.coalesce(F.col("Quantity") <= 0, F.lit(True)), F.lit(REJECT_REASONS[2]))
        .when(F.coalesce(price <= 0, F.lit(True)), F.lit(REJECT_REASONS[3]))
        .when(invoice_time_unparseable("InvoiceDate", date_pattern), F.lit(REJECT_REASONS[4]))
    )


def quarantine_lines(
    raw: DataFrame, date_pattern: str = INVOICE_DATE_PATTERN
) -> tuple[DataFrame, DataFrame]:
    """Splits raw lines into (cleaned, rejected).

    ``cleaned`` equals ``clean_strict`` over the lines that pass every rule; ``rejected``
    holds the other raw lines unchanged plus ``reason``. Together they cover the input
    exactly once, and a bad date lands in ``rejected`` instead of failing the job.
    """
    tagged = raw.withColumn("reason", reject_reason(date_pattern))
    rejected = tagged.where(F.col("reason").isNotNull())
    passed = tagged.where(F.col("reason").isNull()).drop("reason")
    cleaned = clean_strict(passed, date_pattern)
    return cleaned, rejected
