"""Jobs that build and read the customer RFM history."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import zoneless
from tillroll.operators import cleaning, history, ranking, timelines, value_history
from tillroll.session import run_dir
from tillroll.sources import tables

log = logging.getLogger(__name__)

# Point in time read by ``scd2_as_of``.
AS_OF = datetime(2023, 1, 1)

# Upper bounds (exclusive) of the growing cuts replayed by ``rfm_history_from_batches``;
# the last cut takes every line.
HISTORY_CUTS = [datetime(2022, 7, 1), datetime(2023, 1, 1), None]


def replay_loads(spark: SparkSession, loads: DataFrame, root: str) -> DataFrame:
    """Applies every warehouse load, in LoadId order, to the history at ``root``.

    Within a load, rows with a null CustomerID are set aside (and counted) and the
    latest purchase represents a customer; exact repeated rows pick the same winner.
    All loads are applied in one commit by a single window pass per customer, which
    gives the same versions as applying them one at a time. Re-applying loads that
    are already in the history adds no versions.
    """
    keyed = loads.withColumn(history.KEY, F.col("CustomerID").cast("bigint"))
    batches = keyed.where(F.col(history.KEY).isNotNull()).select(*history.VALUE_COLUMNS, F.col("LoadId").alias("_seq"))
    history.apply_batches(spark, batches, root)
    # Counted with a one-column scan (the filter reaches the Parquet reader).
    skipped = loads.where(F.col("CustomerID").isNull()).count()
    if skipped:
        log.warning("%d load rows without CustomerID set aside", skipped)
    return history.read_history(spark, root)


def customer_rfm_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Type-2 history of customer RFM built by replaying every warehouse load."""
    root = root or run_dir(spark, "customer_rfm_history")
    return replay_loads(spark, tables.rfm_loads(spark, folder), root)


def snapshot_by_values(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Customer history that opens a version for every changed value, restated spend included,
    and closes the versions of customers who vanish from the warehouse loads."""
    return value_history.apply_loads(spark, tables.rfm_loads(spark, folder), root or run_dir(spark, "customer_value_history"))


def scd2_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every customer in the replayed history."""
    return history.current_rows(customer_rfm_snapshot(spark, folder))


def scd2_as_of(spark: SparkSession, folder: str, t: datetime = AS_OF) -> DataFrame:
    """Each customer's version valid at ``t`` in the replayed history."""
    return history.as_of(customer_rfm_snapshot(spark, folder), t)


def lines_as_of_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line with the customer's spend and frequency as known when it was sold."""
    lines = cleaning.clean_strict(tables.retail_lines(spark, folder))
    return timelines.lines_as_of_rfm(lines, customer_rfm_snapshot(spark, folder))


def history_from_lines(spark: SparkSession, strict_lines: DataFrame, root: str, cuts=HISTORY_CUTS) -> DataFrame:
    """Replays growing cuts of cleaned lines (InvoiceDate before each bound, the last
    cut taking every line) through the snapshot rules.

    Each line is tagged with the first cut containing it and aggregated once per
    (customer, country, cut); running sums over cuts then give every cut's RFM rows
    exactly, without scanning the lines once per cut. A (customer, country) with no
    new line in a cut is left out of that cut: its values equal an earlier cut's, so
    its purchase time cannot exceed the history's and it could not open a version.
    """
    segment = F.lit(len(cuts))
    for i, bound in reversed(list(enumerate(cuts))):
        if bound is not None:
            segment = F.when(F.col("InvoiceDate") < zoneless(bound), F.lit(i + 1)).otherwise(segment)
    parts = strict_lines.withColumn("_seg", segment).groupBy("CustomerID", "Country", "_seg").agg(
        F.sum(ranking.line_amount()).alias("_m"),
        F.count(F.lit(1)).alias("_f"),
        F.max("InvoiceDate").alias("_t"),
    )
    running = Window.partitionBy("CustomerID", "Country").orderBy("_seg").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = parts.select(
        "CustomerID",
        "Country",
        F.col("_seg").alias("_seq"),
        F.sum("_m").over(running).cast("double").alias("Monetary"),
        F.sum("_f").over(running).alias("Frequency"),
        F.max("_t").over(running).alias("LastPurchaseRecency"),
    )
    batches = cumulative.withColumn(history.KEY, F.col("CustomerID").cast("bigint")).where(
        F.col(history.KEY).isNotNull()
    )
    history.apply_batches(spark, batches.select(*history.VALUE_COLUMNS, "_seq"), root)
    return history.read_history(spark, root)


def rfm_history_from_batches(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """RFM history built from the invoice lines themselves, in three growing cuts."""
    root = root or run_dir(spark, "rfm_history_from_batches")
    strict = cleaning.clean_strict(tables.retail_lines(spark, folder))
    return history_from_lines(spark, strict, root)
