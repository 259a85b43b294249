"""Removing inactive customers from the stored outputs of the cloud daily run."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import INVOICE_DATE_PATTERN, zoneless
from tillroll.operators import history
from tillroll.session import run_dir
from tillroll.sources import tables

log = logging.getLogger(__name__)

#: Customers whose last line is from before this time are erased by default.
INACTIVE_SINCE = datetime(2023, 1, 1)


def inactive_customers(raw: DataFrame, since: datetime) -> DataFrame:
    """Ids (CustomerID) of customers whose latest line, returns included, is older than ``since``.
    Missing and unreadable dates don't count; customers without any other date are kept."""
    time = F.try_to_timestamp("InvoiceDate", F.lit(INVOICE_DATE_PATTERN)).cast("timestamp_ntz")
    latest = raw.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(F.max(time).alias("latest"))
    return latest.where(F.col("latest") < zoneless(since)).select("CustomerID")


def _replace(spark: SparkSession, rows: DataFrame, path: str, scratch: str, *partitions: str) -> None:
    """Replaces all files under ``path`` by ``rows``, which may be read from there."""
    rows.write.partitionBy(*partitions).parquet(scratch)
    spark.read.schema(rows.schema).parquet(scratch).write.mode("overwrite").partitionBy(*partitions).parquet(path)


def erase_customers(spark: SparkSession, erased: DataFrame, root: str) -> None:
    """Removes customers from the outputs that ``pipelines.cloud_daily_etl`` wrote under ``root``.

    Cleaned lines stay, without the customer's id, so sales figures don't change. RFM rows and
    all history versions go, and the history is left with one commit, so no earlier state can
    be read. Each table is written aside first; running it again after a failure completes it.
    """
    scratch = run_dir(spark, "erasure")
    lines = spark.read.parquet(f"{root}/cleaned_lines")
    found = erased.withColumn("_erased", F.lit(True))
    hidden = lines.join(found, "CustomerID", "left").withColumn("CustomerID", F.when(F.col("_erased").isNull(), F.col("CustomerID")))
    _replace(spark, hidden.select(lines.columns), f"{root}/cleaned_lines", f"{scratch}/cleaned_lines")

    ids = erased.select(F.col("CustomerID").cast("bigint").alias("_id"))
    for name in ("customer_rfm", "warehouse/customer_rfm", "marts/stg_customer_rfm"):
        rows = spark.read.parquet(f"{root}/{name}")
        kept = rows.join(ids, F.col("CustomerID").cast("bigint") == F.col("_id"), "left_anti")
        _replace(spark, kept, f"{root}/{name}", f"{scratch}/{name}")

    past = f"{root}/marts/customer_rfm_history"
    latest = history.latest_commit(spark, past)
    kept = history.read_history(spark, past).join(ids, F.col(history.KEY) == F.col("_id"), "left_anti")
    kind = F.when(F.col("dbt_valid_to").isNull(), "open").otherwise("closed")
    _replace(spark, kept.withColumns({"v": F.lit(latest["version"]), "kind": kind}), f"{past}/data", f"{scratch}/history", "v", "kind")
    spark.catalog.refreshByPath(root)


def erase_inactive(spark: SparkSession, folder: str, root: str, since: datetime = INACTIVE_SINCE) -> DataFrame:
    """Erases the customers of ``folder`` who stopped buying before ``since`` from a daily run's
    outputs under ``root``; logs how many, and returns the cleaned lines."""
    inactive_customers(tables.retail_lines(spark, folder), since).write.parquet(path := f"{run_dir(spark, 'inactive')}/ids")
    erased = spark.read.parquet(path)
    log.warning("%d inactive customers erased from %s", erased.count(), root)
    erase_customers(spark, erased, root)
    return spark.read.parquet(f"{root}/cleaned_lines")
