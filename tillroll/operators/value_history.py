"""Type-2 history of customer RFM rows by comparing their values.

A version covers an unbroken run of loads in which a customer's row stays the same. It closes
at the first load where a value differs, whatever the purchase time says, or where the customer
is missing. A customer who comes back gets a new version.

The history is stored like that of :mod:`tillroll.operators.history`: each commit rewrites the
open versions only, and remembers the last load it applied.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import history

log = logging.getLogger(__name__)

COMPARED = ["Country", "Monetary", "Frequency", "LastPurchaseRecency"]
SCHEMA = (
    "CustomerId bigint, Country string, Monetary double, Frequency bigint, LastPurchaseRecency timestamp_ntz, "
    "opened_load bigint, closed_load bigint, dbt_scd_id string, dbt_updated_at timestamp_ntz, "
    "dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz"
)


def load_order(loads: DataFrame) -> DataFrame:
    """One row per load: its time, and its ``place`` (1, 2, ... by LoadId)."""
    times = loads.groupBy("LoadId").agg(F.max("LoadedAt").alias("at"))
    return times.withColumn("place", F.row_number().over(Window.orderBy("LoadId")))


def merge_loads(open_rows: DataFrame, loads: DataFrame) -> DataFrame:
    """The versions that follow from ``open_rows`` and all later ``loads``, with ``_closed``.

    The loads are applied in one pass over each customer's rows. Rows without a customer are
    left out, though their load counts; of several rows the load's best one stands for a
    customer (``history.latest_first_order``).
    """
    order = F.broadcast(load_order(loads))  # one row for each load
    named = loads.withColumn(history.KEY, F.col("CustomerID").cast("bigint")).where(F.col(history.KEY).isNotNull())
    best = Window.partitionBy(history.KEY, "LoadId").orderBy(*history.latest_first_order())
    picked = named.withColumn("_pick", F.row_number().over(best)).where("_pick = 1")
    fresh = picked.select(*history.VALUE_COLUMNS, "LoadId").join(order, "LoadId").withColumnRenamed("LoadId", "load")
    existing = open_rows.select(*history.VALUE_COLUMNS, F.col("opened_load").alias("load"), F.col("dbt_valid_from").alias("at"), F.lit(0).alias("place"))

    values = F.struct(*COMPARED)
    by_customer = Window.partitionBy(history.KEY).orderBy("place")
    follows = (F.lag("place").over(by_customer) == F.col("place") - 1) & F.lag(values).over(by_customer).eqNullSafe(values)
    rows = existing.unionByName(fresh).withColumn("_opens", (~F.coalesce(follows, F.lit(False))).cast("int"))
    runs = rows.withColumn("_run", F.sum("_opens").over(by_customer)).groupBy(history.KEY, "_run")
    first = F.min_by(F.struct(*COMPARED, F.col("load").alias("opened_load"), "at"), "place")
    versions = runs.agg(first.alias("v"), (F.max("place") + 1).alias("place"))
    after = order.select("place", F.col("LoadId").alias("closed_load"), F.col("at").alias("dbt_valid_to"))
    versions = versions.join(after, "place", "left")
    return versions.select(
        history.KEY,
        *[f"v.{name}" for name in COMPARED],
        "v.opened_load",
        "closed_load",
        F.md5(F.concat_ws("|", history.KEY, "v.opened_load")).alias("dbt_scd_id"),
        F.col("v.at").alias("dbt_updated_at"),
        F.col("v.at").alias("dbt_valid_from"),
        "dbt_valid_to",
        F.col("closed_load").isNotNull().alias("_closed"),
    )


def apply_loads(spark: SparkSession, loads: DataFrame, root: str) -> DataFrame:
    """Applies the loads after the last applied one to the history at ``root``; returns it.

    Loads that the history already has are skipped, so a replay changes nothing.
    """
    latest = history.latest_commit(spark, root)
    if latest and latest["last_load"] is not None:
        loads = loads.where(F.col("LoadId") > latest["last_load"])
    found = loads.agg(F.max("LoadId").alias("last"), F.count_if(F.col("CustomerID").isNull()).alias("unnamed")).first()
    if found["last"] is not None:
        if found["unnamed"]:
            log.warning("%d load rows without CustomerID set aside", found["unnamed"])
        number = latest["version"] if latest else 0
        merged = merge_loads(history.read_open(spark, root, schema=SCHEMA), loads)
        history.commit(spark, merged, root, number + 1, found["last"])
    return history.read_history(spark, root, schema=SCHEMA)
