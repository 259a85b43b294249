"""What was valid, open or active at a time: versions as of a purchase, the order backlog, and
customers active over any run of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_money

#: log2 of the buckets of a daily sketch: its standard error is about 0.3 %, at most 128 KB.
SKETCH_BUCKETS = 17


def lines_as_of_rfm(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Every line with the spend and frequency that the customer history had at its time.

    A customer's versions travel as one sorted array, at most one entry for each load of the
    history. So the join is on the customer alone: Spark can split a customer with very many
    lines between tasks, and every line stays one row. Lines without a time or a valid version
    get nulls.
    """
    version = F.struct(F.col("dbt_valid_from").alias("start"), F.col("dbt_valid_to").alias("end"), "Monetary", "Frequency")
    versions = history.groupBy(F.col("CustomerId").alias("_customer")).agg(F.sort_array(F.collect_list(version)).alias("_versions"))
    time = F.col("InvoiceDate")
    valid = lambda v: (v["start"].isNull() | (v["start"] <= time)) & (v["end"].isNull() | (v["end"] > time))
    joined = lines.join(versions, F.col("CustomerID").cast("bigint") == F.col("_customer"), "left")
    found = F.when(time.isNotNull(), F.get(F.filter("_versions", valid), F.lit(0)))
    return joined.withColumn("_v", found).select(
        "InvoiceNo",
        "StockCode",
        "InvoiceDate",
        "CustomerID",
        "TotalPrice",
        "FileId",
        F.col("_v.start").alias("valid_from"),
        F.col("_v.Monetary").alias("known_monetary"),
        F.col("_v.Frequency").alias("known_frequency"),
    )


def calendar(first: Column, last: Column) -> Column:
    """All days from ``first`` to ``last``, as rows; none if one is null or they are reversed."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def open_orders_over_time(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Orders open on each day, and their value.

    An order opens on its day and closes on the last day a line of it ships; one with a line
    not shipped stays open. Each order adds one to its first day and takes one off its last, and
    running sums over the days give the backlog, so no order is compared with another.
    """
    shipped = F.col("l_shipdate").cast("date")
    lines = lineitem.groupBy("l_orderkey").agg(F.max(shipped).alias("last"), F.count_if(shipped.isNull()).alias("waiting"))
    rows = orders.select("o_orderkey", F.col("o_orderdate").cast("date").alias("first"), exact_money("o_totalprice").alias("value"))
    ends = rows.select(F.col("first").alias("a"), F.lit(None).cast("date").alias("b")).union(lineitem.select(F.lit(None), shipped))
    span = ends.agg(F.min("a").alias("a"), F.max("b").alias("b"))
    known = rows.where(F.col("first").isNotNull()).join(lines, F.col("o_orderkey") == F.col("l_orderkey"))
    end = F.when(F.col("waiting") == 0, F.col("last"))
    opened = known.where(end.isNull() | (end > F.col("first")))
    events = opened.select(
        F.inline(
            F.array(
                F.struct(F.col("first").alias("day"), F.lit(1).alias("n"), F.coalesce("value", F.lit(0)).alias("value")),
                F.struct(end.alias("day"), F.lit(-1).alias("n"), (-F.coalesce("value", F.lit(0))).alias("value")),
            )
        )
    )
    changes = events.where("day IS NOT NULL").groupBy("day").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # over one row for each day
    days = span.select(calendar(F.col("a"), F.col("b")).alias("day")).join(changes, "day", "left")
    return days.select(
        "day",
        F.coalesce(F.sum("n").over(until), F.lit(0)).alias("open_orders"),
        F.round(F.coalesce(F.sum("value").over(until), F.lit(0)), 2).cast("double").alias("open_value"),
    )


def daily_customers(lines: DataFrame) -> DataFrame:
    """(day, lines, customers): one summary per day. ``customers`` is a sketch of the distinct
    customers, and the sketches of any days can be merged."""
    sketch = F.hll_sketch_agg(F.col("CustomerID").cast("bigint"), SKETCH_BUCKETS)
    days = lines.where(F.col("InvoiceDate").isNotNull()).groupBy(F.col("InvoiceDate").cast("date").alias("day"))
    return days.agg(F.count(F.lit(1)).alias("lines"), sketch.alias("customers"))


def active_customers(summaries: DataFrame, days: int = 30) -> DataFrame:
    """(day, lines, active_customers) for every day from the first to the last summary: the day's
    lines, and about how many customers bought on it or the ``days`` - 1 days before."""
    span = summaries.agg(F.min("day").alias("a"), F.max("day").alias("b"))
    reached = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    merged = summaries.select(reached.alias("day"), "customers").groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))
    every = span.select(calendar(F.col("a"), F.col("b")).alias("day"))
    return (
        every.join(summaries.select("day", "lines"), "day", "left")
        .join(merged, "day", "left")
        .select("day", F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).alias("active_customers"))
    )
