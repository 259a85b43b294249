"""Customer recency / frequency / monetary metrics and what is derived from them.

``Frequency`` counts purchase lines, not invoices, and ``LastPurchaseRecency`` is the
time of the latest purchase, not an age: the names are kept because downstream
tables use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import clean_string, round_money, zoneless
from tillroll.operators.ranking import line_amount, top_n_per_group
from tillroll.operators.ranks import score_cuts
from tillroll.session import materialize

RFM_KEYS = ["CustomerID", "Country"]


def customer_rfm(lines: DataFrame) -> DataFrame:
    """One row per (CustomerID, Country) with Monetary (unrounded exact sum of line
    amounts, null when no line has a price), Frequency (lines, repeats counted) and
    LastPurchaseRecency (latest InvoiceDate).

    Spark aggregates partially on the map side, so a customer or country holding a
    large share of the lines is already collapsed before the shuffle.
    """
    return lines.groupBy(*RFM_KEYS).agg(
        F.sum(line_amount()).cast("double").alias("Monetary"),
        F.count(F.lit(1)).alias("Frequency"),
        F.max("InvoiceDate").alias("LastPurchaseRecency"),
    )


def sort_by_spend(rfm: DataFrame) -> DataFrame:
    """Whole-result order for written RFM datasets: Monetary descending, nulls last."""
    return rfm.orderBy(F.col("Monetary").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in RFM_KEYS])


def best_row_order() -> list[Column]:
    """Which of a customer's country rows staging keeps: largest rounded spend, then
    latest purchase, then Country ascending."""
    return [
        F.col("Monetary").desc_nulls_last(),
        F.col("LastPurchaseRecency").desc_nulls_last(),
        F.col("Country").asc_nulls_last(),
    ]


def stg_customer_rfm(rfm: DataFrame) -> DataFrame:
    """Staged RFM: integer CustomerId, spend rounded to cents, one row per customer.

    A customer who bought in several countries keeps only the row with the largest
    rounded spend; the other rows' spend is discarded by design (see multi_country_customers).
    The per-customer pick is a ``row_number() = 1`` over already aggregated rows.
    """
    staged = rfm.select(
        F.col("CustomerID").cast("bigint").alias("CustomerId"),
        "Country",
        round_money("Monetary").alias("Monetary"),
        "Frequency",
        "LastPurchaseRecency",
    )
    best = top_n_per_group(staged, ["CustomerId"], best_row_order(), 1, "_pick")
    return best.drop("_pick")


def top_spenders(rfm: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer-country rows with the largest spend, numbered by ``position``.

    ``orderBy().limit()`` plans as a per-partition top-n merged on one task, so only
    ``n`` rows per partition ever move.
    """
    order = [
        F.col("Monetary").desc_nulls_last(),
        F.col("CustomerID").asc_nulls_last(),
        F.col("Country").asc_nulls_last(),
    ]
    top = rfm.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "CustomerID",
        "Country",
        "Monetary",
        "Frequency",
        "LastPurchaseRecency",
    )


def multi_country_customers(rfm: DataFrame) -> DataFrame:
    """Customers with rows in two or more (raw) countries, and the spend staging drops.

    One shuffle on CustomerId over the aggregated RFM rows computes the count, the
    exact total and the kept row together, instead of joining staging back in.
    """
    staged = rfm.select(
        F.col("CustomerID").cast("bigint").alias("CustomerId"),
        "Country",
        F.col("Monetary").alias("_raw_monetary"),
        round_money("Monetary").alias("Monetary"),
        "LastPurchaseRecency",
    )
    by_customer = Window.partitionBy("CustomerId")
    ordered = by_customer.orderBy(*best_row_order())
    exact = F.col("_raw_monetary").cast("decimal(28,6)")
    total = F.round(F.sum(exact).over(by_customer), 2)
    picked = (
        staged.withColumn("country_count", F.count(F.lit(1)).over(by_customer))
        .withColumn("_total", total)
        .withColumn("_pick", F.row_number().over(ordered))
        .where((F.col("_pick") == 1) & (F.col("country_count") >= 2))
    )
    return picked.select(
        "CustomerId",
        "country_count",
        F.col("_total").cast("double").alias("total_monetary"),
        F.col("Country").alias("kept_country"),
        F.col("Monetary").alias("kept_monetary"),
        F.round(F.col("_total") - F.col("Monetary").cast("decimal(28,2)"), 2)
        .cast("double")
        .alias("discarded_monetary"),
    )


def rfm_scores(staged: DataFrame) -> DataFrame:
    """Scores each staged customer 1..5 on recency, frequency and spend by position.

    ``f_score = 1 + floor(5 × customers with smaller Frequency / n)``, ``m_score``
    likewise for Monetary, and ``r_score`` counts customers with *larger* recency_days
    (older purchases). Equal values get equal scores. Four cut-off values per score,
    from a distributed rank, decide for every customer without a join.
    """
    # The staged customers feed the quantiles, the ranks and the scores: computed once.
    staged = materialize(staged)
    # Two scalars, read once: the reference time and the number of customers.
    stats = staged.agg(
        F.max("LastPurchaseRecency").alias("latest"), F.count(F.lit(1)).alias("n")
    ).first()
    n = stats["n"]
    if not n:
        return staged.sparkSession.createDataFrame(
            [], "CustomerId bigint, recency_days int, r_score int, f_score int, m_score int, rfm_cell string"
        )
    t = zoneless(stats["latest"]) + F.expr("INTERVAL 1 DAY")
    # Whole days between two zoneless timestamps, rounded down (no time zone involved).
    micros = F.timestamp_diff("MICROSECOND", F.col("LastPurchaseRecency"), t)
    base = staged.withColumn("recency_days", F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    base = base.withColumn("_neg_recency", -F.col("recency_days"))
    cuts = score_cuts(base, ["Frequency", "Monetary", "_neg_recency"], 5, n)

    def score(c: str) -> Column:
        reached = sum((F.when(F.col(c).cast("double") >= cut, 1).otherwise(0) for cut in cuts[c]), F.lit(1))
        return F.when(F.col(c).isNotNull(), reached).cast("int")

    out = base.select(
        "CustomerId",
        "recency_days",
        score("_neg_recency").alias("r_score"),
        score("Frequency").alias("f_score"),
        score("Monetary").alias("m_score"),
    )
    return out.withColumn(
        "rfm_cell",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")),
    )


def approx_spend_quantiles(rfm: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per normalized country: customers and approximate 25/50/75/99th spend percentiles.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is a partial
    aggregate like any sum; ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    q = F.percentile_approx("Monetary", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = (
        rfm.withColumn("Country", clean_string("Country"))
        .groupBy("Country")
        .agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
    )
    return agg.select(
        "Country",
        "customers",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        F.col("_q")[3].alias("p99"),
    )
