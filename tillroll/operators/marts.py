"""Warehouse staging models and the two country marts.

Staging upper-cases and trims product countries, but the customer model keeps raw
countries. Joined literally (``country_match="exact"``) most countries miss; the
default ``"normalized"`` cleans the customer and lookup sides the same way, which
is what the marts are meant to show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import clean_string, exact_mean_rounded, round_money, surrogate_key

NORMALIZED = "normalized"
EXACT = "exact"


def stg_product_revenue(ranked: DataFrame) -> DataFrame:
    """Country and Description cleaned, revenue rounded to cents, Rank renamed ProductRank."""
    return ranked.select(
        clean_string("Country").alias("Country"),
        "StockCode",
        clean_string("Description").alias("Description"),
        "CustomerTier",
        round_money("TotalRevenue").alias("TotalRevenue"),
        "OrderCount",
        F.col("Rank").alias("ProductRank"),
    )


def country_customer_metrics(staged_customers: DataFrame, country_match: str = NORMALIZED) -> DataFrame:
    """Per country: distinct staged customers and their mean spend and mean line count.

    With ``normalized`` the country is cleaned first, so case and spacing variants
    merge; with ``exact`` raw country texts stay apart. Means are exact, then rounded.
    """
    country = clean_string("Country") if country_match == NORMALIZED else F.col("Country")
    return (
        staged_customers.withColumn("Country", country)
        .groupBy("Country")
        .agg(
            F.count_distinct("CustomerId").alias("CustomerCount"),
            exact_mean_rounded("Monetary").alias("AvgCustomerSpend"),
            exact_mean_rounded("Frequency", scale=0).alias("AvgOrderFrequency"),
        )
    )


def country_performance(
    staged_products: DataFrame, staged_customers: DataFrame, country_match: str = NORMALIZED
) -> DataFrame:
    """Each country's top staged product with the country's customer metrics and a row id.

    Both sides are small (one row per country), so the join is broadcast by Spark's
    own size estimate or, at run time, by adaptive execution.
    """
    if country_match not in (NORMALIZED, EXACT):
        raise ValueError(f"country_match must be {NORMALIZED!r} or {EXACT!r}")
    top = staged_products.where(F.col("ProductRank") == 1)
    metrics = country_customer_metrics(staged_customers, country_match).withColumnRenamed("Country", "_m_country")
    joined = top.join(metrics, top["Country"] == metrics["_m_country"], "left")
    return joined.select(
        surrogate_key("Country", "Description").alias("row_id"),
        "Country",
        F.col("Description").alias("TopProduct"),
        "TotalRevenue",
        "CustomerCount",
        "AvgCustomerSpend",
        "AvgOrderFrequency",
    ).orderBy(F.col("TotalRevenue").desc_nulls_last())


def country_tier_analysis(
    performance: DataFrame, seed: DataFrame, country_match: str = NORMALIZED
) -> DataFrame:
    """Country performance with the lookup's Tier and Region (not the ranking's CustomerTier)."""
    if country_match not in (NORMALIZED, EXACT):
        raise ValueError(f"country_match must be {NORMALIZED!r} or {EXACT!r}")
    key = clean_string("Country") if country_match == NORMALIZED else F.col("Country")
    tiers = seed.select(key.alias("_t_country"), "Tier", "Region")
    joined = performance.join(tiers, performance["Country"] == tiers["_t_country"], "left")
    return joined.select(
        "Country",
        "TopProduct",
        "TotalRevenue",
        "Tier",
        "CustomerCount",
        "Region",
        "AvgCustomerSpend",
    ).orderBy(F.col("TotalRevenue").desc_nulls_last())
