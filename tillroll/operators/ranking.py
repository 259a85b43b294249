"""Product revenue per country and the top products of each country.

The plan is: partial aggregation on the map side (Spark's hash aggregate), one
shuffle on (Country, StockCode, Description), a broadcast of the three-row tier
lookup onto the already aggregated groups, then a per-country ``row_number``
filtered with a literal bound. Spark turns that filter into ``WindowGroupLimit``
both before and after the country shuffle, so even a country holding a third of
all product groups sends only its local top rows from each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The fixed country → customer tier lookup used by the ranking jobs.
CUSTOMER_TIERS = [
    ("United Kingdom", "High"),
    ("Germany", "Medium"),
    ("France", "Low"),
]

UNKNOWN_TIER = "Unknown"

PRODUCT_KEYS = ["Country", "StockCode", "Description"]


def customer_tier_lookup(spark: SparkSession, rows=CUSTOMER_TIERS) -> DataFrame:
    """The country → CustomerTier table as a local relation (always broadcastable)."""
    return spark.createDataFrame(list(rows), "Country string, CustomerTier string")


def join_customer_tier(
    df: DataFrame, lookup: DataFrame, default: str | None = None
) -> DataFrame:
    """Adds CustomerTier by exact Country match; unmatched rows get ``default`` (or null).

    The lookup is a fixed, tiny table, so it is broadcast and the join is map-side.
    """
    tiers = lookup.select(
        F.col("Country").alias("_tier_country"), F.col("CustomerTier").alias("_tier")
    )
    joined = df.join(F.broadcast(tiers), df["Country"] == tiers["_tier_country"], "left")
    tier = F.col("_tier") if default is None else F.coalesce(F.col("_tier"), F.lit(default))
    return joined.withColumn("CustomerTier", tier).drop("_tier_country", "_tier")


def line_amount(quantity: Column | str = "Quantity", price: Column | str = "UnitPrice") -> Column:
    """Quantity × UnitPrice as an exact decimal with six places."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("decimal(18,0)") * p.cast("decimal(18,6)")


def product_revenue(
    lines: DataFrame, lookup: DataFrame, round_to: int | None = 2, default_tier: str | None = UNKNOWN_TIER
) -> DataFrame:
    """Revenue and line count per (Country, StockCode, Description), with CustomerTier.

    ``round_to`` rounds the exact sum half away from zero; ``None`` keeps it unrounded.
    Lines without a price add nothing to revenue; a group with no priced line has null
    revenue. Null keys form their own groups. The tier is joined after aggregation:
    it depends on Country alone, so joining the much smaller grouped result is enough.
    """
    total = F.sum(line_amount())
    total = F.round(total, round_to) if round_to is not None else total
    grouped = lines.groupBy(*PRODUCT_KEYS).agg(
        total.cast("double").alias("TotalRevenue"),
        F.count(F.lit(1)).alias("OrderCount"),
    )
    tiered = join_customer_tier(grouped, lookup, default_tier)
    return tiered.select(
        "Country", "StockCode", "Description", "CustomerTier", "TotalRevenue", "OrderCount"
    )


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "Rank"
) -> DataFrame:
    """Numbers rows 1.. within each group by ``order`` and keeps ranks up to ``n``.

    The filter compares ``row_number`` with a literal, which Spark plans as a
    partial top-n before the shuffle and a final one after it.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


def rank_products(revenue: DataFrame, n: int = 5) -> DataFrame:
    """Keeps each country's top ``n`` products: revenue descending (nulls last), then
    StockCode and Description ascending (nulls last), so ties are broken deterministically."""
    order = [
        F.col("TotalRevenue").desc_nulls_last(),
        F.col("StockCode").asc_nulls_last(),
        F.col("Description").asc_nulls_last(),
    ]
    ranked = top_n_per_group(revenue, ["Country"], order, n)
    return ranked.withColumn("Rank", F.col("Rank").cast("int"))


def top_products(strict_lines: DataFrame, lookup: DataFrame, n: int = 5) -> DataFrame:
    """Cloud ranking: revenue rounded to cents before ranking; missing tiers become ``Unknown``."""
    return rank_products(product_revenue(strict_lines, lookup, 2, UNKNOWN_TIER), n)


def top_products_local(basic_lines: DataFrame, lookup: DataFrame, n: int = 5) -> DataFrame:
    """Local ranking: unrounded revenue; countries without a tier keep a null tier."""
    return rank_products(product_revenue(basic_lines, lookup, None, None), n)
