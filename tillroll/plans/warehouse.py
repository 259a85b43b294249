"""Jobs that publish reporting tables: a combined sales history, a star schema, and the
staged models and marts as named tables. Each run replaces what the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import clean_string, exact_money, exact_sum_rounded, nanos_to_micros_ntz, surrogate_key
from tillroll.operators import cleaning, marts, profiles, quality, ranking, rfm, timelines
from tillroll.session import run_dir
from tillroll.sources import files, keyed, monthly, tables

# Value of the old export's InvoiceDate that stands for a missing date.
NO_DATE = -1

HISTORY_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
    "TotalPrice", "source",
]


def clean_legacy(export: DataFrame) -> DataFrame:
    """The old export under the strict rules, its nanosecond times floored to microseconds."""
    kept = cleaning.normalize_missing(export).where(cleaning.strict_keep())
    time = F.when(F.col("InvoiceDate") != NO_DATE, nanos_to_micros_ntz("InvoiceDate"))
    return kept.withColumns({"InvoiceDate": time, "TotalPrice": F.col("Quantity") * F.col("UnitPrice")})


def legacy_backfill(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One clean sales history of the old export and the current lines, and customer RFM
    over both, written to ``sales_history`` and ``customer_rfm`` under ``root``."""
    root = root or run_dir(spark, "legacy_backfill")
    current = cleaning.clean_strict(tables.retail_lines(spark, folder)).withColumn("source", F.lit("current"))
    legacy = clean_legacy(tables.legacy_cleaned(spark, folder)).withColumn("source", F.lit("legacy"))
    both = current.select(*HISTORY_COLUMNS).unionByName(legacy.select(*HISTORY_COLUMNS))
    files.write_parquet(both, f"{root}/sales_history")
    history = spark.read.parquet(f"{root}/sales_history")
    files.write_parquet(rfm.customer_rfm(history), f"{root}/customer_rfm")
    return history


# ---------------------------------------------------------------- star schema


def check_resolves(facts: DataFrame, dimension: DataFrame, key: str) -> None:
    """Raises ``QualityError`` unless every ``key`` of the facts occurs once in the dimension."""
    found = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("_found"))
    wrong = facts.select(key).distinct().join(found, key, "left").where(F.coalesce("_found", F.lit(0)) != 1)
    if not wrong.isEmpty():
        raise quality.QualityError(f"sales facts do not resolve to one row each by {key}")


def sales_star_schema(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Writes ``sales`` and its dimensions ``product``, ``customer`` and ``country`` under
    ``root``, checks that all keys resolve, and returns the facts.

    A product with several descriptions shows the smallest text. Products and countries
    come from one small table of their combinations, so the lines are read twice in all.
    """
    root = root or run_dir(spark, "sales_star_schema")
    lines = cleaning.clean_strict(tables.retail_lines(spark, folder)).select(
        "InvoiceNo",
        "StockCode",
        "Description",
        F.col("CustomerID").cast("bigint").alias("CustomerId"),
        clean_string("Country").alias("Country"),
        F.col("InvoiceDate").cast("date").alias("day"),
        "Quantity",
        "TotalPrice",
    )
    keys = {"product_key": F.md5("StockCode"), "country_key": surrogate_key("Country")}
    facts = (
        lines.groupBy("InvoiceNo", "StockCode", "CustomerId", "Country", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("Quantity").alias("units"),
            exact_sum_rounded("TotalPrice").alias("revenue"),
        )
        .withColumns(keys)
        .select("InvoiceNo", "product_key", "CustomerId", "country_key", "day", "lines", "units", "revenue")
    )
    files.write_parquet(facts, f"{root}/sales")
    facts = spark.read.parquet(f"{root}/sales")

    pairs = lines.groupBy("StockCode", "Country").agg(F.min("Description").alias("Description"))
    files.write_parquet(pairs.withColumns(keys), f"{root}/product_countries")
    pairs = spark.read.parquet(f"{root}/product_countries")
    products = pairs.groupBy("product_key", "StockCode").agg(F.min("Description").alias("Description"))
    tiers = (
        tables.country_tiers(spark, folder)
        .groupBy(clean_string("Country").alias("Country"))
        .agg(F.min(F.struct("Tier", "Region")).alias("tier"))
    )
    countries = pairs.select("country_key", "Country").distinct().join(tiers, "Country", "left")
    dimensions = {
        "product": ("product_key", products),
        "customer": ("CustomerId", facts.select("CustomerId").distinct()),
        "country": ("country_key", countries.select("country_key", "Country", "tier.Tier", "tier.Region")),
    }
    for name, (key, dimension) in dimensions.items():
        files.write_parquet(dimension, f"{root}/{name}")
        check_resolves(facts, spark.read.parquet(f"{root}/{name}"), key)
    return facts


# ---------------------------------------------------------------- named models


def describe_table(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: place, type, rows, nulls and distinct values."""
    stats = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(place).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(field.name).isNull()).alias("null_count"),
            F.count_distinct(field.name).alias("distinct_count"),
        )
        for place, field in enumerate(table.schema, start=1)
    ]
    return table.agg(F.array(*stats).alias("columns")).select(F.inline("columns"))


def materialize_models(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stores both staged models and both marts as tables under their own names, with their
    files under ``root``, and describes the columns of the stored tables.

    The marts are built from the stored staged models. No data test runs, so a failing test
    never keeps a table from being refreshed.
    """
    root = root or run_dir(spark, "materialize_models")

    def store(name: str, model: DataFrame) -> DataFrame:
        model.write.mode("overwrite").format("parquet").option("path", f"{root}/{name}").saveAsTable(name)
        return spark.table(name)

    strict = cleaning.clean_strict(tables.retail_lines(spark, folder))
    ranked = ranking.top_products(strict, ranking.customer_tier_lookup(spark))
    products = store("stg_product_revenue", marts.stg_product_revenue(ranked))
    customers = store("stg_customer_rfm", rfm.stg_customer_rfm(rfm.customer_rfm(strict)))
    performance = store("country_performance", marts.country_performance(products, customers))
    tiers = tables.country_tiers(spark, folder)
    store("country_tier_analysis", marts.country_tier_analysis(performance, tiers))
    names = ["stg_product_revenue", "stg_customer_rfm", "country_performance", "country_tier_analysis"]
    described = [describe_table(spark.table(name), name) for name in names]
    return described[0].unionByName(described[1]).unionByName(described[2]).unionByName(described[3])


# ---------------------------------------------------------------- tables kept by month and day


def sales_by_month_table(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Keeps the cleaned lines in a table partitioned by month, and describes its months.

    All files but the newest are added at once, as in a first load, and then the newest, as in
    a daily run. ``last_file`` is a month's file that landed last; files without an entry in
    ``landed_files`` count as landing after all others.
    """
    path = path or f"{run_dir(spark, 'sales_by_month')}/sales"
    lines = cleaning.clean_strict(tables.retail_lines(spark, folder))
    landed = tables.landed_files(spark, folder).select("FileId", "LandedAt")
    arrival = F.struct(F.col("LandedAt").isNull().alias("unlisted"), "LandedAt", "FileId")
    newest = landed.agg(F.max(arrival)["FileId"].alias("id")).first()["id"]
    monthly.add_lines(spark, lines.where(~F.col("FileId").eqNullSafe(F.lit(newest))), path)
    monthly.add_lines(spark, lines.where(F.col("FileId") == F.lit(newest)), path)
    parts = monthly.read_months(spark, path).groupBy("month", "FileId").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(exact_money("TotalPrice")).alias("revenue")
    )
    return parts.join(landed, "FileId", "left").groupBy("month").agg(
        F.sum("lines").alias("lines"),
        F.round(F.sum("revenue"), 2).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("files"),
        F.max(arrival)["FileId"].alias("last_file"),
    )


def active_customers_rolling(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Stores a summary of each day's customers, and from these tells how many were active in the
    30 days up to each day."""
    path = path or f"{run_dir(spark, 'active_customers')}/days"
    files.write_parquet(timelines.daily_customers(cleaning.clean_strict(tables.retail_lines(spark, folder))), path)
    return timelines.active_customers(spark.read.parquet(path))


def customer_profiles(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Writes one JSON document per customer, in place of the customer's earlier one."""
    path = path or f"{run_dir(spark, 'customer_profiles')}/documents"
    raw, options = tables.retail_lines(spark, folder), {"timestampNTZFormat": files.MICROS_NTZ_FORMAT, "ignoreNullFields": False}
    found = profiles.customer_profiles(raw, cleaning.clean_strict(raw)).persist()
    keyed.merge_rows(found, path, ["CustomerId"], format="json", **options)
    found.unpersist()
    return keyed.keyed_rows(spark, path, profiles.SCHEMA, format="json", **options)
