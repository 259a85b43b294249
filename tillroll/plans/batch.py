"""Read-only jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

``folder`` holds ``retail_lines.parquet``, ``country_tiers.parquet`` and the other
inputs. Nothing here writes; the jobs that publish results live in ``pipelines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    baskets,
    cleaning,
    cube,
    differences,
    history,
    marts,
    models,
    quality,
    ranking,
    reports,
    returns,
    rfm,
    sequences,
    similar,
    timelines,
)
from tillroll.session import materialize
from tillroll.sources import tables


RFM_COLUMNS = ["CustomerID", "Country", "Monetary", "Frequency", "LastPurchaseRecency"]


def _strict(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_strict(tables.retail_lines(spark, folder))


def _basic(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_basic(tables.retail_lines(spark, folder))


# ---------------------------------------------------------------- cleaning


def clean_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Local cleaning profile over all raw lines."""
    return _basic(spark, folder)


def clean_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Cloud cleaning profile over all raw lines."""
    return _strict(spark, folder)


# ---------------------------------------------------------------- ranking and RFM


def product_revenue_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue (rounded to cents) and line count of every product in every country."""
    lookup = ranking.customer_tier_lookup(spark)
    return ranking.product_revenue(_strict(spark, folder), lookup, 2, ranking.UNKNOWN_TIER)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's five highest-revenue products (cloud variant)."""
    return ranking.top_products(_strict(spark, folder), ranking.customer_tier_lookup(spark))


def top_products_local(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's five highest-revenue products over basic-cleaned lines (local variant)."""
    return ranking.top_products_local(_basic(spark, folder), ranking.customer_tier_lookup(spark))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, line count and latest purchase per (customer, country) over strict-cleaned lines."""
    return rfm.customer_rfm(_strict(spark, folder))


def top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customer-country rows with the largest spend."""
    return rfm.top_spenders(customer_rfm(spark, folder))


def stg_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Staged ranked products."""
    return marts.stg_product_revenue(top_products(spark, folder))


def stg_customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customer RFM, one row per customer."""
    return rfm.stg_customer_rfm(customer_rfm(spark, folder))


def multi_country_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers buying in several countries and the spend staging discards."""
    return rfm.multi_country_customers(customer_rfm(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """1..5 recency, frequency and spend scores of every staged customer."""
    return rfm.rfm_scores(stg_customer_rfm(spark, folder))


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate spend quartiles and 99th percentile per country."""
    return rfm.approx_spend_quantiles(customer_rfm(spark, folder))


# ---------------------------------------------------------------- marts


def country_customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers per normalized country with mean spend and mean line count."""
    return marts.country_customer_metrics(stg_customer_rfm(spark, folder), marts.NORMALIZED)


def country_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Top product per country with customer metrics, countries matched after cleaning."""
    return marts.country_performance(
        stg_product_revenue(spark, folder), stg_customer_rfm(spark, folder), marts.NORMALIZED
    )


def country_performance_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Top product per country with customer metrics, countries matched byte for byte."""
    return marts.country_performance(stg_product_revenue(spark, folder), stg_customer_rfm(spark, folder), marts.EXACT)


def country_tier_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Country performance with the lookup's tier and region, countries matched after cleaning."""
    return marts.country_tier_analysis(
        country_performance(spark, folder), tables.country_tiers(spark, folder), marts.NORMALIZED
    )


def country_tier_analysis_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Country tier analysis with exact, case-sensitive matches on both joins."""
    return marts.country_tier_analysis(
        country_performance_exact(spark, folder), tables.country_tiers(spark, folder), marts.EXACT
    )


def seed_load(spark: SparkSession, folder: str) -> DataFrame:
    """The country → tier and region lookup, as strings, unchanged."""
    seed = tables.country_tiers(spark, folder)
    return seed.select(*[seed[c].cast("string").alias(c) for c in ("Country", "Tier", "Region")])


# ---------------------------------------------------------------- quality


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Validation report of strict-cleaned lines; raises after it when an outcome is an error."""
    report = materialize(quality.validate_transactions(_strict(spark, folder)))
    quality.enforce(report)
    return report


def row_count_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Row-count gates of the three cloud transform stages."""
    strict = _strict(spark, folder)
    lookup = ranking.customer_tier_lookup(spark)
    stages = {
        "cleaned_input": strict,
        "ranked_products": ranking.top_products(strict, lookup),
        "customer_rfm": rfm.customer_rfm(strict),
    }
    return quality.row_count_report(stages, quality.STAGE_FLOORS)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the raw lines' columns that have any."""
    return quality.null_profile(tables.retail_lines(spark, folder))


def any_violation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether, and how often, raw lines carry a non-positive quantity or price."""
    return quality.any_violation(tables.retail_lines(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the five input tables."""
    names = ["retail_lines", "landed_files", "country_tiers", "rfm_loads", "legacy_cleaned"]
    return quality.table_shape({n: tables.read_table(spark, folder, n) for n in names})


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(stg_product_revenue(spark, folder), stg_customer_rfm(spark, folder))


def check_between(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_between(stg_product_revenue(spark, folder), stg_customer_rfm(spark, folder))


def check_length_between(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_length_between(stg_product_revenue(spark, folder))


def check_no_negative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_no_negative_revenue(stg_product_revenue(spark, folder))


def check_rank_at_most_5(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_rank_at_most_5(stg_product_revenue(spark, folder))


def check_unique_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids repeated in the latest warehouse RFM load."""
    return quality.check_unique_customer(tables.rfm_loads(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All fifteen data tests of the staged tables."""
    return quality.quality_report(stg_product_revenue(spark, folder), stg_customer_rfm(spark, folder))


# ---------------------------------------------------------------- reports


def monthly_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_country_revenue(_strict(spark, folder))


def invoice_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.invoice_summary(_strict(spark, folder))


def returns_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.returns_summary(tables.retail_lines(spark, folder))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_line_report(tables.retail_lines(spark, folder))


def description_variants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.description_variants(tables.retail_lines(spark, folder))


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_line_report(tables.retail_lines(spark, folder), tables.landed_files(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-purchase month's customers who buy in each later month."""
    return reports.cohort_retention(_strict(spark, folder))


def cohort_retention_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention split by the country of each customer's first purchase."""
    return reports.cohort_retention_by_country(_strict(spark, folder))


def product_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Returned over sold units per product and month."""
    return reports.product_return_rate(tables.retail_lines(spark, folder))


def basket_size_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean products and value per invoice for each country and month."""
    return reports.basket_size_trend(_strict(spark, folder))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue as its lines landed."""
    return reports.revenue_restatements(_strict(spark, folder), tables.landed_files(spark, folder))


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Returned units with the purchases they came from."""
    return returns.match_returns(tables.retail_lines(spark, folder))


def snapshot_merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What the customer history takes over from each warehouse load, and what it ignores."""
    return history.merge_audit(tables.rfm_loads(spark, folder))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers(_strict(spark, folder))


# ---------------------------------------------------------------- baskets


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together on at least 0.5 % of invoices, with support, confidence, lift."""
    return baskets.product_pairs(_strict(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every product set on at least 1 % of invoices."""
    return baskets.frequent_itemsets(_strict(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Splits raw lines into a cleaned table and a quarantine table with reasons.

    Both are written under ``root``; the reject counts per reason are logged.
    Returns the quarantined lines.
    """
    from tillroll.plans.pipelines import quarantine
    from tillroll.session import run_dir

    return quarantine(spark, tables.retail_lines(spark, folder), root or run_dir(spark, "quarantine_bad_lines"))


def repair_nanosecond_timestamps(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rewrites the legacy export with microsecond zoneless timestamps to a new path."""
    from tillroll.session import run_dir
    from tillroll.sources.repair import repair_nanoseconds

    target = target or f"{run_dir(spark, 'repair_nanosecond_timestamps')}/repaired"
    return repair_nanoseconds(spark, tables.table_path(folder, "legacy_cleaned"), target, ["InvoiceDate", "ExportedAt"])


# ---------------------------------------------------------------- models


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """K-means segments of customers by recency, frequency and spend."""
    return models.customer_segments(_strict(spark, folder))


def churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probabilities (no purchase within 90 days) of every customer."""
    return models.churn_model(_strict(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten recommended products per customer from collaborative filtering."""
    return models.product_recommendations(_strict(spark, folder))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue forecast per country for the four weeks after the data ends."""
    return models.revenue_forecast(_strict(spark, folder))


# ---------------------------------------------------------------- changes and times


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, invoices and customers by country, product and month, with all subtotals."""
    return cube.revenue_cube(_strict(spark, folder))


def load_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of customer RFM that each warehouse load added, removed or repeated."""
    return differences.load_differences(tables.rfm_loads(spark, folder), RFM_COLUMNS)


def open_orders_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Number and value of the orders that were open on each day."""
    return timelines.open_orders_over_time(tables.read_table(spark, folder, "orders"), tables.read_table(spark, folder, "lineitem"))


def similar_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Product texts that differ by one or two characters, likely typing errors."""
    return similar.similar_descriptions(tables.retail_lines(spark, folder))


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of products that at least a fifth of all customers bought in that order."""
    return sequences.purchase_sequences(_strict(spark, folder))
