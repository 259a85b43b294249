"""Each read-only job equals its DuckDB statement, on the small tables and on the
copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root
from tillroll.plans import batch
from tillroll.plans import reference_sql as sql

PAIRS = [
    ("clean_basic", sql.CLEAN_BASIC_SQL),
    ("clean_strict", sql.CLEAN_STRICT_SQL),
    ("product_revenue_agg", sql.PRODUCT_REVENUE_AGG_SQL),
    ("top_products", sql.TOP_PRODUCTS_SQL),
    ("top_products_local", sql.TOP_PRODUCTS_LOCAL_SQL),
    ("customer_rfm", sql.CUSTOMER_RFM_SQL),
    ("top_spenders", sql.TOP_SPENDERS_SQL),
    ("stg_product_revenue", sql.STG_PRODUCT_REVENUE_SQL),
    ("stg_customer_rfm", sql.STG_CUSTOMER_RFM_SQL),
    ("multi_country_customers", sql.MULTI_COUNTRY_CUSTOMERS_SQL),
    ("rfm_scores", sql.RFM_SCORES_SQL),
    ("country_customer_metrics", sql.COUNTRY_CUSTOMER_METRICS_SQL),
    ("country_performance", sql.COUNTRY_PERFORMANCE_SQL),
    ("country_performance_exact", sql.COUNTRY_PERFORMANCE_EXACT_SQL),
    ("country_tier_analysis", sql.COUNTRY_TIER_ANALYSIS_SQL),
    ("country_tier_analysis_exact", sql.COUNTRY_TIER_ANALYSIS_EXACT_SQL),
    ("seed_load", sql.SEED_LOAD_SQL),
    ("validate_transactions", sql.VALIDATE_TRANSACTIONS_SQL),
    ("row_count_gate", sql.ROW_COUNT_GATE_SQL),
    ("null_profile", sql.NULL_PROFILE_SQL),
    ("any_violation", sql.ANY_VIOLATION_SQL),
    ("table_shape", sql.TABLE_SHAPE_SQL),
    ("check_not_null", sql.CHECK_NOT_NULL_SQL),
    ("check_between", sql.CHECK_BETWEEN_SQL),
    ("check_length_between", sql.CHECK_LENGTH_BETWEEN_SQL),
    ("check_no_negative_revenue", sql.CHECK_NO_NEGATIVE_REVENUE_SQL),
    ("check_rank_at_most_5", sql.CHECK_RANK_AT_MOST_5_SQL),
    ("check_unique_customer", sql.CHECK_UNIQUE_CUSTOMER_SQL),
    ("quality_report", sql.QUALITY_REPORT_SQL),
    ("monthly_country_revenue", sql.MONTHLY_COUNTRY_REVENUE_SQL),
    ("invoice_summary", sql.INVOICE_SUMMARY_SQL),
    ("returns_summary", sql.RETURNS_SUMMARY_SQL),
    ("duplicate_line_report", sql.DUPLICATE_LINE_REPORT_SQL),
    ("description_variants", sql.DESCRIPTION_VARIANTS_SQL),
    ("late_line_report", sql.LATE_LINE_REPORT_SQL),
    ("cohort_retention", sql.COHORT_RETENTION_SQL),
    ("cohort_retention_by_country", sql.COHORT_RETENTION_BY_COUNTRY_SQL),
    ("product_return_rate", sql.PRODUCT_RETURN_RATE_SQL),
    ("basket_size_trend", sql.BASKET_SIZE_TREND_SQL),
    ("revenue_restatements", sql.REVENUE_RESTATEMENTS_SQL),
    ("snapshot_merge_audit", sql.SNAPSHOT_MERGE_AUDIT_SQL),
    ("revenue_cube", sql.REVENUE_CUBE_SQL),
    ("load_differences", sql.LOAD_DIFFERENCES_SQL),
    ("open_orders_over_time", sql.OPEN_ORDERS_OVER_TIME_SQL),
    ("product_pairs", sql.PRODUCT_PAIRS_SQL),
    ("quarantine_bad_lines", sql.QUARANTINE_BAD_LINES_SQL),
    ("repair_nanosecond_timestamps", sql.REPAIR_NANOSECOND_TIMESTAMPS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,statement", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, folder_name, name, statement):
    folder = os.path.join(data_root(), folder_name)
    assert_same(getattr(batch, name)(spark, folder), duck(folder), statement)
