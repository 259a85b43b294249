"""Every check both passing and failing, on staged tables built in the test."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import quality

PRODUCT_SCHEMA = ("Country string, StockCode string, Description string, CustomerTier string, "
                  "TotalRevenue double, OrderCount bigint, ProductRank int")
CUSTOMER_SCHEMA = ("CustomerId bigint, Country string, Monetary double, Frequency bigint, "
                   "LastPurchaseRecency timestamp_ntz")


def _products(spark, edits=False):
    rows = []
    for country in ("FRANCE", "GERMANY", "SPAIN"):
        for rank in range(1, 6):
            rows.append([country, f"P{rank}", "ITEM", "Unknown", 100.0 - rank, 3, rank])
    if edits:
        france = [r for r in rows if r[0] == "FRANCE"]
        france[0][0] = None
        france[1][0] = "X"
        france[2][4] = None
        france[3][4] = -1.0
        france[4][6] = 6
        germany = [r for r in rows if r[0] == "GERMANY"]
        germany[0][6] = None
        germany[1][4] = 1_000_001.0
        germany[2][4] = 1_000_000.0
    return spark.createDataFrame([tuple(r) for r in rows], PRODUCT_SCHEMA)


def _customers(spark, edits=False):
    rows = [[i, "France", 10.0 * i, i, None] for i in range(1, 11)]
    if edits:
        rows[0][0] = None
        rows[1][0] = 3
        rows[3][1] = None
        rows[4][2] = None
        rows[5][2] = -1.0
        rows[6][3] = None
        rows[7][3] = 0
    return spark.createDataFrame([tuple(r) for r in rows], CUSTOMER_SCHEMA)


def test_report_passes_on_clean_tables(spark):
    report = quality.quality_report(_products(spark), _customers(spark)).collect()
    assert len(report) == 15
    assert all(r.status == "pass" and r.failures == 0 for r in report)
    quality.enforce_tests(quality.quality_report(_products(spark), _customers(spark)))


def test_report_fails_every_test(spark):
    report = quality.quality_report(_products(spark, True), _customers(spark, True)).collect()
    failures = {(r.model, r.check, r.column_name): r.failures for r in report}
    assert len(failures) == 15
    assert all(v >= 1 for v in failures.values())
    assert failures[("stg_product_revenue", "between", "TotalRevenue")] == 2
    assert sum(failures.values()) == 16
    with pytest.raises(quality.QualityError):
        quality.enforce_tests(quality.quality_report(_products(spark, True), _customers(spark, True)))


def test_single_checks(spark):
    p, c = _products(spark, True), _customers(spark, True)
    assert {(r.model, r.column_name): r.failures for r in quality.check_not_null(p, c).collect()} == {
        ("stg_product_revenue", "Country"): 1, ("stg_product_revenue", "TotalRevenue"): 1,
        ("stg_product_revenue", "ProductRank"): 1, ("stg_customer_rfm", "CustomerId"): 1,
        ("stg_customer_rfm", "Country"): 1, ("stg_customer_rfm", "Monetary"): 1, ("stg_customer_rfm", "Frequency"): 1,
    }
    assert [(r.Country, r.char_length, r.rows) for r in quality.check_length_between(p).collect()] == [("X", 1, 1)]
    assert quality.check_no_negative_revenue(p).count() == 1
    assert quality.check_rank_at_most_5(p).count() == 1
    assert quality.check_no_negative_revenue(_products(spark)).count() == 0
    between = {r.column_name: r.failures for r in quality.check_between(p, c).collect()}
    assert between == {"TotalRevenue": 2, "ProductRank": 1, "Monetary": 1, "Frequency": 1}


def test_validation_and_gates(spark):
    schema = "CustomerID double, InvoiceDate timestamp_ntz, Quantity bigint, UnitPrice double, TotalPrice double"
    good = spark.createDataFrame([(1.0, None, 2, 1.5, 3.0), (2.0, None, 1, float("nan"), None)], schema)
    report = {(r.check, r.column_name): (r.value, r.outcome) for r in quality.validate_transactions(good).collect()}
    assert report[("row_count", None)] == (2, "pass")
    assert report[("null_count", "UnitPrice")] == (1, "warning")
    assert report[("not_positive", "UnitPrice")] == (0, "pass")
    quality.enforce(quality.validate_transactions(good))
    missing = good.drop("TotalPrice")
    report = {(r.check, r.column_name): r.outcome for r in quality.validate_transactions(missing).collect()}
    assert report[("present", "TotalPrice")] == "error"
    assert report[("not_positive", "Quantity")] == "skipped"
    with pytest.raises(quality.QualityError):
        quality.enforce(quality.validate_transactions(missing))
    empty = good.limit(0)
    report = {(r.check, r.column_name): r.outcome for r in quality.validate_transactions(empty).collect()}
    assert report[("row_count", None)] == "error" and report[("present", "Quantity")] == "skipped"
    bad = good.withColumn("Quantity", F.lit(0).cast("bigint"))
    with pytest.raises(quality.QualityError):
        quality.enforce(quality.validate_transactions(bad))
    ten = spark.range(10)
    assert quality.gate_rows(ten, "stage", 10) == 10
    assert quality.row_count_report({"s": ten}, {"s": 10}, inclusive=True).first().outcome == "warning"
    with pytest.raises(quality.QualityError):
        quality.gate_rows(ten.limit(0), "stage", 10)


def test_null_profile_and_violations(spark):
    df = spark.createDataFrame(
        [("NA", 1, float("nan")), ("", -1, 0.0), (None, None, 2.0)], "Description string, Quantity bigint, UnitPrice double"
    )
    assert {r.column_name: r.null_count for r in quality.null_profile(df).collect()} == {
        "Description": 2, "Quantity": 1, "UnitPrice": 1}
    assert {r.column_name: (r.violating_rows, r.any_violation) for r in quality.any_violation(df).collect()} == {
        "Quantity": (1, True), "UnitPrice": (1, True)}
