"""Published reporting tables: contents, keys, and runs that replace earlier ones."""

import os

import pytest

from pyspark.sql import functions as F

from tests.compare import assert_same, duck, rows_of_sql
from tests.conftest import data_root
from tillroll.operators.quality import QualityError
from tillroll.plans import reference_sql as sql
from tillroll.operators import history, timelines
from tillroll.plans import erasure, pipelines, warehouse
from tillroll.sources import monthly, tables


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_of_both_exports(spark, scratch, name):
    folder = os.path.join(data_root(), name)
    warehouse.legacy_backfill(spark, folder, scratch)
    assert_same(warehouse.legacy_backfill(spark, folder, scratch), duck(folder), sql.LEGACY_BACKFILL_SQL)
    assert spark.read.parquet(f"{scratch}/customer_rfm").count() > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_star_schema(spark, scratch, name):
    folder = os.path.join(data_root(), name)
    assert_same(warehouse.sales_star_schema(spark, folder, scratch), duck(folder), sql.SALES_STAR_SCHEMA_SQL)
    for dimension, key in [("product", "StockCode"), ("customer", "CustomerId"), ("country", "Country")]:
        rows = spark.read.parquet(f"{scratch}/{dimension}")
        assert rows.count() == rows.select(key).distinct().count() > 0


def test_unknown_and_repeated_keys_are_errors(spark):
    facts = spark.createDataFrame([("a",), ("b",)], "k string")
    warehouse.check_resolves(facts, facts, "k")
    for keys in (["a"], ["a", "b", "b"]):
        with pytest.raises(QualityError):
            warehouse.check_resolves(facts, spark.createDataFrame([(k,) for k in keys], "k string"), "k")


def test_models_can_be_read_by_name(spark, small_dir, scratch):
    first = warehouse.materialize_models(spark, small_dir, scratch).collect()
    again = warehouse.materialize_models(spark, small_dir, scratch).collect()
    assert sorted(first) == sorted(again)
    for row in again:
        values = spark.table(row.table_name).select(row.column_name)
        assert spark.table(row.table_name).columns[row.position - 1] == row.column_name
        assert row.row_count == values.count()
        assert row.distinct_count == values.dropna().distinct().count()
        assert row.null_count == row.row_count - values.dropna().count()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sales_by_month(spark, scratch, name):
    folder = os.path.join(data_root(), name)
    assert_same(warehouse.sales_by_month_table(spark, folder, f"{scratch}/sales"), duck(folder), sql.SALES_BY_MONTH_TABLE_SQL)
    # The same files once more, over the table that exists now.
    assert_same(warehouse.sales_by_month_table(spark, folder, f"{scratch}/sales"), duck(folder), sql.SALES_BY_MONTH_TABLE_SQL)


def test_a_late_file_rewrites_only_its_months(spark, scratch):
    lines = spark.createDataFrame(
        [("a", "2022-01-05 10:00:00", 1), ("b", "2022-02-05 10:00:00", 1), ("c", None, 1), ("d", "2022-02-09 10:00:00", 2), ("e", "2022-03-01 00:00:00", 2)],
        "StockCode string, time string, FileId long",
    ).select("StockCode", F.col("time").cast("timestamp_ntz").alias("InvoiceDate"), "FileId")
    path = f"{scratch}/sales"
    parts = lambda: {m: sorted(os.listdir(f"{path}/{m}")) for m in os.listdir(path) if m.startswith("month=")}
    assert len(monthly.add_lines(spark, lines.where("FileId = 1"), path)) == 3
    before = parts()
    for _ in range(2):
        assert sorted(map(str, monthly.add_lines(spark, lines.where("FileId = 2"), path))) == ["2022-02-01", "2022-03-01"]
        assert sorted(r.StockCode for r in monthly.read_months(spark, path).collect()) == list("abcde")
    assert {m for m, files in before.items() if parts()[m] == files} == {"month=2022-01-01", "month=__HIVE_DEFAULT_PARTITION__"}
    month = monthly.read_months(spark, path, [monthly.date(2022, 2, 1)])
    assert {r.StockCode for r in month.collect()} == {"b", "d"} and len(month.inputFiles()) > 0
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert {r.StockCode for r in monthly.read_months(spark, path, [None]).collect()} == {"c"}
    assert monthly.add_lines(spark, lines.where("FileId = 3"), path) == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_active_customers_are_close_to_exact_counts(spark, scratch, name):
    folder = os.path.join(data_root(), name)
    found = {r.day.isoformat(): r for r in warehouse.active_customers_rolling(spark, folder, f"{scratch}/days").collect()}
    _, exact = rows_of_sql(duck(folder), sql.ACTIVE_CUSTOMERS_EXACT_SQL)
    assert set(found) == {day for day, *_ in exact}
    for day, lines, customers in exact:
        assert found[day].lines == lines
        assert abs(found[day].active_customers - customers) <= (1 if customers < 50 else 0.02 * customers)
    # Another period needs the stored summaries only.
    week = timelines.active_customers(spark.read.parquet(f"{scratch}/days"), 7).agg(F.max("active_customers")).first()[0]
    assert 0 < week < max(customers for *_, customers in exact)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_customer_profiles_are_replaced(spark, scratch, name):
    folder = os.path.join(data_root(), name)
    warehouse.customer_profiles(spark, folder, scratch)
    assert_same(warehouse.customer_profiles(spark, folder, scratch), duck(folder), sql.CUSTOMER_PROFILES_SQL)


def test_inactive_customers_are_erased_everywhere(spark, small_dir, scratch):
    pipelines.cloud_daily_etl_outputs(spark, small_dir, scratch)
    read = lambda name: spark.read.parquet(f"{scratch}/{name}")
    sales = lambda: sorted(read("cleaned_lines").groupBy("Country", "StockCode").agg(F.count("*"), F.sum(F.col("TotalPrice").cast("decimal(28,6)"))).collect(), key=str)
    before, customers = sales(), read("customer_rfm").select("CustomerID").distinct().count()
    for _ in range(2):
        assert_same(erasure.erase_inactive(spark, small_dir, scratch), duck(small_dir), sql.ERASE_INACTIVE_CUSTOMERS_SQL)
        assert sales() == before
        gone = [r.CustomerID for r in erasure.inactive_customers(tables.retail_lines(spark, small_dir), erasure.INACTIVE_SINCE).collect()]
        assert 0 < len(gone) and read("customer_rfm").select("CustomerID").distinct().count() < customers
        for stored in ("cleaned_lines", "customer_rfm", "warehouse/customer_rfm", "marts/stg_customer_rfm", "marts/customer_rfm_history/data"):
            assert read(stored).where(F.col("CustomerId").isin(gone)).count() == 0 < read(stored).count()
    assert history.read_history(spark, f"{scratch}/marts/customer_rfm_history").count() == read("marts/stg_customer_rfm").count()
