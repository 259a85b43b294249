"""Publishing jobs: gates before writes, appends, waits, and stopping at the first failure."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import history, quality
from tillroll.plans import pipelines
from tillroll.sources import files, tables


def test_local_daily_run_appends_documents_once_per_run(spark, small_dir, scratch):
    first = pipelines.local_daily_etl(spark, small_dir, scratch)
    n = first.count()
    assert n > 0
    docs = files.read_documents(spark, f"{scratch}/documents", pipelines.PRODUCT_DOCUMENT_SCHEMA)
    assert docs.count() == n
    pipelines.local_daily_etl(spark, small_dir, scratch)
    assert files.read_documents(spark, f"{scratch}/documents", pipelines.PRODUCT_DOCUMENT_SCHEMA).count() == 2 * n
    # The cleaned output is replaced, not appended, on the second run.
    strict_rows = spark.read.parquet(f"{scratch}/cleaned").count()
    assert strict_rows == pipelines.ingest_basic_clean(spark, small_dir, f"{scratch}/again").count()


def test_empty_input_appends_nothing(spark, small_dir, scratch):
    raw = tables.retail_lines(spark, small_dir).where(F.lit(False))
    pipelines.ingest_basic(spark, raw, f"{scratch}/cleaned")
    ranked = pipelines.local_rank(spark, f"{scratch}/cleaned", f"{scratch}/ranked")
    assert ranked.count() == 0
    assert not files.append_documents(ranked, f"{scratch}/documents")
    assert not os.path.exists(f"{scratch}/documents")


def test_wait_for_input_gives_up(spark, scratch):
    with pytest.raises(TimeoutError):
        pipelines.wait_for_input(spark, f"{scratch}/never", timeout_s=2, poll_s=0.5)


def test_strict_ingest_writes_nothing_when_validation_fails(spark, small_dir, scratch):
    raw = tables.retail_lines(spark, small_dir).where(F.lit(False))
    with pytest.raises(quality.QualityError):
        pipelines.ingest_strict(spark, raw, f"{scratch}/cleaned")
    assert not os.path.exists(f"{scratch}/cleaned")


def test_cloud_run_with_failed_tests_writes_all_but_the_marts(spark, small_dir, scratch):
    with pytest.raises(pipelines.PipelineFailed) as failed:
        pipelines.cloud_daily_etl(spark, small_dir, scratch)
    written = {r.output: r.row_count for r in failed.value.outputs.collect()}
    assert set(written) == {"cleaned_lines", "product_revenue", "customer_rfm",
                            "stg_product_revenue", "stg_customer_rfm", "quality_report", "customer_rfm_history"}
    assert written["quality_report"] == 15 and written["customer_rfm_history"] == written["stg_customer_rfm"]
    assert not os.path.exists(f"{scratch}/marts/country_performance")


def test_cloud_run_raises_at_a_failed_gate(spark, small_dir, scratch):
    tables.retail_lines(spark, small_dir).where(F.lit(False)).write.parquet(f"{scratch}/in/retail_lines.parquet")
    with pytest.raises(quality.QualityError):
        pipelines.cloud_daily_etl_outputs(spark, f"{scratch}/in", f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_marts_and_history_built_when_tests_pass(spark, small_dir, scratch):
    # Without null countries every staged test passes.
    raw = tables.retail_lines(spark, small_dir).where(F.col("Country").isNotNull())
    assert pipelines.ingest_strict(spark, raw, f"{scratch}/cleaned").count() > 0
    pipelines.transform_rank_and_rfm(spark, f"{scratch}/cleaned", f"{scratch}/products", f"{scratch}/rfm")
    products, customers = spark.read.parquet(f"{scratch}/products"), spark.read.parquet(f"{scratch}/rfm")
    seed = tables.country_tiers(spark, small_dir)
    report = pipelines.marts_build(spark, products, customers, seed, f"{scratch}/marts")
    assert all(r.status == "pass" for r in report.collect())
    assert spark.read.parquet(f"{scratch}/marts/country_tier_analysis").count() > 0
    versions = history.read_history(spark, f"{scratch}/marts/customer_rfm_history").count()
    pipelines.marts_build(spark, products, customers, seed, f"{scratch}/marts")
    assert history.read_history(spark, f"{scratch}/marts/customer_rfm_history").count() == versions
