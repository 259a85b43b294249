"""Publishing jobs: cleaning, ranking, RFM, warehouse loads, staging, marts, history.

Every job reads its inputs, checks what it must check *before* publishing, writes
its outputs (replacing earlier ones), and returns what it published. Jobs hand
data to each other through written Parquet or catalog tables, so each later step
reads a short plan instead of recomputing everything. A failed check raises and
leaves outputs written by earlier steps in place.
"""

from __future__ import annotations

import logging
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import ensure_timestamp_ntz
from tillroll.operators import cleaning, history, marts, quality, ranking, rfm
from tillroll.session import run_dir
from tillroll.sources import files, tables

log = logging.getLogger(__name__)

RFM_DOCUMENT_SCHEMA = (
    "CustomerID double, Country string, Monetary double, Frequency bigint, LastPurchaseRecency timestamp_ntz"
)
PRODUCT_DOCUMENT_SCHEMA = (
    "Country string, StockCode string, Description string, CustomerTier string, "
    "TotalRevenue double, OrderCount bigint, Rank int"
)

class PipelineFailed(RuntimeError):
    """A run's data tests failed; ``outputs`` lists what it wrote."""

    def __init__(self, message: str, outputs: DataFrame):
        super().__init__(message)
        self.outputs = outputs


# Floor of the input gate of the cloud transform; under it the job only warns.
INPUT_FLOOR = quality.STAGE_FLOORS["cleaned_input"]


def report_shape(df: DataFrame, label: str) -> tuple[int, int]:
    """Logs and returns (rows, columns) of ``df``."""
    rows, cols = df.count(), len(df.columns)
    log.info("%s: %d rows, %d columns", label, rows, cols)
    return rows, cols


# ---------------------------------------------------------------- ingestion


def ingest_basic(spark: SparkSession, raw: DataFrame, output: str) -> DataFrame:
    """Basic-cleans raw lines and replaces ``output`` with them as Parquet."""
    report_shape(raw, "raw lines")
    files.write_parquet(cleaning.clean_basic(raw), output)
    return spark.read.parquet(output)


def ingest_strict(spark: SparkSession, raw: DataFrame, output: str) -> DataFrame:
    """Strict-cleans raw lines, validates them, and only then replaces ``output``.

    Validation is one aggregate pass; the write is a second pass over the same
    lazily cleaned lines, so nothing is written when validation raises.
    """
    report_shape(raw, "raw lines")
    cleaned = cleaning.clean_strict(raw)
    quality.enforce(quality.validate_transactions(cleaned), label="post-cleaning validation")
    files.write_parquet(cleaned, output)
    return spark.read.parquet(output)


def ingest_basic_clean(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Raw lines of ``folder`` → basic-cleaned Parquet at ``output``; returns what was written."""
    output = output or f"{run_dir(spark, 'ingest_basic_clean')}/cleaned"
    return ingest_basic(spark, tables.retail_lines(spark, folder), output)


def ingest_strict_clean(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Raw lines of ``folder`` → validated strict-cleaned Parquet at ``output``."""
    output = output or f"{run_dir(spark, 'ingest_strict_clean')}/cleaned"
    return ingest_strict(spark, tables.retail_lines(spark, folder), output)


def quarantine(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Writes strict-cleaned lines to ``root/cleaned`` and every rejected raw line, with
    the first rule it failed, to ``root/quarantine``; logs counts per reason.

    Unlike ``ingest_strict`` a bad date does not fail the job: the line is quarantined.
    """
    cleaned, rejected = cleaning.quarantine_lines(raw)
    files.write_parquet(rejected, f"{root}/quarantine")
    files.write_parquet(cleaned, f"{root}/cleaned")
    quarantined = spark.read.parquet(f"{root}/quarantine")
    for row in quarantined.groupBy("reason").count().collect():
        log.info("quarantined %d lines: %s", row["count"], row["reason"])
    return quarantined


# ---------------------------------------------------------------- transforms


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Reads cleaned lines written by an ingest job (or an older export), coercing
    InvoiceDate to a zoneless timestamp whether it was stored as text or with a zone."""
    return spark.read.parquet(path).withColumn("InvoiceDate", ensure_timestamp_ntz("InvoiceDate"))


def transform_rank_and_rfm(spark: SparkSession, cleaned: str, products_out: str, rfm_out: str) -> DataFrame:
    """Cloud transform over strict-cleaned Parquet: ranked products and customer RFM.

    The input is gated before any work; both results are gated before any write.
    The two results are small aggregates, so they are persisted between their gate
    and their write instead of being computed twice.
    """
    lines = read_cleaned(spark, cleaned)
    quality.gate_rows(lines, "cleaned_input", INPUT_FLOOR)
    ranked = ranking.top_products(lines, ranking.customer_tier_lookup(spark)).persist()
    customers = rfm.customer_rfm(lines).persist()
    try:
        quality.gate_rows(ranked, "ranked_products", quality.STAGE_FLOORS["ranked_products"])
        quality.gate_rows(customers, "customer_rfm", quality.STAGE_FLOORS["customer_rfm"])
        files.write_parquet(ranked, products_out)
        files.write_parquet(rfm.sort_by_spend(customers), rfm_out)
    finally:
        ranked.unpersist()
        customers.unpersist()
    return spark.read.parquet(products_out)


def wait_for_input(spark: SparkSession, path: str, timeout_s: float = 120.0, poll_s: float = 1.0) -> DataFrame:
    """Waits until ``path`` can be read as Parquet, checking every ``poll_s`` seconds."""
    deadline = time.monotonic() + timeout_s
    while True:
        try:
            return spark.read.parquet(path)
        except AnalysisException:
            if time.monotonic() >= deadline:
                raise TimeoutError(f"input {path} did not appear within {timeout_s:.0f} s") from None
            time.sleep(poll_s)


def local_rank(spark: SparkSession, cleaned: str, output: str, timeout_s: float = 120.0) -> DataFrame:
    """Local ranking job: waits for basic-cleaned input, ranks without defaulting tiers, writes."""
    wait_for_input(spark, cleaned, timeout_s)
    lines = read_cleaned(spark, cleaned)
    ranked = ranking.top_products_local(lines, ranking.customer_tier_lookup(spark))
    files.write_parquet(ranked, output)
    return spark.read.parquet(output)


def local_rfm(spark: SparkSession, cleaned: str, output: str, show: int = 10) -> DataFrame:
    """Local RFM job over basic-cleaned lines, written sorted by spend; logs the top spenders."""
    lines = read_cleaned(spark, cleaned)
    files.write_parquet(rfm.sort_by_spend(rfm.customer_rfm(lines)), output)
    written = spark.read.parquet(output)
    for row in rfm.top_spenders(written, show).collect():
        log.info("top spender: %s", row.asDict())
    return written


# ---------------------------------------------------------------- loads


def warehouse_load(
    spark: SparkSession, products_dir: str, rfm_dir: str, location: str, floor: int = quality.POST_LOAD_FLOOR
) -> DataFrame:
    """Replaces tables ``product_revenue`` and ``customer_rfm`` from Parquet folders
    (schema from the files) and gates each table's count after the load.

    Returns (table_name, row_count, status); raises when a table is empty.
    """
    sources = {"product_revenue": products_dir, "customer_rfm": rfm_dir}
    loaded = {name: files.load_table_truncate(spark, path, name, f"{location}/{name}", floor) for name, path in sources.items()}
    report = spark.createDataFrame([(name, table.count()) for name, table in loaded.items()], "table_name string, row_count bigint")
    return report.withColumn("status", F.when(F.col("row_count") <= floor, "warning").otherwise("ok"))


def product_document_load(spark: SparkSession, products_dir: str, collection: str) -> DataFrame:
    """Appends ranked products as documents to ``collection``; logs the total and a sample."""
    files.append_documents(spark.read.parquet(products_dir), collection)
    docs = files.read_documents(spark, collection, PRODUCT_DOCUMENT_SCHEMA)
    total = docs.count()
    sample = docs.first()
    log.info("collection %s holds %d documents; sample %s", collection, total, sample and sample.asDict())
    return docs


# ---------------------------------------------------------------- warehouse build


def history_batch(customer_rfm: DataFrame) -> DataFrame:
    """One row per customer for the history: latest purchase, highest spend, Country."""
    kept, _ = history.one_row_per_customer(customer_rfm)
    return kept


def marts_build(
    spark: SparkSession,
    product_revenue: DataFrame,
    customer_rfm: DataFrame,
    seed: DataFrame,
    root: str,
) -> DataFrame:
    """Stages products and customers, adds a run to the customer history, and evaluates the
    fifteen tests. Builds the marts only when every test passes, and raises otherwise, with the
    quality report written and earlier marts left in place. Returns the quality report."""
    seed.write.mode("overwrite").format("parquet").option("path", f"{root}/country_tiers").saveAsTable(
        "customer_tier_mapping"
    )
    files.write_parquet(marts.stg_product_revenue(product_revenue), f"{root}/stg_product_revenue")
    files.write_parquet(rfm.stg_customer_rfm(customer_rfm), f"{root}/stg_customer_rfm")
    # The history reads the loaded rows, not the staged ones, so failed tests don't concern it.
    history.snapshot(spark, history_batch(customer_rfm), f"{root}/customer_rfm_history")
    products = spark.read.parquet(f"{root}/stg_product_revenue")
    customers = spark.read.parquet(f"{root}/stg_customer_rfm")
    files.write_parquet(quality.quality_report(products, customers), f"{root}/quality_report")
    report = spark.read.parquet(f"{root}/quality_report")
    quality.enforce_tests(report)
    files.write_parquet(marts.country_performance(products, customers), f"{root}/country_performance")
    performance = spark.read.parquet(f"{root}/country_performance")
    tiers = spark.table("customer_tier_mapping")
    files.write_parquet(marts.country_tier_analysis(performance, tiers), f"{root}/country_tier_analysis")
    return report


# ---------------------------------------------------------------- daily runs


def local_daily_etl(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Local daily run: basic-cleaned Parquet, RFM dataset, ranked products, and the
    ranked products appended as documents. Returns the documents this run appended."""
    root = root or run_dir(spark, "local_daily_etl")
    ingest_basic(spark, tables.retail_lines(spark, folder), f"{root}/cleaned")
    local_rfm(spark, f"{root}/cleaned", f"{root}/customer_rfm")
    ranked = local_rank(spark, f"{root}/cleaned", f"{root}/product_revenue")
    files.append_documents(ranked, f"{root}/documents")
    return ranked


def cloud_daily_etl(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Cloud daily run: validated strict cleaning, gated ranking and RFM, warehouse loads,
    lookup, staging, customer history and the fifteen tests, then the marts when all pass.

    Returns (output, row_count) for every output written. A failed gate or validation raises
    ``QualityError`` and nothing after it is written. Failed tests raise ``PipelineFailed``,
    which carries the outputs: all but the marts. Earlier outputs stay in place.
    """
    root = root or run_dir(spark, "cloud_daily_etl")
    ingest_strict(spark, tables.retail_lines(spark, folder), f"{root}/cleaned_lines")
    transform_rank_and_rfm(spark, f"{root}/cleaned_lines", f"{root}/product_revenue", f"{root}/customer_rfm")
    warehouse_load(spark, f"{root}/product_revenue", f"{root}/customer_rfm", f"{root}/warehouse")

    def outputs(*marts_written: str) -> DataFrame:
        paths = {name: f"{root}/{name}" for name in ("cleaned_lines", "product_revenue", "customer_rfm")}
        paths |= {name: f"{root}/marts/{name}" for name in ("stg_product_revenue", "stg_customer_rfm", "quality_report", *marts_written)}
        counts = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
        counts.append(("customer_rfm_history", history.read_history(spark, f"{root}/marts/customer_rfm_history").count()))
        return spark.createDataFrame(counts, "output string, row_count bigint")

    products, customers = spark.table("product_revenue"), spark.table("customer_rfm")
    try:
        marts_build(spark, products, customers, tables.country_tiers(spark, folder), f"{root}/marts")
    except quality.TestsFailed as err:
        raise PipelineFailed(str(err), outputs()) from err
    return outputs("country_performance", "country_tier_analysis")


def cloud_daily_etl_outputs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Runs ``cloud_daily_etl`` and returns the outputs it wrote, also when data tests failed
    (which is logged), for run reports and dashboards. Failed gates and validations raise."""
    try:
        return cloud_daily_etl(spark, folder, root)
    except PipelineFailed as failed:
        log.error("cloud daily run failed its tests: %s", failed)
        return failed.outputs
