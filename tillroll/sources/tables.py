"""Named Parquet tables in a folder, and the declared schema of raw invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw invoice lines as exported. InvoiceDate stays text until a cleaning profile parses it.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
        T.StructField("FileId", T.LongType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_LINE_SCHEMA.fields]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet``; a missing path is an error."""
    return spark.read.parquet(table_path(folder, name))


def retail_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_lines")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def country_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_tiers")


def rfm_loads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rfm_loads")


def legacy_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "legacy_cleaned")
