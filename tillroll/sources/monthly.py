"""A table of sales lines partitioned by month, to which landed files are added.

Adding files rewrites only the months they have lines for, and lines of a file replace those
that the table already has of it, so a file that is added twice counts once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.keyed import read_if_exists

MONTH = "month"


def month_of(time: Column | str) -> Column:
    """The first day of a time's calendar month."""
    return F.trunc((F.col(time) if isinstance(time, str) else time).cast("date"), "month")


def in_months(months: list[date | None]) -> Column:
    """A filter that reads the partitions of these months only; None is that of lines without a time."""
    named = F.col(MONTH).isin([F.lit(m) for m in months if m is not None])
    return named | F.col(MONTH).isNull() if None in months else named


def read_months(spark: SparkSession, path: str, months: list[date | None] | None = None) -> DataFrame:
    """The table's lines, or those of some months."""
    table = spark.read.parquet(path).withColumn(MONTH, F.col(MONTH).cast("date"))
    return table if months is None else table.where(in_months(months))


def add_lines(spark: SparkSession, lines: DataFrame, path: str, time: str = "InvoiceDate", file: str = "FileId") -> list[date | None]:
    """Adds the lines of landed files to the table at ``path``, or makes the table; returns the
    months it rewrote. A file is expected with all its lines, and the same ones each time."""
    lines = lines.withColumn(MONTH, month_of(time))
    months = [r[MONTH] for r in lines.select(MONTH).distinct().collect()]  # a row for each month
    if not months:
        return []
    stored = read_if_exists(spark, path, lines.schema).where(in_months(months))
    lines = stored.join(lines.select(file).distinct(), file, "left_anti").select(lines.columns).unionByName(lines)
    # Rebalancing gives a month one file, or several where it is large.
    writer = lines.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(MONTH).parquet(path)
    return months
