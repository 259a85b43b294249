"""Rewriting Parquet exports whose timestamps are stored in nanoseconds.

Spark reads nanosecond Parquet timestamps only as plain longs
(``spark.sql.legacy.parquet.nanosAsLong``). The repair reads such columns as
nanoseconds since the epoch, floors them to the microsecond (toward the past,
also before 1970) and writes a new dataset with ``timestamp_ntz`` columns; the
original files are left untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.functions.columns import nanos_to_micros_ntz
from tillroll.sources.files import write_parquet

NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def nanosecond_columns(spark: SparkSession, path: str) -> list[str]:
    """Names of TIMESTAMP(NANOS) columns, from the footer of one file on any Hadoop path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path")
    first = files.orderBy("path").first()
    if first is None:
        return []
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(first["path"]), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        fields = list(reader.getFooter().getFileMetaData().getSchema().getFields())
        return [f.getName() for f in fields if str(f.getLogicalTypeAnnotation()).startswith("TIMESTAMP(NANOS")]
    finally:
        reader.close()


def repair_nanoseconds(
    spark: SparkSession, source: str, target: str, columns: list[str] | None = None
) -> DataFrame:
    """Copies ``source`` to ``target`` with nanosecond columns as microsecond ``timestamp_ntz``.

    ``columns`` names the nanosecond columns; by default they are found in a file's
    footer. The session setting that exposes nanosecond
    timestamps as longs is restored after the write.
    """
    if os.path.abspath(source) == os.path.abspath(target):
        raise ValueError("the repaired dataset must be written to a new path")
    names = columns if columns is not None else nanosecond_columns(spark, source)
    previous = spark.conf.get(NANOS_AS_LONG, "false")
    spark.conf.set(NANOS_AS_LONG, "true")
    try:
        df = spark.read.parquet(source)
        for name in names:
            if not isinstance(df.schema[name].dataType, T.LongType):
                raise TypeError(f"{name} is not stored as nanoseconds")
        repaired = df.withColumns({n: nanos_to_micros_ntz(n) for n in names})
        write_parquet(repaired, target)
    finally:
        spark.conf.set(NANOS_AS_LONG, previous)
    return spark.read.parquet(target)
