"""Readers and writers: quoting, encodings, escapes, nulls, microseconds, appends."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import nanos_to_micros_ntz
from tillroll.sources import files
from tillroll.sources.repair import nanosecond_columns, repair_nanoseconds

RFM_SCHEMA = "CustomerID double, Country string, Monetary double, Frequency bigint, LastPurchaseRecency timestamp_ntz"


def test_csv_round_trip_and_tokens(spark, scratch):
    schema = "InvoiceNo string, Description string, UnitPrice double"
    rows = [("1", ' lead, "quoted" ', 1.5), ("2", "NA", float("nan")), ("3", "CAF\\xe9\\tA\\\\B\\q", None),
            ("4", "Crème brûlée", 2.0), ("5", None, 3.0)]
    df = spark.createDataFrame(rows, schema)
    files.write_csv(df, f"{scratch}/csv")
    back = {r.InvoiceNo: r for r in files.read_csv(spark, f"{scratch}/csv", df.schema).collect()}
    assert back["1"].Description == ' lead, "quoted" '
    assert back["2"].Description is None and back["2"].UnitPrice is None
    assert back["4"].Description == "Crème brûlée"
    assert back["5"].Description is None
    decoded = {r.InvoiceNo: r.Description for r in files.read_csv_escaped(spark, f"{scratch}/csv", df.schema).collect()}
    assert decoded["3"] == "CAFé\tA\\B\\q"
    assert decoded["1"] == ' lead, "quoted" '


def test_escape_examples(spark):
    df = spark.createDataFrame([("x\\ty",), ("\\u20ac and \\n",), ("no escapes",), (None,), ("\\ud83d\\ude00 \\ud83d",)], "t string")
    got = [r.t for r in df.select(files.decode_escapes("t").alias("t")).collect()]
    assert got == ["x\ty", "€ and \n", "no escapes", None, "\U0001f600 \\ud83d"]


def test_parquet_glob_ignores_other_files(spark, scratch):
    folder = f"{scratch}/parts"
    spark.range(100).repartition(3).write.parquet(folder)
    open(os.path.join(folder, "READY"), "w").close()
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not parquet\n")
    assert files.read_parquet_parts(spark, folder).count() == 100


def test_micros_survive_parquet_and_json(spark, scratch):
    t = datetime(2022, 1, 3, 7, 12, 0, 123456)
    df = spark.createDataFrame([(1.0, None, 2.5, 3, t)], RFM_SCHEMA)
    files.write_parquet(df, f"{scratch}/p")
    files.write_parquet(df, f"{scratch}/p")
    assert spark.read.parquet(f"{scratch}/p").collect()[0].LastPurchaseRecency == t
    docs = f"{scratch}/docs"
    assert files.append_documents(df, docs)
    assert files.append_documents(df, docs)
    assert not files.append_documents(df.limit(0), docs)
    back = files.read_documents(spark, docs, RFM_SCHEMA).collect()
    assert len(back) == 2 and back[0].LastPurchaseRecency == t and back[0].Country is None
    assert files.count_documents(spark, docs, RFM_SCHEMA) == 2


def test_table_load_replaces(spark, scratch):
    spark.range(12).write.parquet(f"{scratch}/src")
    files.load_table_truncate(spark, f"{scratch}/src", "load_test_table", f"{scratch}/tbl")
    loaded = files.load_table_truncate(spark, f"{scratch}/src", "load_test_table", f"{scratch}/tbl")
    assert loaded.count() == 12


def test_nanosecond_repair(spark, scratch):
    df = spark.createDataFrame([(1, 1291191960123456789), (2, -1)], "id int, t long")
    got = {r.id: r.t for r in df.select("id", nanos_to_micros_ntz("t").alias("t")).collect()}
    assert got == {1: datetime(2010, 12, 1, 8, 26, 0, 123456), 2: datetime(1969, 12, 31, 23, 59, 59, 999999)}
    df.write.parquet(f"{scratch}/legacy")
    repaired = repair_nanoseconds(spark, f"{scratch}/legacy", f"{scratch}/fixed", ["t"])
    assert dict(repaired.select("id", "t").collect()) == got
    assert spark.read.parquet(f"{scratch}/legacy").schema["t"].dataType.typeName() == "long"
    assert repaired.where(F.col("t").isNull()).count() == 0


def test_nanosecond_columns_are_found_by_uri(spark, scratch):
    times = pa.array([1291191960123456789, None], pa.timestamp("ns"))
    os.makedirs(f"{scratch}/old")
    pq.write_table(pa.table({"a": times, "b": times.cast(pa.timestamp("us"), safe=False), "c": [1, 2]}), f"{scratch}/old/x.parquet")
    assert nanosecond_columns(spark, f"file://{scratch}/old") == ["a"]
    fixed = repair_nanoseconds(spark, f"file://{scratch}/old", f"{scratch}/new")
    assert [r.a for r in fixed.orderBy("c").collect()] == [datetime(2010, 12, 1, 8, 26, 0, 123456), None]


def test_large_exports_become_several_csv_files(spark, scratch):
    n = 2 * files.CSV_FILE_ROWS + 1
    files.write_csv(spark.range(0, n, 1, 1), f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv", T.StructType().add("id", "long"))
    assert len(back.inputFiles()) == 3 and back.distinct().count() == back.count() == n
