"""Type-2 history rules on a hand-built fixture, and bulk replay equal to one-at-a-time."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.operators import history, value_history
from tillroll.plans import history_jobs
from tillroll.sources import tables

SCHEMA = "CustomerId bigint, Country string, Monetary double, Frequency bigint, LastPurchaseRecency timestamp_ntz"


def d(month, day):
    return datetime(2011, month, day)


BATCH_1 = [(1, "UK", 40.0, 2, d(1, 5)), (2, "UK", 70.0, 5, d(2, 1)), (3, "USA", 50.0, 1, d(3, 9)),
           (4, "Norway", 6.5, 1, d(4, 1))]
BATCH_2 = [(1, "UK", 55.0, 3, d(5, 1)), (2, "UK", 99.0, 6, d(2, 1)), (4, "Norway", 3.0, 1, d(3, 1)),
           (5, "Spain", 8.0, 1, d(6, 1))]


def test_snapshot_rules(spark, scratch):
    root = f"{scratch}/history"
    history.snapshot(spark, spark.createDataFrame(BATCH_1, SCHEMA), root)
    history.snapshot(spark, spark.createDataFrame(BATCH_2, SCHEMA), root)
    rows = history.read_history(spark, root).collect()
    versions = sorted((r.CustomerId, r.Monetary, r.dbt_valid_from, r.dbt_valid_to) for r in rows)
    assert versions == [
        (1, 40.0, d(1, 5), d(5, 1)),
        (1, 55.0, d(5, 1), None),
        (2, 70.0, d(2, 1), None),
        (3, 50.0, d(3, 9), None),
        (4, 6.5, d(4, 1), None),
        (5, 8.0, d(6, 1), None),
    ]
    assert all(len(r.dbt_scd_id) == 32 and r.dbt_updated_at == r.dbt_valid_from for r in rows)
    history.snapshot(spark, spark.createDataFrame(BATCH_2, SCHEMA), root)
    assert history.read_history(spark, root).count() == 6
    as_of = {r.CustomerId: r.Monetary for r in history.as_of(history.read_history(spark, root), d(3, 15)).collect()}
    assert as_of == {1: 40.0, 2: 70.0, 3: 50.0}
    assert history.current_rows(history.read_history(spark, root)).count() == 5
    # An earlier commit stays readable.
    assert history.read_history(spark, root, version=1).count() == 4


def test_repeated_or_null_keys_are_rejected(spark):
    with pytest.raises(history.HistoryKeyError):
        history.check_keys(spark.createDataFrame(BATCH_1 + BATCH_1[:1], SCHEMA))
    with pytest.raises(history.HistoryKeyError):
        history.check_keys(spark.createDataFrame([(None, "UK", 1.0, 1, d(1, 1))], SCHEMA))
    history.check_keys(spark.createDataFrame(BATCH_1, SCHEMA))


def test_bulk_replay_equals_one_load_at_a_time(spark, small_dir, scratch):
    loads = tables.rfm_loads(spark, small_dir)
    bulk = history_jobs.replay_loads(spark, loads, f"{scratch}/bulk")
    for load_id in [r[0] for r in loads.select("LoadId").distinct().orderBy("LoadId").collect()]:
        batch, _ = history.one_row_per_customer(loads.where(F.col("LoadId") == load_id), collapse_repeats=True)
        history.snapshot(spark, batch, f"{scratch}/seq")
    one_by_one = history.read_history(spark, f"{scratch}/seq")
    assert bulk.exceptAll(one_by_one).count() == 0 and one_by_one.exceptAll(bulk).count() == 0
    keys = bulk.groupBy("CustomerId").agg(F.count_if(F.col("dbt_valid_to").isNull()).alias("open"))
    assert keys.where("open != 1").count() == 0
    again = history_jobs.replay_loads(spark, loads, f"{scratch}/bulk")
    assert again.count() == bulk.count()


LOADS = "LoadId bigint, LoadedAt timestamp_ntz, CustomerID double, Country string, Monetary double, Frequency bigint, LastPurchaseRecency timestamp_ntz"


def test_values_open_and_close_versions(spark, scratch):
    rows = [(1, d(1, 9), 1.0, "UK", 5.0, 1, d(1, 1)), (1, d(1, 9), 2.0, "UK", 7.0, 2, None), (1, d(1, 9), None, "UK", 9.0, 2, None),
            (3, d(3, 9), 1.0, "UK", 6.0, 1, d(1, 1)),  # restated spend; customer 2 is missing
            (4, d(4, 9), 1.0, "UK", 6.0, 1, d(1, 1)), (4, d(4, 9), 2.0, "UK", 7.0, 2, None)]
    seen = lambda df: sorted((r.CustomerId, r.Monetary, r.opened_load, r.closed_load, r.dbt_valid_to) for r in df.collect())
    loads = spark.createDataFrame(rows, LOADS)
    first = value_history.apply_loads(spark, loads.where("LoadId = 1"), f"{scratch}/h")
    assert seen(first) == [(1, 5.0, 1, None, None), (2, 7.0, 1, None, None)]
    expected = [(1, 5.0, 1, 3, d(3, 9)), (1, 6.0, 3, None, None), (2, 7.0, 1, 3, d(3, 9)), (2, 7.0, 4, None, None)]
    assert seen(value_history.apply_loads(spark, loads, f"{scratch}/h")) == expected
    assert seen(value_history.apply_loads(spark, loads.where("LoadId = 4"), f"{scratch}/h")) == expected
    assert history.latest_commit(spark, f"{scratch}/h")["version"] == 2
    # A load in which nobody is named closes everything.
    nobody = spark.createDataFrame([(5, d(5, 9), None, "UK", 9.0, 2, None)], LOADS)
    assert value_history.apply_loads(spark, nobody, f"{scratch}/h").where("closed_load IS NULL").count() == 0


def test_a_commit_without_its_record_is_not_read(spark, scratch):
    history.snapshot(spark, spark.createDataFrame(BATCH_1, SCHEMA), f"{scratch}/h")
    history.merge_batches(history.read_open(spark, f"{scratch}/h"), spark.createDataFrame(BATCH_2, SCHEMA).withColumn("_seq", F.lit(1))).withColumn(
        "kind", F.lit("open")).write.partitionBy("kind").parquet(f"{scratch}/h/data/v=2")
    assert history.read_history(spark, f"{scratch}/h").count() == 4


HISTORY_SQL = [
    ("lines_as_of_rfm", "LINES_AS_OF_RFM_SQL"),
    ("snapshot_by_values", "SNAPSHOT_BY_VALUES_SQL"),
    ("customer_rfm_snapshot", "CUSTOMER_RFM_SNAPSHOT_SQL"),
    ("scd2_current_rows", "SCD2_CURRENT_ROWS_SQL"),
    ("scd2_as_of", "SCD2_AS_OF_SQL"),
    ("rfm_history_from_batches", "RFM_HISTORY_FROM_BATCHES_SQL"),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", HISTORY_SQL, ids=[h[0] for h in HISTORY_SQL])
def test_history_jobs_match_sql(spark, folder_name, job, statement):
    import os

    from tests.compare import assert_same, duck
    from tests.conftest import data_root
    from tillroll.plans import reference_sql

    folder = os.path.join(data_root(), folder_name)
    assert_same(getattr(history_jobs, job)(spark, folder), duck(folder), getattr(reference_sql, statement))
