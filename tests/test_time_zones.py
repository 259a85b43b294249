"""Zoneless times mean the same in every session time zone, and forecasts count idle days."""

import datetime as dt

import pytest

from tillroll.functions.columns import zoneless
from tillroll.operators import quality
from tillroll.plans import batch, history_jobs


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_results_do_not_move_with_the_session_zone(spark, small_dir, zone):
    jobs = [history_jobs.scd2_as_of, batch.rfm_scores]
    expected = [sorted(map(str, job(spark, small_dir).collect())) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert [sorted(map(str, job(spark, small_dir).collect())) for job in jobs] == expected
        literal = spark.range(1).select(zoneless(dt.datetime(2023, 1, 1)).cast("string").alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert literal == "2023-01-01 00:00:00"


def test_validation_job_fails_on_empty_input(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/retail_lines.parquet").where("false").write.parquet(f"{scratch}/retail_lines.parquet")
    with pytest.raises(quality.QualityError):
        batch.validate_transactions(spark, scratch)
