"""Rows that are unusual but legal do not stop a job."""

import datetime as dt

from pyspark.sql import functions as F

from pricelake.functions.requests import period_start, rejection_reason
from pricelake.plans.lake import Lake


def test_white_space_around_symbols_and_after_periods(spark):
    rows = [("\tABC\n", "5d", "1d"), ("ABC", "5d\n", "1d"), ("A\tB", "5d", "1d"), (" \t", "5d", "1d")]
    found = spark.createDataFrame(rows, "t string, p string, i string").select(rejection_reason("t", "p", "i")).collect()
    assert [r[0] for r in found] == [None, "bad_period", "multiple_tickers", "missing_ticker"]


def test_very_long_periods_have_no_lower_bound(spark):
    rows = [("99999999999d",), ("9999999y",), ("100000000wk",), ("2000000000mo",), ("2d",)]
    as_of = F.lit(dt.datetime(2024, 5, 3)).cast("timestamp_ntz")
    found = spark.createDataFrame(rows, "p string").select(period_start(as_of, F.col("p"))).collect()
    assert [r[0] for r in found] == [None] * 4 + [dt.datetime(2024, 5, 1)]


def test_overwrite_replaces_the_table_in_a_dynamic_session(spark, tmp_dir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        lake = Lake(spark, tmp_dir)
        for _ in range(2):
            lake.overwrite("silver", spark.range(5))
        assert lake.read("silver").count() == 5
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
