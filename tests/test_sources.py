"""Landed files in Parquet, CSV and JSON read to the same typed bars."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff_rows, spark_rows
from pricelake.operators.bars import silver_project
from pricelake.operators.features import gold_features
from pricelake.schemas import LANDED_BARS
from pricelake.sources.files import read_bars, write_bars


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_round_trip_equals_parquet(spark, data_dir, tmp_dir, fmt):
    source = os.path.join(data_dir, "sf0.001", "landed_bars.parquet")
    bars = read_bars(spark, source)
    write_bars(bars, f"{tmp_dir}/{fmt}", fmt)
    back = read_bars(spark, f"{tmp_dir}/{fmt}", fmt)
    assert [f.dataType for f in back.schema.fields] == [f.dataType for f in LANDED_BARS.fields]
    assert diff_rows(spark_rows(back)[1], spark_rows(bars)[1]) == []


def test_unparsable_csv_value_becomes_null_and_row_is_kept(spark, tmp_dir):
    path = f"{tmp_dir}/bad.csv"
    with open(path, "w") as f:
        # Made-up rows: the second has text where a price and a volume belong.
        f.write("ticker,Date,Open,High,Low,Close,Volume,Dividends,batch_id,landed_at\n")
        f.write("AAA,2024-01-02T00:00:00,1.0,2.0,0.5,1.5,100,,7,2024-01-02T20:00:00.000Z\n")
        f.write("AAA,2024-01-03T00:00:00,oops,2.0,0.5,1.5,many,,7,2024-01-03T20:00:00.000Z\n")
    rows = read_bars(spark, path, "csv").orderBy("Date").collect()
    assert len(rows) == 2
    assert rows[1].Open is None and rows[1].Volume is None and rows[1].High == 2.0


def test_empty_input_gives_typed_empty_output(spark):
    empty = spark.createDataFrame([], LANDED_BARS)
    gold = gold_features(silver_project(empty))
    assert gold.count() == 0
    assert [f.name for f in gold.schema.fields][-5:] == ["moving_avg_7d", "moving_avg_30d", "volatility_30d", "high_30d", "low_30d"]
    assert dict(gold.dtypes)["moving_avg_7d"] == "double"
    assert gold.where(F.lit(True)).schema == gold.schema
