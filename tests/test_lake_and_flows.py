"""Lake appends, schema evolution, reruns and the SQL mirror."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pricelake.plans.lake import Lake, SchemaConflict
from pricelake.plans.mirror import SqlMirror, reconcile, timestamps_to_text

BRONZE = "Date timestamp_ntz, Open double, High double, Low double, Close double, Volume bigint, ticker string"
D0 = dt.datetime(2024, 1, 1)


def ramp(spark, n=35):
    rows = [(D0 + dt.timedelta(days=i), i + 1.0, i + 1.5, i + 0.5, i + 1.0, 100, "RAMP") for i in range(n)]
    return spark.createDataFrame(rows, BRONZE)


def download(spark, n=35):
    """Raw download rows of one request (untagged, loosely typed volume)."""
    rows = [(D0 + dt.timedelta(days=i), None, i + 1.0, i + 1.5, i + 0.5, i + 1.0, 100.0, None) for i in range(n)]
    schema = "Date timestamp_ntz, Datetime timestamp_ntz, Open double, High double, Low double, Close double, Volume double, Dividends double"
    return spark.createDataFrame(rows, schema)


def test_schema_evolution_accepts_new_and_missing_columns(spark, tmp_dir):
    lake = Lake(spark, tmp_dir)
    a = ramp(spark, 3)
    lake.append("t", a)
    lake.append("t", a.withColumn("Dividends", F.lit(0.5)))
    lake.append("t", a.drop("Volume"))
    with pytest.raises(SchemaConflict):
        lake.append("t", a.withColumn("Close", F.col("Close").cast("string")))
    rows = lake.read("t").collect()
    assert len(rows) == 9
    assert sum(r.Dividends is None for r in rows) == 6
    assert sum(r.Volume is None for r in rows) == 3


def test_rejected_batch_writes_nothing(spark, tmp_dir):
    lake = Lake(spark, tmp_dir)
    lake.append("t", ramp(spark, 2))
    with pytest.raises(SchemaConflict):
        lake.append("t", ramp(spark, 2).withColumn("Volume", F.col("Volume").cast("double")))
    assert lake.read("t").count() == 2


def test_mirror_appends_text_timestamps_and_rejects_new_columns(spark, tmp_dir):
    mirror = SqlMirror(f"jdbc:derby:{tmp_dir}/db;create=true")
    silver = ramp(spark, 4).select("ticker", F.col("Date").alias("trade_date"), F.col("Close").alias("price"))
    assert mirror.write(silver, "silver").ok
    assert mirror.write(silver, "silver").ok
    back = mirror.read(spark, "silver").collect()
    assert len(back) == 8
    assert {r.trade_date for r in back} == {"2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"}
    outcome = mirror.write(silver.withColumn("extra", F.lit(1)), "silver")
    assert not outcome.ok
    assert mirror.read(spark, "silver").count() == 8


def test_reconcile_appends_the_multiset_difference(spark, tmp_dir):
    mirror = SqlMirror(f"jdbc:derby:{tmp_dir}/db;create=true")
    rows = [("A", D0, 1.0), ("A", D0, 1.0), ("A", D0, 1.0), ("B", None, None), ("C", D0, 2.0)]
    lake = spark.createDataFrame(rows, "ticker string, trade_date timestamp_ntz, price double")
    mirror.write(spark.createDataFrame([rows[0], rows[4]], lake.schema), "silver")
    appended, outcome = reconcile(lake, mirror, "silver")
    assert outcome.ok
    got = sorted((r.ticker, r.trade_date, r.price) for r in appended.collect())
    assert got == [("A", "2024-01-01", 1.0), ("A", "2024-01-01", 1.0), ("B", None, None)]
    assert mirror.read(spark, "silver").count() == 5


def test_timestamps_to_text_formats(spark):
    df = spark.createDataFrame(
        [(D0, dt.datetime(2024, 1, 2, 3, 4, 5, 678000, tzinfo=dt.timezone.utc), D0 + dt.timedelta(hours=13, minutes=30))],
        "Date timestamp_ntz, landed_at timestamp, Datetime timestamp_ntz",
    )
    r = timestamps_to_text(df).collect()[0]
    assert (r.Date, r.landed_at, r.Datetime) == ("2024-01-01", "2024-01-02 03:04:05", "2024-01-01 13:30:00")


def test_rebalanced_writes_keep_every_row(spark, tmp_dir):
    lake = Lake(spark, tmp_dir, rebalance=True)
    rows = lake.append("t", ramp(spark, 35).repartition(7))
    assert rows.count() == 35 and lake.read("t").count() == 35


def test_embedded_mirror_uses_one_writer():
    assert SqlMirror("jdbc:derby:/tmp/x;create=true").partitions == 1
    assert SqlMirror("jdbc:postgresql://db/lake").partitions == 8


REQUESTS = "request_id long, ticker string, period string, interval string, as_of timestamp_ntz, requested_at timestamp"
DOWNLOADS = (
    "request_id long, Date timestamp_ntz, Datetime timestamp_ntz, Open double, High double, Low double, "
    "Close double, Volume double, Dividends double"
)


def test_upsert_is_independent_of_batch_grouping(spark, tmp_dir):
    import random

    from pricelake.operators.bars import current_bars
    from pricelake.plans.incremental import upsert_landed_bars
    from pricelake.schemas import LANDED_BARS

    rnd = random.Random(2)
    rows = []
    for b in range(12):
        landed = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=b)
        for _ in range(15):
            day = D0 + dt.timedelta(days=rnd.randint(0, 9))
            close = rnd.choice([1.0, 2.0, float("nan"), None])
            rows.append((rnd.choice(["aa", "AA ", "BB"]), day, 1.0, 2.0, 0.5, close, rnd.choice([5, None]), None, b % 4, landed))
    df = spark.createDataFrame(rows, LANDED_BARS)
    want = current_bars(df, keep_dividends=True).collect()
    for name, groups in (("one", [rows]), ("many", [rows[i::3] for i in range(3)]), ("each", [rows[i:i + 30] for i in range(0, len(rows), 30)])):
        path = f"{tmp_dir}/{name}"
        for g in groups:
            upsert_landed_bars(spark, path, spark.createDataFrame(g, LANDED_BARS))
        upsert_landed_bars(spark, path, df)  # merging everything again changes nothing
        got = spark.read.parquet(path).select(*want[0].__fields__).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr), name


def test_split_mirror_read_returns_every_row_once(spark, tmp_dir):
    mirror = SqlMirror(f"jdbc:derby:{tmp_dir}/db;create=true", partitions=4)
    days = [D0 + dt.timedelta(days=37 * i) for i in range(20)]
    rows = [("A", d, float(i)) for i, d in enumerate(days)] + [("B", None, None), ("B", None, None), ("C", days[3], 3.0)]
    lake = spark.createDataFrame(rows, "ticker string, trade_date timestamp_ntz, price double")
    assert mirror.write(lake, "silver").ok
    split = mirror.read(spark, "silver", split_column="trade_date")
    assert split.rdd.getNumPartitions() == 5
    want = timestamps_to_text(lake).collect()
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, want), key=repr)


def test_split_mirror_read_of_an_empty_table(spark, tmp_dir):
    mirror = SqlMirror(f"jdbc:derby:{tmp_dir}/db;create=true", partitions=4)
    empty = spark.createDataFrame([], "ticker string, trade_date timestamp_ntz, price double")
    assert mirror.write(empty, "silver").ok
    assert mirror.read(spark, "silver", split_column="trade_date").count() == 0


def test_reconcile_through_a_split_read(spark, tmp_dir):
    mirror = SqlMirror(f"jdbc:derby:{tmp_dir}/db;create=true", partitions=3)
    days = [D0 + dt.timedelta(days=45 * i) for i in range(12)]
    rows = [("A", d, float(i)) for i, d in enumerate(days)] + [("A", days[0], 0.0), ("B", None, None)]
    lake = spark.createDataFrame(rows, "ticker string, trade_date timestamp_ntz, price double")
    assert mirror.write(spark.createDataFrame(rows[::3], lake.schema), "silver").ok
    appended, outcome = reconcile(lake, mirror, "silver")
    assert outcome.ok and appended.count() == len(rows) - len(rows[::3])
    got = mirror.read(spark, "silver").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, timestamps_to_text(lake).collect()), key=repr)


def test_split_mirror_read_of_text_that_is_not_a_date(spark, tmp_dir):
    mirror = SqlMirror(f"jdbc:derby:{tmp_dir}/db;create=true", partitions=4)
    rows = spark.createDataFrame([("A", "x"), ("B", "2024-01-05"), ("C", None)], "ticker string, trade_date string")
    assert mirror.write(rows, "silver").ok
    got = mirror.read(spark, "silver", split_column="trade_date")
    assert got.rdd.getNumPartitions() == 1
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)


def test_stopped_load_is_completed_once(spark, tmp_dir):
    lake = Lake(spark, tmp_dir)
    lake.append("t", ramp(spark, 3), delivery="monday")
    # What an append leaves that stopped while its files were moved into place.
    ramp(spark, 2).write.parquet(f"{tmp_dir}/t/load_id=L0stopped")
    assert lake.read("t").count() == 3
    for _ in range(2):
        assert lake.append("t", ramp(spark, 5), delivery="tuesday").count() == 5
        assert lake.read("t").count() == 8


def test_append_opens_no_earlier_file(spark, tmp_dir):
    from pathlib import Path

    lake = Lake(spark, tmp_dir)
    lake.append("t", ramp(spark, 3))
    for file in Path(tmp_dir, "t").rglob("*.parquet"):
        file.write_bytes(b"not readable")
    assert lake.append("t", ramp(spark, 2).withColumn("Splits", F.lit(1.0))).count() == 2
    with pytest.raises(SchemaConflict):
        lake.append("t", ramp(spark, 2).withColumn("Splits", F.lit("a")))


def test_declared_columns(spark, tmp_dir):
    batch = ramp(spark, 2)
    lake = Lake(spark, tmp_dir, schemas={"t": batch.schema.add("Splits", "double")})
    lake.append("t", batch)
    assert lake.read("t").where("Splits is null").count() == 2
    with pytest.raises(SchemaConflict):
        lake.append("t", batch.withColumn("Splits", F.lit("a")))


def test_each_delivery_is_promoted_once(spark, tmp_dir):
    from pricelake.plans.incremental import promote_new_batches

    lake = Lake(spark, tmp_dir)
    batch = ramp(spark, 2).withColumn("batch_id", F.lit(7).cast("long"))
    for day, expected in (("2025-01-01", 2), ("2025-01-02", 4), (None, 6)):
        lake.append("bronze", batch.withColumn("landed_at", F.lit(day).cast("timestamp")))
        for _ in range(2):
            promote_new_batches(lake)
            assert lake.read("silver").count() == expected


def requests_and_downloads(spark):
    """Made-up requests that overlap, and what was downloaded for them."""
    day, second = dt.datetime(2024, 1, 2), dt.datetime(2024, 5, 1)
    requests = [(1, "aa", "max", "1d", 1), (2, "AA", "max", "1d", 2), (3, "AA", "max", "1h", 3), (4, "AA", "soon", "1d", 4)]
    requests = [(i, t, p, n, None, second + dt.timedelta(hours=h)) for i, t, p, n, h in requests]
    rows = [(i, day + dt.timedelta(days=d), c) for i, d, c in [(1, 0, 1.0), (1, 1, 2.0), (2, 1, 3.0), (2, 2, None), (3, 1, 9.0), (4, 0, 7.0)]]
    downloads = [(i, d, None, c, c, c, c, 5.0, 0.0) for i, d, c in rows]
    kinds = "request_id long, Date timestamp_ntz, Datetime timestamp_ntz, Open double, High double, Low double, Close double, Volume double, Dividends double"
    return (
        spark.createDataFrame(requests, "request_id long, ticker string, period string, interval string, as_of timestamp_ntz, requested_at timestamp"),
        spark.createDataFrame(downloads, kinds),
    )
