"""Streams equal their batch counterparts after stops and restarts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pricelake.operators.ticks import daily_vwap, resample_ticks, unique_trades
from pricelake.operators.features import gold_features
from pricelake.schemas import LANDED_BARS, TRADE_TICKS
from pricelake.operators.bars import current_bars
from pricelake.streaming.landing import RefreshPipeline, read_bronze, read_current_bars, stream_current_bars, stream_to_bronze
from pricelake.session import shared_dir
from pricelake.streaming.ticks import TickPipeline, _replace_keys
from pricelake.plans.incremental import gold_as_of_arrival

T0 = dt.datetime(2026, 9, 1, 13, 30, tzinfo=dt.timezone.utc)


def made_up_ticks(n=400, seed=3):
    """Invented trade prints: repeats, resends hours later and a day-late print."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ts = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 30), seconds=rnd.random())
        tick = (i, rnd.choice(["KVX", "KVX", "kvx", "RBL"]), ts, None if rnd.random() < 0.02 else round(rnd.uniform(10, 20), 2),
                None if rnd.random() < 0.02 else rnd.randint(1, 500), rnd.choice(["A", None]), rnd.choice([None, [], ["I"]]),
                ts + dt.timedelta(milliseconds=rnd.randint(1, 900)))
        rows.append(tick)
        if rnd.random() < 0.1:
            rows.append(tick)
        if rnd.random() < 0.1:
            rows.append(tick[:7] + (tick[7] + dt.timedelta(hours=rnd.randint(1, 30)),))
    rows.sort(key=lambda r: r[7])
    return rows


def canon(rows):
    def c(v):
        return round(v, 9) if isinstance(v, float) else (tuple(v) if isinstance(v, list) else v)

    return sorted((tuple(c(v) for v in r) for r in rows), key=repr)


def land(spark, rows, folder, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("warm_up_days", [14, 0])
def test_tick_stream_equals_batch_after_restart(spark, tmp_dir, monkeypatch, warm_up_days):
    import pricelake.streaming.ticks as ticks_module

    monkeypatch.setattr(ticks_module, "WARM_UP_DAYS", warm_up_days)
    rows = made_up_ticks()
    src, ck = f"{tmp_dir}/landing", f"{tmp_dir}/checkpoint"
    pipe = TickPipeline(f"{tmp_dir}/tables", bar_interval="5m")
    third = len(rows) // 3
    land(spark, rows[:third], src, TRADE_TICKS)
    land(spark, rows[third : 2 * third], src, TRADE_TICKS)
    pipe.start(spark, src, ck, files_per_batch=1).awaitTermination()
    land(spark, rows[2 * third :], src, TRADE_TICKS)
    pipe.start(spark, src, ck).awaitTermination()
    pipe.start(spark, src, ck).awaitTermination()

    ticks = spark.createDataFrame(rows, TRADE_TICKS)
    assert canon(pipe.read(spark, "trades").collect()) == canon(unique_trades(ticks).collect())
    assert canon(pipe.read(spark, "bars").collect()) == canon(resample_ticks(ticks, "5m").collect())
    assert canon(pipe.read(spark, "vwap").collect()) == canon(daily_vwap(ticks).collect())
    hourly = resample_ticks(ticks, "1h").select("ticker", F.col("Date").alias("trade_date"), F.col("Close").alias("price"))
    want = gold_features(hourly, bounded=True).select(*pipe.read(spark, "hourly_gold").columns)
    assert canon(pipe.read(spark, "hourly_gold").collect()) == canon(want.collect())


def made_up_bars(seed=9):
    """Invented daily bars landing in batches, some late and some restated."""
    rnd = random.Random(seed)
    rows, landed = [], dt.datetime(2024, 1, 2, 20, tzinfo=dt.timezone.utc)
    for batch in range(12):
        for day in range(batch * 5, batch * 5 + 5):
            for t in ("AAA", "BBB"):
                rows.append((t, dt.datetime(2024, 1, 1) + dt.timedelta(days=day), 1.0, 2.0, 0.5,
                             round(rnd.uniform(1, 2), 2), 10, None, batch, landed + dt.timedelta(days=batch)))
    late = [(t, dt.datetime(2024, 1, 1) + dt.timedelta(days=d), 1.0, 2.0, 0.5, 9.0, 10, None, 99,
             landed + dt.timedelta(days=40)) for t, d in (("AAA", 3), ("AAA", 20), ("BBB", 33))]
    return rows[:30] + rows[30:] + late


def test_landing_stream_and_refresh_are_exactly_once(spark, tmp_dir):
    rows = made_up_bars()
    src = f"{tmp_dir}/landing"
    bronze, ck1, ck2 = f"{tmp_dir}/bronze", f"{tmp_dir}/ck1", f"{tmp_dir}/ck2"
    refresh = RefreshPipeline(f"{tmp_dir}/refresh")
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r[8], []).append(r)
    batches = [by_batch[k] for k in sorted(by_batch)]
    for b in batches[:6]:
        land(spark, b, src, LANDED_BARS)
    stream_to_bronze(spark, src, bronze, ck1, files_per_batch=2).awaitTermination()
    refresh.start(spark, src, ck2, files_per_batch=1).awaitTermination()
    for b in batches[6:]:
        land(spark, b, src, LANDED_BARS)
    stream_to_bronze(spark, src, bronze, ck1).awaitTermination()
    refresh.start(spark, src, ck2, files_per_batch=3).awaitTermination()
    refresh.start(spark, src, ck2).awaitTermination()

    assert canon(read_bronze(spark, bronze).collect()) == canon(spark.createDataFrame(rows, LANDED_BARS).collect())
    silver = spark.createDataFrame(rows, LANDED_BARS).select(
        "ticker", F.col("Date").alias("trade_date"), F.col("Close").alias("price"), "batch_id", "landed_at"
    )
    want = gold_as_of_arrival(None, silver).drop("landed_at")
    got = refresh.read_gold(spark)
    assert canon(got.collect()) == canon(want.select(*got.columns).collect())
    # A late restatement of 4 January sees only what had landed by then: its
    # frame holds the early bars, not the bars of later dates that landed after.
    late = [r for r in got.collect() if r.batch_id == 99 and r.ticker == "AAA" and r.trade_date.day == 4]
    assert len(late) == 1 and late[0].high_30d == pytest.approx(9.0)


def test_replayed_micro_batch_is_written_once(spark, tmp_dir):
    rows = made_up_ticks(n=150, seed=4)
    half = len(rows) // 2
    first = spark.createDataFrame(rows[:half], TRADE_TICKS)
    second = spark.createDataFrame(rows[half:], TRADE_TICKS)
    pipe = TickPipeline(f"{tmp_dir}/tables", bar_interval="1m", outputs=("bars", "vwap"))
    pipe.process(first, 0)
    pipe.process(first, 0)  # the same epoch again, as after a restart before its commit
    pipe.process(second, 1)
    pipe.process(second, 1)
    ticks = spark.createDataFrame(rows, TRADE_TICKS)
    assert canon(pipe.read(spark, "trades").collect()) == canon(unique_trades(ticks).collect())
    assert canon(pipe.read(spark, "bars").collect()) == canon(resample_ticks(ticks, "1m").collect())
    assert canon(pipe.read(spark, "vwap").collect()) == canon(daily_vwap(ticks).collect())


def made_up_bar_files(seed=5):
    """Invented landed bar deliveries: first loads, restatements and a resend."""
    rnd = random.Random(seed)
    d0 = dt.datetime(2025, 12, 29)
    landed0 = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
    files = []
    for f in range(4):
        rows = []
        for ticker in ["AAA", " aaa", "BBB"]:
            for i in range(rnd.randint(3, 9)):
                close = rnd.choice([round(rnd.uniform(1, 9), 2), float("nan"), None])
                day = d0 + dt.timedelta(days=rnd.randint(0, 8))
                rows.append((ticker, day, close, close, close, close, rnd.randint(0, 99), None, f, landed0 + dt.timedelta(hours=f)))
        rows.append(("BBB", None, 1.0, 1.0, 1.0, 1.0, 1, None, f, landed0 + dt.timedelta(hours=f)))
        files.append(rows)
    files.append(files[1])  # the second delivery sent again, after the others
    return files


def test_current_bars_stream_equals_batch_after_restarts(spark, tmp_dir):
    files = made_up_bar_files()
    src, table, ck = f"{tmp_dir}/landing", f"{tmp_dir}/current", f"{tmp_dir}/checkpoint"
    for rows in files[:2]:
        land(spark, rows, src, LANDED_BARS)
    stream_current_bars(spark, src, table, ck, files_per_batch=1).awaitTermination()
    for rows in files[2:]:
        land(spark, rows, src, LANDED_BARS)
    stream_current_bars(spark, src, table, ck).awaitTermination()
    stream_current_bars(spark, src, table, ck).awaitTermination()
    every = spark.createDataFrame([r for rows in files for r in rows], LANDED_BARS)
    want = current_bars(every, keep_dividends=True).collect()
    got = read_current_bars(spark, table).select(*want[0].__fields__).collect()
    assert canon(got) == canon(want)


def test_replacing_keys_computes_the_new_rows_once(spark, tmp_path):
    shared_dir(spark)
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    path = str(tmp_path / "table")
    for first in (0, 5):
        rows = spark.range(first, first + 10).selectExpr("id", f"{first} AS seen", "id % 2 AS part")
        _replace_keys(spark, path, rows.mapInArrow(count, rows.schema), ["id"], "part")
    assert computed.value == 20
    got = {(r.id, r.seen) for r in spark.read.parquet(path).collect()}
    assert got == {(i, 0) for i in range(5)} | {(i, 5) for i in range(5, 15)}


def test_each_micro_batch_is_deduplicated_once(spark, tmp_dir, monkeypatch):
    import pricelake.operators.ticks as operators
    import pricelake.streaming.ticks as streaming

    calls = []

    def counted(*args, **kw):
        calls.append(args)
        return unique_trades(*args, **kw)

    monkeypatch.setattr(operators, "unique_trades", counted)
    monkeypatch.setattr(streaming, "unique_trades", counted)
    batch = spark.createDataFrame(made_up_ticks(n=60), TRADE_TICKS)
    TickPipeline(f"{tmp_dir}/tables").process(batch, 0)
    assert len(calls) == 1


def test_gold_as_of_arrival_stores_no_history(spark, monkeypatch):
    rows = made_up_bars()[:40]
    silver = spark.createDataFrame(rows, LANDED_BARS).select(
        "ticker", F.col("Date").alias("trade_date"), F.col("Close").alias("price"), "batch_id", "landed_at"
    )
    sizes, checkpoint = [], type(silver).checkpoint

    def counted(df, *args, **kw):
        stored = checkpoint(df, *args, **kw)
        sizes.append(stored.count())
        return stored

    monkeypatch.setattr(type(silver), "checkpoint", counted)
    new = F.col("batch_id") == 3
    assert gold_as_of_arrival(silver.where(~new), silver.where(new)).count() == 10
    assert sizes and max(sizes) == 10


def test_a_micro_batch_adds_one_file_to_each_small_day(spark, tmp_dir):
    rows = made_up_ticks(n=200)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        TickPipeline(f"{tmp_dir}/tables", outputs=()).process(spark.createDataFrame(rows, TRADE_TICKS), 0)
    finally:
        spark.conf.set(setting, before)
    stored = spark.read.parquet(f"{tmp_dir}/tables/trades")
    assert len(stored.inputFiles()) == stored.select("day").distinct().count() > 1
