"""Operators on small hand-made rows and bound checks on the real tables."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from pricelake import jobs
from pricelake.functions.requests import check_request
from pricelake.operators import calendar
from pricelake.operators.bars import flatten_wide_bars, period_filter
from pricelake.operators.correlation import return_correlations
from pricelake.functions.requests import in_period
from pricelake.operators.requests import expand_requests, request_coverage, validate_requests
from pricelake.schemas import LANDED_BARS
from pricelake.operators.ticks import unique_trades

BARS = "ticker string, Date timestamp_ntz, Close double"


def d(y, m, day):
    return dt.datetime(y, m, day)


def test_period_months_clamp_at_month_end(spark):
    rows = [("A", d(2024, 2, 28), 1.0), ("A", d(2024, 2, 29), 2.0), ("A", d(2024, 3, 1), 3.0), ("A", d(2024, 3, 31), 4.0)]
    df = spark.createDataFrame(rows, BARS)
    got = sorted(r.Date for r in period_filter(df, "1mo").collect())
    # 31 March minus one month is 29 February (2024 is a leap year); the bound is exclusive.
    assert got == [d(2024, 3, 1), d(2024, 3, 31)]


def test_period_ytd_and_max_and_as_of(spark):
    rows = [("A", d(2023, 12, 29), 1.0), ("A", d(2024, 1, 1), 2.0), ("A", d(2024, 6, 3), 3.0), ("B", None, 1.0)]
    df = spark.createDataFrame(rows, BARS)
    assert sorted(r.Date for r in period_filter(df, "ytd").collect()) == [d(2024, 1, 1), d(2024, 6, 3)]
    assert period_filter(df, "max").count() == 3
    # Five days before 3 January is 29 December, which the exclusive bound leaves out.
    assert sorted(r.Date for r in period_filter(df, "5d", as_of="2024-01-03 00:00:00").collect()) == [d(2024, 1, 1)]
    assert sorted(r.Date for r in period_filter(df, "6d", as_of="2024-01-03 00:00:00").collect()) == [d(2023, 12, 29), d(2024, 1, 1)]
    with pytest.raises(ValueError):
        period_filter(df, "forever")


@pytest.mark.parametrize(
    "ticker,period,interval,reason",
    [
        (None, "max", "1d", "missing_ticker"),
        ("  ", "max", "1d", "missing_ticker"),
        ("A B", "max", "1d", "multiple_tickers"),
        ("A", "MAX", "1d", "bad_period"),
        ("A", "0d", "1d", "bad_period"),
        ("A", None, "1d", "bad_period"),
        ("A", "5d", "2x", "bad_interval"),
        ("A", "5d", "daily", "bad_interval"),
        (" brk.b ", "10y", "15m", None),
        ("A", "ytd", "3mo", None),
    ],
)
def test_request_validation(spark, ticker, period, interval, reason):
    df = spark.createDataFrame([(1, ticker, period, interval)], "request_id long, ticker string, period string, interval string")
    row = validate_requests(df).collect()[0]
    assert row.reason == reason
    assert row.status == ("valid" if reason is None else "rejected")
    if reason is None:
        assert check_request(ticker, period, interval).ticker == ticker.strip()
    else:
        with pytest.raises(ValueError):
            check_request(ticker, period, interval)


def test_expand_requests_keeps_order_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, " aa  BB aa ", "max", "1d", None), (2, None, "max", "1d", None), (3, "", "max", "1d", None)],
        "request_id long, ticker string, period string, interval string, as_of timestamp_ntz",
    )
    got = [(r.request_id, r.position, r.ticker) for r in expand_requests(df).orderBy("request_id", "position").collect()]
    assert got == [(1, 1, "aa"), (1, 2, "BB"), (1, 3, "aa")]


def test_gap_report_and_forward_fill(spark):
    # Thu 4 Jan, Fri 5 Jan, then Wed 10 Jan: Mon 8 and Tue 9 are missing.
    rows = [("a ", d(2024, 1, 4), 1.0), ("A", d(2024, 1, 5), None), ("A", d(2024, 1, 10), 3.0)]
    df = spark.createDataFrame(rows, BARS)
    gaps = calendar.gap_report(df).collect()
    assert [(g.ticker, g.gap_start, g.gap_end, g.missing_days) for g in gaps] == [("A", d(2024, 1, 8), d(2024, 1, 9), 2)]
    cur = df.withColumn("ticker", F.upper(F.trim("ticker")))
    filled = sorted((r.Date, r.Close, r.filled) for r in calendar.forward_fill_business_days(cur).collect())
    assert filled == [
        (d(2024, 1, 4), 1.0, False),
        (d(2024, 1, 5), 1.0, True),
        (d(2024, 1, 8), 1.0, True),
        (d(2024, 1, 9), 1.0, True),
        (d(2024, 1, 10), 3.0, False),
    ]


def test_weekend_bars_fill_but_do_not_split_gaps(spark):
    # Thu 4 Jan, Sat 6 Jan, Tue 9 Jan: Fri 5 and Mon 8 are one gap.
    rows = [("A", d(2024, 1, 4), 1.0), ("A", d(2024, 1, 6), 2.0), ("A", d(2024, 1, 9), 3.0), ("B", d(2024, 1, 6), 1.0), ("B", d(2024, 1, 9), 1.0)]
    df = spark.createDataFrame(rows, BARS)
    gaps = sorted((g.ticker, g.gap_start, g.gap_end, g.missing_days) for g in calendar.gap_report(df).collect())
    assert gaps == [("A", d(2024, 1, 5), d(2024, 1, 8), 2), ("B", d(2024, 1, 8), d(2024, 1, 8), 1)]
    filled = calendar.forward_fill_business_days(df.where("ticker = 'A'")).orderBy("Date").collect()
    assert [(r.Date.day, r.Close, r.filled) for r in filled] == [(4, 1.0, False), (5, 1.0, True), (8, 2.0, True), (9, 3.0, False)]


def test_stale_runs_end_at_null(spark):
    closes = [5.0, 5.0, 5.0, None, 5.0, 5.0, 5.0, 5.0, 6.0]
    rows = [("A", d(2024, 1, 1) + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    runs = calendar.stale_price_runs(spark.createDataFrame(rows, BARS), 3).orderBy("run_start").collect()
    assert [(r.bars, r.Close) for r in runs] == [(3, 5.0), (4, 5.0)]


def test_correlation_matches_brute_force_and_constant_is_null(spark):
    days = [d(2024, 1, 1) + dt.timedelta(days=i) for i in range(80)]
    rows = []
    for i, day in enumerate(days):
        rows.append(("A", day, math.sin(i)))
        rows.append(("B", day, math.cos(i * 0.7)))
        if i % 3:
            rows.append(("C", day, 0.5))
        rows.append(("D", day, math.sin(i) * 2 + 1))
    df = spark.createDataFrame(rows, "ticker string, Date timestamp_ntz, simple_return double")
    got = {(r.ticker_a, r.ticker_b): (r.days, r.correlation) for r in return_correlations(df, min_days=10, tile_tickers=2, block_days=7).collect()}
    assert got[("A", "D")][0] == 80 and got[("A", "D")][1] == pytest.approx(1.0)
    assert got[("A", "C")][1] is None and got[("A", "C")][0] == len([i for i in range(80) if i % 3])
    a = [math.sin(i) for i in range(80)]
    b = [math.cos(i * 0.7) for i in range(80)]
    ma, mb = sum(a) / 80, sum(b) / 80
    cov = sum((x - ma) * (y - mb) for x, y in zip(a, b))
    want = cov / math.sqrt(sum((x - ma) ** 2 for x in a) * sum((y - mb) ** 2 for y in b))
    assert got[("A", "B")][1] == pytest.approx(want, rel=1e-9)
    assert set(got) == {("A", "B"), ("A", "C"), ("A", "D"), ("B", "C"), ("B", "D"), ("C", "D")}


def test_correlation_shuffles_no_row_for_each_pair(spark):
    days = [d(2024, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    rows = [(t, day, math.sin(i * k)) for k, t in enumerate("ABCDE", 1) for i, day in enumerate(days)]
    df = spark.createDataFrame(rows, "ticker string, Date timestamp_ntz, simple_return double")
    got = return_correlations(df, min_days=10, tile_tickers=2, block_days=7)
    assert got.count() == 10
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    # The pairs are the plan's last step: nothing aggregates or joins them afterwards.
    assert plan.startswith("FlatMapGroupsInPandas")


def test_first_arrival_wins(spark):
    t = dt.datetime(2026, 9, 1, 14, 0, tzinfo=dt.timezone.utc)
    rows = [
        (1, "KVX", t, 10.0, 100, "X", ["T"], t + dt.timedelta(seconds=5)),
        (1, "KVX", t, 10.0, 100, "X", ["T"], t + dt.timedelta(days=2)),
        (2, "kvx", t, 11.0, 5, None, None, t + dt.timedelta(seconds=1)),
        (2, "kvx", t, 12.0, 5, None, [], t + dt.timedelta(seconds=1)),
    ]
    schema = "tick_id long, ticker string, ts timestamp, price double, size long, venue string, conditions array<string>, received_at timestamp"
    got = {r.tick_id: r for r in unique_trades(spark.createDataFrame(rows, schema)).collect()}
    # Collected timestamps are naive local times of this process; compare as instants.
    assert got[1].received_at.astimezone(dt.timezone.utc) == t + dt.timedelta(seconds=5)
    assert got[2].price == 12.0


def test_unique_trades_shuffles_each_value_once(spark):
    schema = "tick_id long, ticker string, ts timestamp, price double, size long, venue string, conditions array<string>, received_at timestamp"
    trades = unique_trades(spark.createDataFrame([], schema))
    assert [(f.name, f.dataType) for f in trades.schema] == [(f.name, f.dataType) for f in spark.createDataFrame([], schema).schema]
    plan = trades._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("struct(") == 1


def test_flatten_wide_keeps_dotted_symbols(spark):
    df = spark.createDataFrame(
        [(1, d(2024, 1, 2), 1.0, None, None, None, None, None, None, 2.0, None, float("nan"))],
        "download_id long, Date timestamp_ntz, `Open_BRK.B` double, `High_BRK.B` double, `Low_BRK.B` double, "
        "`Close_BRK.B` double, `Volume_BRK.B` double, Open_X double, High_X double, Low_X double, Close_X double, Volume_X double",
    )
    got = sorted((r.ticker, r.Open, r.Low) for r in flatten_wide_bars(df).collect())
    assert got == [("BRK.B", 1.0, None), ("X", None, 2.0)]


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_within_five_percent(spark, sf):
    est = {r.day: r.tickers for r in jobs.distinct_tickers_daily(spark, sf).collect()}
    ticks = spark.read.parquet(f"{sf}/trade_ticks.parquet")
    exact = {
        r.day: r.n
        for r in ticks.groupBy(F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("ts").cast("timestamp_ntz"))).alias("day"))
        .agg(F.countDistinct(F.upper("ticker")).alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= round(0.05 * exact[k]) for k in exact)


def test_approx_quantiles_rank_bounds(spark, sf):
    from pricelake.operators.bars import current_bars

    cur = current_bars(jobs.landed(spark, sf)).where(F.col("Close").isNotNull())
    closes = {}
    for r in cur.select("ticker", "Close").collect():
        closes.setdefault(r.ticker, []).append(r.Close)
    for r in jobs.close_quantiles(spark, sf).collect():
        values = sorted(closes[r.ticker])
        n = len(values)
        assert r.n == n
        for q, v in ((0.05, r.q05), (0.5, r.q50), (0.95, r.q95)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_heavy_hitters_are_complete_and_exact(spark, sf):
    got = {r.ticker: r.trades for r in jobs.busy_symbols(spark, sf).collect()}
    ticks = spark.read.parquet(f"{sf}/trade_ticks.parquet")
    counts = {r.t: r.n for r in ticks.groupBy(F.upper("ticker").alias("t")).agg(F.countDistinct("tick_id").alias("n")).collect()}
    total = sum(counts.values())
    assert "KVX" in got
    for t, c in counts.items():
        if c >= 0.01 * total:
            assert abs(got[t] - c) <= 0.001 * total
        if c < 0.009 * total:
            assert t not in got


def test_resample_bars_to_hours_weeks_and_quarters(spark):
    from pricelake.operators.resample import resample_bars

    t0 = dt.datetime(2024, 3, 29, 13, 30)  # a Friday
    rows = [
        ("A", t0, 1.0, 2.0, 0.5, 1.5, 10),
        ("A", t0 + dt.timedelta(minutes=5), None, 3.0, 1.0, 2.5, None),
        ("A", t0 + dt.timedelta(minutes=35), 2.4, 2.6, 0.1, None, 5),
        ("A", t0 + dt.timedelta(days=3), 7.0, 8.0, 6.0, 7.5, 1),  # Monday 1 April
    ]
    bars = spark.createDataFrame(rows, "ticker string, Date timestamp_ntz, Open double, High double, Low double, Close double, Volume long")
    hourly = sorted(tuple(r) for r in resample_bars(bars, "1h").collect())
    assert hourly[0] == ("A", dt.datetime(2024, 3, 29, 13, 0), 1.0, 3.0, 0.5, 2.5, 10, 2)
    assert hourly[1] == ("A", dt.datetime(2024, 3, 29, 14, 0), 2.4, 2.6, 0.1, None, 5, 1)
    weeks = sorted((r.Date, r.bars) for r in resample_bars(bars, "1wk").collect())
    assert weeks == [(dt.datetime(2024, 3, 25), 3), (dt.datetime(2024, 4, 1), 1)]
    quarters = sorted((r.Date, r.Open, r.Close) for r in resample_bars(bars, "3mo").collect())
    assert quarters == [(dt.datetime(2024, 1, 1), 1.0, 2.5), (dt.datetime(2024, 4, 1), 7.0, 7.5)]
    with pytest.raises(ValueError):
        resample_bars(bars, "2x")


def test_request_coverage_equals_pairwise_count(spark):
    import random

    rnd = random.Random(7)
    d0 = dt.datetime(2023, 1, 1)
    days = sorted({d0 + dt.timedelta(days=rnd.randint(0, 800)) for _ in range(300)})
    landed0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    bars = [(" hot", d, 1.0, 1.0, 1.0, 1.0, 1, None, 1, landed0) for d in days]
    bars += [("HOT", d, 1.0, 1.0, 1.0, 1.0, 1, None, 2, landed0) for d in days[:50]]
    bars += [("OTHER", days[0], 1.0, 1.0, 1.0, 1.0, 1, None, 1, landed0), ("OTHER", None, 1.0, 1.0, 1.0, 1.0, 1, None, 1, landed0)]
    landed = spark.createDataFrame(bars, LANDED_BARS)
    periods = ["max", "ytd", "1d", "5d", "2wk", "1mo", "3mo", "1y", "2y"]
    # Made-up requests: many per ticker, bounds on and between bar dates.
    reqs = []
    for i in range(400):
        as_of = rnd.choice([None, rnd.choice(days), rnd.choice(days) + dt.timedelta(hours=5), d0 - dt.timedelta(days=3)])
        reqs.append((i, rnd.choice(["HOT", " hot ", "OTHER", "NONE"]), rnd.choice(periods), rnd.choice(["1d", "1d", "1h"]), as_of, landed0))
    reqs.append((900, "HOT", "bad", "1d", None, landed0))
    requests = spark.createDataFrame(reqs, "request_id long, ticker string, period string, interval string, as_of timestamp_ntz, requested_at timestamp")
    got = {r.request_id: (r.ticker, r.period, r.bars, r.first_date, r.last_date) for r in request_coverage(requests, landed).collect()}

    valid = {r.request_id for r in validate_requests(requests).collect() if r.status == "valid"}
    daily = {rid for rid, _, _, interval, _, _ in reqs if rid in valid and interval == "1d"}
    assert set(got) == daily
    pairs = (
        requests.join(validate_requests(requests).where("status = 'valid' AND interval = '1d'").select("request_id"), "request_id")
        .select("request_id", F.upper(F.trim("ticker")).alias("ticker"), "period", "as_of")
    )
    dated = landed.where(F.col("Date").isNotNull()).select(F.upper(F.trim("ticker")).alias("ticker"), "Date").distinct()
    ends = pairs.join(dated.groupBy("ticker").agg(F.max("Date").alias("latest")), "ticker", "left").withColumn("end", F.coalesce("as_of", "latest"))
    brute = (
        ends.join(dated, "ticker", "left")
        .where(in_period(F.col("Date"), F.col("end"), F.col("period")))
        .groupBy("request_id")
        .agg(F.count("Date").alias("bars"), F.min("Date").alias("first"), F.max("Date").alias("last"))
        .collect()
    )
    brute = {r.request_id: (r.bars, r.first, r.last) for r in brute}
    for rid in daily:
        assert got[rid][2:] == brute.get(rid, (0, None, None)), rid
    assert sum(1 for v in got.values() if v[2] > 0) > 100
