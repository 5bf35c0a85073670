"""Rolling gold features: edge cases, plan shape and the hot-key split."""

import datetime as dt
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelake.operators.features import gold_features
from pricelake.operators import series as series_module
from pricelake.operators.series import counted_copies

SILVER = "ticker string, trade_date timestamp_ntz, price double"
D0 = dt.datetime(2024, 1, 1)


def series(name, values):
    return [(name, D0 + dt.timedelta(days=i), v) for i, v in enumerate(values)]


@pytest.fixture(scope="module")
def edge_gold(spark):
    rows = (
        series("RAMP", [float(i) for i in range(1, 36)])
        + series("SPIKE", [100.0] + [10.0] * 30)
        + series("FLAT", [5.0, 5.0, 5.0])
        + series("NULLS", [None, 10.0, None, 20.0])
    )
    out = gold_features(spark.createDataFrame(rows, SILVER), bounded=True).collect()
    by = {}
    for r in out:
        by.setdefault(r.ticker, []).append(r)
    for v in by.values():
        v.sort(key=lambda r: r.trade_date)
    return by


# (ticker, row number from 1, 7-bar mean, 30-bar mean, volatility, high, low); None is NULL.
EXPECTED = [
    ("RAMP", 1, 1, 1, None, 1, 1),
    ("RAMP", 2, 1.5, 1.5, 0.7071, 2, 1),
    ("RAMP", 7, 4, 4, 2.1602, 7, 1),
    ("RAMP", 8, 5, 4.5, 2.4495, 8, 1),
    ("RAMP", 30, 27, 15.5, 8.8034, 30, 1),
    ("RAMP", 31, 28, 16.5, 8.8034, 31, 2),
    ("RAMP", 35, 32, 20.5, 8.8034, 35, 6),
    ("SPIKE", 7, 22.857143, 22.857143, 34.0168, 100, 10),
    ("SPIKE", 8, 10, 21.25, 31.8198, 100, 10),
    ("SPIKE", 30, 10, 13, 16.4317, 100, 10),
    ("SPIKE", 31, 10, 10, 0, 10, 10),
    ("FLAT", 2, 5, 5, 0, 5, 5),
    ("NULLS", 1, None, None, None, None, None),
    ("NULLS", 3, 10, 10, None, 10, 10),
    ("NULLS", 4, 15, 15, 7.0711, 20, 10),
]


@pytest.mark.parametrize("ticker,row,ma7,ma30,vol,high,low", EXPECTED)
def test_window_edge_cases(edge_gold, ticker, row, ma7, ma30, vol, high, low):
    r = edge_gold[ticker][row - 1]
    got = [r.moving_avg_7d, r.moving_avg_30d, r.volatility_30d, r.high_30d, r.low_30d]
    want = [ma7, ma30, vol, high, low]
    digits = [6, 6, 4, 9, 9]
    for g, w, d in zip(got, want, digits):
        if w is None:
            assert g is None
        else:
            assert round(g, d) == pytest.approx(w, abs=10 ** -d)


def test_one_exchange_and_no_python_in_gold_plan(spark):
    silver = spark.createDataFrame(series("RAMP", [1.0, 2.0, 3.0]), SILVER)
    plan = gold_features(silver, bounded=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Window" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def random_silver(seed, tickers=3, days=120, repeats=True):
    rnd = random.Random(seed)
    rows = []
    for t in range(tickers):
        for d in range(days):
            copies = rnd.choice([1, 1, 1, 2, 3]) if repeats else 1
            for _ in range(copies):
                price = None if rnd.random() < 0.05 else round(rnd.uniform(1, 100), 2)
                when = None if rnd.random() < 0.01 else D0 + dt.timedelta(days=d)
                rows.append((f"T{t}", when, price))
    rnd.shuffle(rows)
    return rows


def canon(rows):
    out = []
    for r in rows:
        out.append(tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v) for v in r))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("days_apart", [1, 9, 40, 400])
def test_parts_equal_one_window(spark, days_apart):
    rows = [(t, d and D0 + (d - D0) * days_apart, p) for t, d, p in random_silver(days_apart)]
    rows += series(None, [float(i % 7) for i in range(90)]) + [("A", None, 3.0), (None, None, None)]
    silver = spark.createDataFrame(rows, SILVER)
    parts = gold_features(silver).collect()
    assert len(parts) == len(rows)
    assert canon(parts) == canon(gold_features(silver, bounded=True).collect())


def test_nothing_runs_while_the_plan_is_built(spark, tmp_dir):
    spark.createDataFrame(random_silver(1), SILVER).write.parquet(f"{tmp_dir}/silver")
    silver = spark.read.schema(SILVER).parquet(f"{tmp_dir}/silver")
    spark.sparkContext.setJobGroup("plan", "building")
    try:
        gold_features(silver)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(0.01, 1e6)), min_size=1, max_size=80), st.randoms())
def test_gold_laws(spark, prices, rnd):
    rows = series("P", prices)
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    other = series("Q", [1.0] * 40)
    a = gold_features(spark.createDataFrame(rows, SILVER), bounded=True).collect()
    b = gold_features(spark.createDataFrame(shuffled + other, SILVER), bounded=True).where("ticker = 'P'").collect()
    assert canon(a) == canon(b)
    for r in a:
        if r.moving_avg_30d is not None:
            tol = 1e-9 * max(1.0, abs(r.high_30d))
            assert r.low_30d - tol <= r.moving_avg_30d <= r.high_30d + tol
    first = gold_features(spark.createDataFrame(rows[: len(rows) // 2 + 1], SILVER), bounded=True).collect()
    full = {r.trade_date: r for r in a}
    for r in first:
        g = full[r.trade_date]
        for c in ("moving_avg_7d", "moving_avg_30d", "volatility_30d", "high_30d", "low_30d"):
            x, y = getattr(r, c), getattr(g, c)
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)


def copies_silver():
    """Invented silver rows in which some rows are delivered many times."""
    rnd = random.Random(11)
    rows = []
    for ticker in ["HOT", "COLD"]:
        for i in range(60):
            rows.append((ticker, D0 + dt.timedelta(days=i % 12), rnd.choice([None, float(rnd.randint(1, 9))])))
    rows += [("HOT", D0 + dt.timedelta(days=3), 4.0)] * 230
    rows += [("HOT", D0 + dt.timedelta(days=3), 5.0)] * 31
    rows += [("HOT", D0 + dt.timedelta(days=5), None)] * 70
    rows += [("HOT", None, 2.0)] * 45
    rows += [("COLD", D0 + dt.timedelta(days=20), 1.0)] * 30
    return rows


@pytest.mark.parametrize("piece_rows", [1, 40, 100_000])
@pytest.mark.parametrize("spread", [1, 5])
def test_many_copies_equal_one_window(spark, monkeypatch, piece_rows, spread):
    monkeypatch.setattr(series_module, "PIECE_ROWS", piece_rows)
    silver = spark.createDataFrame(copies_silver(), SILVER).repartition(spread, "price")
    whole = gold_features(silver, bounded=True).collect()
    pieces = gold_features(silver).collect()
    assert len(pieces) == len(whole)
    assert canon(pieces) == canon(whole)


def test_copies_are_kept_in_small_pieces(spark, monkeypatch):
    monkeypatch.setattr(series_module, "PIECE_ROWS", 50)
    silver = spark.createDataFrame(copies_silver(), SILVER)
    counted = counted_copies(silver, 29)
    represented = counted.where("_piece is null or _nth = 30").agg(F.sum("_copies"), F.max("_copies")).first()
    assert tuple(represented) == (silver.count(), 50)
    widest = counted.groupBy("ticker", "trade_date", "price", "_piece").count().agg(F.max("count")).first()[0]
    assert widest == 30
