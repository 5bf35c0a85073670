"""Incremental gold: new rows with stored warm-up, and features as of arrival."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from pricelake.plans.incremental import gold_as_of_arrival, gold_for_new_rows
from pricelake.operators.features import gold_features

UTC = dt.timezone.utc
ROWS = "ticker string, trade_date timestamp_ntz, price double, batch_id long, landed_at timestamp"


def brute_force(rows, short=7, long=30):
    """Features of each row over the rows of its ticker landed by then."""
    key = lambda r: (r[1] is not None, r[1] or dt.datetime.min, r[2] is not None, r[2] or 0.0, r[4], r[3])
    out = []
    for i, r in enumerate(rows):
        visible = sorted(
            (s for j, s in enumerate(rows) if s[0] == r[0] and s[4] <= r[4] and (key(s), j) < (key(r), i)),
            key=key,
        )
        frame = [s[2] for s in visible[-(long - 1):]] + [r[2]]
        vals = [v for v in frame if v is not None]
        vals7 = [v for v in frame[-short:] if v is not None]
        out.append((
            r[0], r[1], r[2], r[3],
            statistics.fmean(vals7) if vals7 else None,
            statistics.fmean(vals) if vals else None,
            statistics.stdev(vals) if len(vals) > 1 else None,
            max(vals) if vals else None,
            min(vals) if vals else None,
        ))
    return out


def canon(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def test_late_rows_reach_back_past_the_year_window(spark):
    rows = []
    for i in range(40):  # early history, landed long ago
        rows.append(("A", dt.datetime(2020, 1, 1) + dt.timedelta(days=i), 10.0 + i, 1, dt.datetime(2020, 3, 1, tzinfo=UTC)))
    # An early 2023 bar lands first; the four bars before it land later.
    rows.append(("A", dt.datetime(2023, 1, 6), 99.0, 2, dt.datetime(2023, 1, 10, tzinfo=UTC)))
    for d in range(2, 6):
        rows.append(("A", dt.datetime(2023, 1, d), 50.0 + d, 3, dt.datetime(2023, 2, 1, tzinfo=UTC)))
    rows.append(("A", None, 7.0, 3, dt.datetime(2023, 2, 1, tzinfo=UTC)))
    got = gold_as_of_arrival(None, spark.createDataFrame(rows, ROWS)).drop("landed_at").collect()
    assert canon(got) == canon(brute_force(rows))
    x = [r for r in got if r.price == 99.0][0]
    assert x.high_30d == 99.0 and x.low_30d == 21.0  # the 29 latest 2020 bars, none of 2023


def test_as_of_arrival_random_against_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for t in ("A", "B"):
        for i in range(90):
            day = dt.datetime(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 70))
            landed = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=rnd.randint(0, 80))
            rows.append((t, day, None if rnd.random() < 0.05 else round(rnd.uniform(1, 9), 1), rnd.randint(1, 3), landed))
    history = rows[:100]
    new = rows[100:]
    got = gold_as_of_arrival(spark.createDataFrame(history, ROWS), spark.createDataFrame(new, ROWS)).drop("landed_at")
    want = [r for r in brute_force(rows)][100:]
    assert canon(got.collect()) == canon(want)


def test_new_rows_with_warm_up_equal_full_recomputation(spark):
    rnd = random.Random(5)
    rows = [("A", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), round(rnd.uniform(1, 9), 2)) for i in range(120)]
    silver = "ticker string, trade_date timestamp_ntz, price double"
    history, new = rows[:40] + rows[60:], rows[40:60]
    got = gold_for_new_rows(spark.createDataFrame(history, silver), spark.createDataFrame(new, silver)).collect()
    full = gold_features(spark.createDataFrame(rows, silver), bounded=True)
    want = full.where(F.col("trade_date").isin([r[1] for r in new])).collect()
    assert canon(got) == canon(want)


@pytest.mark.parametrize("first_band", [4, 64])
def test_late_rows_skipping_many_later_landed_rows(spark, monkeypatch, first_band):
    import pricelake.plans.incremental as incremental

    monkeypatch.setattr(incremental, "FIRST_BAND", first_band)
    rnd = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    early, later, middle = (dt.datetime(2024, 9, 1, tzinfo=UTC) + dt.timedelta(days=i) for i in range(3))
    rows = []
    for ticker in ("B", None):
        rows += [(ticker, t0 + dt.timedelta(days=i), float(i % 17), 1, early) for i in range(120)]
        rows += [(ticker, t0 + dt.timedelta(days=120 + i // 2), 100.0 + i % 5, 2, later) for i in range(90)]
        rows += [(ticker, t0 + dt.timedelta(days=170 + i), 50.0 + i, 3, middle) for i in range(6)]
    rows += [("C", t0 + dt.timedelta(days=rnd.randint(0, 60)), round(rnd.uniform(1, 9), 1), rnd.randint(1, 3),
              early + dt.timedelta(days=rnd.randint(0, 30))) for _ in range(80)]
    rnd.shuffle(rows)
    history, new = rows[:150], rows[150:]
    got = gold_as_of_arrival(spark.createDataFrame(history, ROWS), spark.createDataFrame(new, ROWS)).drop("landed_at")
    want = brute_force(rows)[150:]
    assert canon(got.collect()) == canon(want)


def test_new_rows_of_a_null_ticker_get_their_warm_up(spark):
    rnd = random.Random(9)
    silver = "ticker string, trade_date timestamp_ntz, price double"
    rows = [(t, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), round(rnd.uniform(1, 9), 2)) for t in (None, "A") for i in range(80)]
    history = [r for r in rows if r[1].day % 3]
    new = [r for r in rows if not r[1].day % 3]
    got = gold_for_new_rows(spark.createDataFrame(history, silver), spark.createDataFrame(new, silver)).collect()
    full = gold_features(spark.createDataFrame(rows, silver), bounded=True)
    want = full.where(F.dayofmonth("trade_date") % 3 == 0).collect()
    assert canon(got) == canon(want)
