"""Trade-tick operators: one row per trade, bars, VWAP and lateness.

The feed repeats prints and resends them later with the same ``tick_id``.
``unique_trades`` keeps one copy per id with a hash aggregation keyed by
``tick_id``; partial aggregation removes repeats before the shuffle, and the
shuffle is spread by trade id, so a busy symbol does not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.timecols import instant_bucket, parse_intraday, utc_day

TICK_COLUMNS = ["tick_id", "ticker", "ts", "price", "size", "venue", "conditions", "received_at"]
BAR_TICK_COLUMNS = [c for c in TICK_COLUMNS if c != "conditions"]
# Columns that order the copies of a trade which arrived together, with their names in the order.
ORDER_KEYS = {"price": "k1", "size": "k2", "ts": "k3", "venue": "k4", "ticker": "k5", "conditions": "k6"}


def first_arrival_order(with_conditions: bool = True):
    """Order in which the first copy of a trade wins: earliest arrival, then
    the greatest (price, size, ts, venue, ticker) with NULLs losing.

    ``conditions`` is the last key; it only separates copies equal in every
    other column, so it is left out (and not read) when the result does not
    carry the conditions.
    """
    keys = [F.col(c).alias(key) for c, key in ORDER_KEYS.items() if with_conditions or c != "conditions"]
    return F.struct((-F.unix_micros("received_at")).alias("k0"), *keys)


def unique_trades(ticks: DataFrame, columns: Sequence[str] = TICK_COLUMNS) -> DataFrame:
    """One row per ``tick_id``: the first copy to arrive, values unchanged.

    The order's keys are the trade's columns, so the winning keys are the
    winning trade, and the shuffle carries each value once.
    """
    best = ticks.groupBy("tick_id").agg(F.max(first_arrival_order("conditions" in columns)).alias("_t"))
    values = {c: F.col(f"_t.{key}") for c, key in ORDER_KEYS.items()}
    values["received_at"] = F.timestamp_micros(-F.col("_t.k0"))
    return best.select("tick_id", *[values[c].alias(c) for c in columns if c != "tick_id"])


def resample_ticks(ticks: DataFrame, interval: str = "1h", unique: bool = False) -> DataFrame:
    """OHLCV bars of a fixed intraday width from unique trades.

    Buckets are multiples of the width from 1970-01-01 UTC; ``Date`` is the
    bucket start.  Open and Close are the prices of the trades with the
    smallest and largest (ts, tick_id).  Empty buckets are absent.
    ``unique`` says that ``ticks`` holds each trade once already, which saves
    a shuffle of all trades.
    """
    width = parse_intraday(interval)
    trades = ticks if unique else unique_trades(ticks, BAR_TICK_COLUMNS)
    trades = trades.where(F.col("price").isNotNull()).select(
        F.upper("ticker").alias("ticker"), instant_bucket("ts", width).alias("Date"), "ts", "tick_id", "price", "size"
    )
    when = F.struct("ts", "tick_id")
    return trades.groupBy("ticker", "Date").agg(
        F.min_by("price", when).alias("Open"),
        F.max("price").alias("High"),
        F.min("price").alias("Low"),
        F.max_by("price", when).alias("Close"),
        F.sum("size").alias("Volume"),
        F.count(F.lit(1)).alias("trades"),
    )


def daily_vwap(ticks: DataFrame, unique: bool = False) -> DataFrame:
    """Volume-weighted price, volume and trade count per ticker and UTC day.

    ``unique`` as in ``resample_ticks``.
    """
    trades = ticks if unique else unique_trades(ticks, BAR_TICK_COLUMNS)
    counted = trades.where(F.col("price").isNotNull() & F.col("size").isNotNull())
    agg = counted.groupBy(F.upper("ticker").alias("ticker"), utc_day("ts").alias("day")).agg(
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("price") * F.col("size")).alias("_pv"),
    )
    return agg.select(
        "ticker", "day", "volume", "trades", F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume")).alias("vwap")
    )


def late_ticks(ticks: DataFrame, max_delay_seconds: float = 300.0) -> DataFrame:
    """Per ticker and UTC day: trades, trades later than the allowed delay,
    and the largest delay in seconds.  Each trade counts once, at its first
    arrival, so a resend never makes a trade late."""
    trades = unique_trades(ticks, BAR_TICK_COLUMNS)
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1_000_000.0
    rows = trades.select(F.upper("ticker").alias("ticker"), utc_day("ts").alias("day"), delay.alias("delay"))
    return rows.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(F.col("delay") > max_delay_seconds, 1)).alias("late_trades"),
        F.max("delay").alias("max_delay_seconds"),
    )
