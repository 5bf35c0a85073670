"""Approximate aggregates with stated error bounds.

Each uses a mergeable sketch (HyperLogLog++ for distinct counts, a
Greenwald-Khanna summary for quantiles) that Spark builds per task and merges
after the shuffle, so memory per group is bounded whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.timecols import utc_day

# Relative standard deviation of the distinct-count sketch (its finest setting).
DISTINCT_RSD = 0.01
# Quantile summaries with rank error 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def distinct_tickers_per_day(ticks: DataFrame) -> DataFrame:
    """Estimated distinct upper-cased tickers per UTC day of ``ts``."""
    return ticks.groupBy(utc_day("ts").alias("day")).agg(
        F.approx_count_distinct(F.upper("ticker"), DISTINCT_RSD).alias("tickers")
    )


def close_quantiles(current: DataFrame) -> DataFrame:
    """Estimated 5th, 50th and 95th percentile close per ticker, with the
    exact count of closes.  Each estimate is a close of that ticker."""
    closes = current.where(F.col("Close").isNotNull())
    q = F.percentile_approx("Close", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    agg = closes.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("ticker", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["q05", "q50", "q95"])])


def market_return_quantiles(returns: DataFrame) -> DataFrame:
    """Estimated 1st and 5th percentile of returns across tickers per date."""
    rows = returns.where(F.col("simple_return").isNotNull())
    q = F.percentile_approx("simple_return", [0.01, 0.05], QUANTILE_ACCURACY)
    agg = rows.groupBy("Date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("Date", "n", F.col("_q")[0].alias("q01"), F.col("_q")[1].alias("q05"))


def heavy_hitters(ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``share`` of all trades, with trade counts.

    Trades are distinct tick ids per upper-cased ticker.  Spark plans the
    distinct count as two aggregations keyed first by (ticker, tick_id), so a
    busy ticker is spread over many tasks; the result is exact, which meets
    any error bound.  The total is taken over the per-ticker counts, one row
    per ticker.
    """
    counts = ticks.groupBy(F.upper("ticker").alias("ticker")).agg(F.countDistinct("tick_id").alias("trades"))
    total = F.sum("trades").over(Window.partitionBy())
    return counts.withColumn("_n", total).where(F.col("trades") >= F.col("_n") * share).drop("_n")
