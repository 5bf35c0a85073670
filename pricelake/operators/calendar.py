"""Calendar operators on daily bars: missing weekdays, forward fill and
runs of unchanged closes.

Weekday arithmetic is closed-form (days since a Monday), so a gap of any
length costs one row, not one row per missing day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.cleaning import symbol_key
from pricelake.functions.timecols import wall_midnight

_MONDAY = "1970-01-05"


def _days(d: Column) -> Column:
    return F.datediff(d, F.lit(_MONDAY))


def weekday_index(d: Column) -> Column:
    """Number of Monday-to-Friday dates from 1970-01-05 up to ``d``, ``d`` excluded."""
    k = _days(d)
    return F.floor(k / 7) * 5 + F.least(F.pmod(k, F.lit(7)), F.lit(5))


def next_weekday(d: Column) -> Column:
    """The first weekday after ``d``."""
    nxt = F.date_add(d, 1)
    dow = F.pmod(_days(nxt), F.lit(7))
    return F.when(dow == 5, F.date_add(nxt, 2)).when(dow == 6, F.date_add(nxt, 1)).otherwise(nxt)


def previous_weekday(d: Column) -> Column:
    """The last weekday before ``d``."""
    prv = F.date_sub(d, 1)
    dow = F.pmod(_days(prv), F.lit(7))
    return F.when(dow == 6, F.date_sub(prv, 2)).when(dow == 5, F.date_sub(prv, 1)).otherwise(prv)


def is_weekday(d: Column) -> Column:
    return F.pmod(_days(d), F.lit(7)) < 5


def gap_report(landed: DataFrame) -> DataFrame:
    """Runs of missing weekdays between a ticker's first and last bar.

    Bar dates are de-duplicated (an aggregation), then each pair of
    consecutive bar dates with weekdays strictly between them is one run.
    A bar on a weekend does not split a run; it only counts as a first or last bar.
    """
    days = landed.where(F.col("Date").isNotNull()).select(
        symbol_key("ticker").alias("ticker"), F.to_date("Date").alias("d")
    ).distinct()
    by_day = Window.partitionBy("ticker").orderBy("d")
    prev = F.lag("d").over(by_day)
    outermost = prev.isNull() | F.lead("d").over(by_day).isNull()
    days = days.withColumn("outermost", outermost).where(F.col("outermost") | is_weekday(F.col("d")))
    pairs = days.withColumn("p", prev).where(F.col("p").isNotNull())
    missing = weekday_index(F.col("d")) - weekday_index(F.date_add(F.col("p"), 1))
    gaps = pairs.withColumn("missing_days", missing.cast("int")).where(F.col("missing_days") > 0)
    return gaps.select(
        "ticker",
        wall_midnight(next_weekday(F.col("p"))).alias("gap_start"),
        wall_midnight(previous_weekday(F.col("d"))).alias("gap_end"),
        "missing_days",
    )


def forward_fill_business_days(current: DataFrame) -> DataFrame:
    """One row per ticker and weekday from its first to its last bar, with
    the last known close carried over missing days.

    The calendar is generated per ticker from its first and last dates (one
    row each), so it grows with the span, not with the input.  A close of a
    weekend bar is carried to the weekdays after it.
    """
    bars = current.select("ticker", F.to_date("Date").alias("d"), "Close")
    span = bars.groupBy("ticker").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    cal = span.select("ticker", F.explode(F.sequence("lo", "hi")).alias("d")).where(is_weekday(F.col("d")))
    joined = cal.join(bars, on=["ticker", "d"], how="full")
    upto = Window.partitionBy("ticker").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    filled = joined.select(
        "ticker", "d", F.last("Close", ignorenulls=True).over(upto).alias("Close"), F.col("Close").isNull().alias("filled")
    )
    return filled.where(is_weekday(F.col("d"))).select("ticker", wall_midnight(F.col("d")).alias("Date"), "Close", "filled")


def stale_price_runs(current: DataFrame, min_bars: int = 3) -> DataFrame:
    """Runs of consecutive bars with the same non-NULL close.

    A new run starts at a bar whose close is NULL or differs from the
    previous bar's; the running count of starts numbers the runs.
    """
    w = Window.partitionBy("ticker").orderBy("Date")
    prev = F.lag("Close").over(w)
    starts = current.select("ticker", "Date", "Close").withColumn(
        "_new", F.when(F.col("Close").isNull() | prev.isNull() | (F.col("Close") != prev), 1).otherwise(0)
    )
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = runs.where(F.col("Close").isNotNull()).groupBy("ticker", "_run").agg(
        F.min("Date").alias("run_start"),
        F.max("Date").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("bars"),
        F.first("Close").alias("Close"),
    )
    return grouped.where(F.col("bars") >= min_bars).drop("_run")
