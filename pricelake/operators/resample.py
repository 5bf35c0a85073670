"""Coarsening OHLCV bars to a wider interval.

Intervals are ``<n>m`` and ``<n>h`` (fixed widths counted from 1970-01-01
00:00 of the bar's own clock) and ``1d``, ``1wk``, ``1mo``, ``3mo``
(calendar day, Monday-started week, month and quarter).  A bar is labelled
by the start of its bucket and empty buckets are absent.  Resampling only
coarsens: daily bars cannot be split into hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions.timecols import instant_bucket, month_start, parse_intraday, utc_wall_time, wall_midnight, week_start

CALENDAR = ("1d", "1wk", "1mo", "3mo")


def bucket_start(time: Column, interval: str, zoned: bool) -> Column:
    """Start of the ``interval`` bucket holding ``time``."""
    if interval == "1d":
        return wall_midnight(F.to_date(time)) if not zoned else wall_midnight(F.to_date(utc_wall_time(time)))
    if interval == "1wk":
        return week_start(time if not zoned else utc_wall_time(time))
    if interval == "1mo":
        return month_start(time if not zoned else utc_wall_time(time))
    if interval == "3mo":
        wall = time if not zoned else utc_wall_time(time)
        return wall_midnight(F.trunc(F.to_date(wall), "quarter"))
    width = parse_intraday(interval)
    if zoned:
        return instant_bucket(time, width)
    as_instant = F.convert_timezone(F.lit("UTC"), F.current_timezone(), time).cast("timestamp")
    return utc_wall_time(instant_bucket(as_instant, width))


def resample_bars(bars: DataFrame, interval: str, key: str = "ticker", time: str = "Date", label: str | None = None) -> DataFrame:
    """One bar per key and bucket: first non-NULL Open and last non-NULL
    Close by time, highest High, lowest Low, summed Volume (NULL when all are
    NULL) and the number of bars rolled up.  One aggregation, combined
    map-side."""
    zoned = isinstance(bars.schema[time].dataType, T.TimestampType)
    label = label or time
    t = F.col(time)
    rows = bars.withColumn("_b", bucket_start(t, interval, zoned))
    out = rows.groupBy(key, "_b").agg(
        F.min_by("Open", F.when(F.col("Open").isNotNull(), t)).alias("Open"),
        F.max("High").alias("High"),
        F.min("Low").alias("Low"),
        F.max_by("Close", F.when(F.col("Close").isNotNull(), t)).alias("Close"),
        F.sum("Volume").alias("Volume"),
        F.count(F.lit(1)).alias("bars"),
    )
    return out.withColumnRenamed("_b", label)
