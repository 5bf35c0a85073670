"""Minute bars closed by an event-time watermark.

Unlike ``streaming.ticks.TickPipeline``, which keeps every bar open for late
trades, this job emits a minute bar once the watermark (the latest trade
time seen minus ``delay``) has passed the end of the minute, and then drops
trades for that minute.  State is bounded by the watermark: repeated prints
are removed only while their trade time is within the watermark, and every
closed window's state is released.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def watermarked_minute_bars(ticks: DataFrame, delay: str = "10 minutes", width: str = "1 minute") -> DataFrame:
    """Append-mode bars per upper-cased ticker and minute of ``ts``."""
    trades = (
        ticks.withWatermark("ts", delay)
        .dropDuplicatesWithinWatermark(["tick_id"])
        .where(F.col("price").isNotNull())
    )
    when = F.struct("ts", "tick_id")
    bars = trades.groupBy(F.window("ts", width).alias("w"), F.upper("ticker").alias("ticker")).agg(
        F.min_by("price", when).alias("Open"),
        F.max("price").alias("High"),
        F.min("price").alias("Low"),
        F.max_by("price", when).alias("Close"),
        F.sum("size").alias("Volume"),
        F.count(F.lit(1)).alias("trades"),
    )
    return bars.select("ticker", F.col("w.start").alias("Date"), "Open", "High", "Low", "Close", "Volume", "trades")
