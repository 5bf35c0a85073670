"""Operators over the table of run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.cleaning import stripped, symbol_key
from pricelake.functions.requests import period_start, rejection_reason


def validate_requests(requests: DataFrame) -> DataFrame:
    """Mark each request valid or rejected with the first failing check."""
    symbol = stripped("ticker")
    reason = rejection_reason("ticker", "period", "interval")
    return requests.select(
        "request_id",
        F.when(symbol != "", symbol).alias("ticker"),
        "period",
        "interval",
        F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


def expand_requests(requests: DataFrame) -> DataFrame:
    """One row per request and named symbol, positions counted from 1."""
    pieces = F.split(stripped("ticker"), r"\s+")
    nonempty = requests.where(F.col("ticker").isNotNull() & (stripped("ticker") != ""))
    exploded = nonempty.select("request_id", "period", "interval", "as_of", F.posexplode(pieces).alias("pos", "symbol"))
    return exploded.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("symbol").alias("ticker"),
        "period",
        "interval",
        "as_of",
    )


def request_coverage(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """For each valid daily request: stored bars inside its period.

    The request's ticker (trimmed, upper-cased) is matched with the distinct
    bar dates of that ticker; the period is ``start < Date <= end``, where
    ``end`` is the request's as_of or else its ticker's latest bar.

    Requests are not paired with dates.  Each request becomes two bound
    events (its start and end) placed among its ticker's dates in one
    ordered sweep: the running count of dates at a bound is the number of
    dates up to it, so ``bars`` is the difference of the counts at the two
    bounds; the last date before the end and the first date after the start
    come from running ``last`` aggregates in the two directions.  The work
    is linear in dates plus requests however many requests share a ticker.
    """
    checked = validate_requests(requests).where((F.col("status") == "valid") & (F.col("interval") == "1d"))
    reqs = checked.join(requests.select("request_id", "as_of"), "request_id").select(
        "request_id", F.upper("ticker").alias("ticker"), "period", "as_of"
    )
    dates = landed.where(F.col("Date").isNotNull()).select(symbol_key("ticker").alias("ticker"), "Date").distinct()
    latest = dates.groupBy("ticker").agg(F.max("Date").alias("_latest"))
    reqs = reqs.join(latest, "ticker", "left").withColumn("_end", F.coalesce("as_of", "_latest"))

    bounded = reqs.where(F.col("_end").isNotNull() & F.col("ticker").isNotNull())
    ends = bounded.select("ticker", F.col("_end").alias("_t"), F.lit(1).alias("_kind"), "request_id", F.lit(True).alias("_is_end"))
    starts = bounded.select(
        "ticker", period_start(F.col("_end"), F.col("period")).alias("_t"), F.lit(1).alias("_kind"), "request_id", F.lit(False).alias("_is_end")
    )
    points = dates.select(
        "ticker", F.col("Date").alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("boolean").alias("_is_end")
    )
    events = points.unionByName(ends).unionByName(starts.select(*ends.columns))
    date_only = F.when(F.col("_kind") == 0, F.col("_t"))
    # Dates sort before a bound at the same instant, so "up to" includes them.
    forward = Window.partitionBy("ticker").orderBy(F.col("_t").asc_nulls_first(), F.col("_kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    backward = Window.partitionBy("ticker").orderBy(F.col("_t").desc_nulls_last(), F.col("_kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    swept = events.select(
        "request_id",
        "_is_end",
        F.count(date_only).over(forward).alias("_upto"),
        F.last(date_only, ignorenulls=True).over(forward).alias("_before"),
        F.last(date_only, ignorenulls=True).over(backward).alias("_after"),
    ).where(F.col("request_id").isNotNull())
    per_req = swept.groupBy("request_id").agg(
        F.max(F.when(F.col("_is_end"), F.col("_upto"))).alias("_upto_end"),
        F.max(F.when(~F.col("_is_end"), F.col("_upto"))).alias("_upto_start"),
        F.max(F.when(F.col("_is_end"), F.col("_before"))).alias("_last"),
        F.max(F.when(~F.col("_is_end"), F.col("_after"))).alias("_first"),
    )
    bars = F.greatest(F.col("_upto_end") - F.col("_upto_start"), F.lit(0))
    per_req = per_req.select(
        "request_id",
        bars.alias("bars"),
        F.when(bars > 0, F.col("_first")).alias("first_date"),
        F.when(bars > 0, F.col("_last")).alias("last_date"),
    )
    return reqs.join(per_req, "request_id", "left").select(
        "request_id",
        "ticker",
        "period",
        F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
        "first_date",
        "last_date",
    )
