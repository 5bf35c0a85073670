"""Data-quality counts for landed daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.cleaning import symbol_key
from pricelake.schemas import OHLCV


def bar_quality_report(landed: DataFrame) -> DataFrame:
    """Per ticker (trimmed, upper-cased): rows, NULL dates, bad closes,
    High below Low, missing volume, exact repeats and restated keys.

    The table is first reduced to distinct rows with their multiplicity, one
    aggregation that collapses repeats map-side; every count below is taken
    from that reduced table.
    """
    cols = landed.columns
    distinct_rows = landed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    t = distinct_rows.withColumn("_key", symbol_key("ticker"))
    m = F.col("_m")

    def weighted(cond):
        return F.sum(F.when(cond, m).otherwise(0))

    close = F.col("Close")
    base = t.groupBy(F.col("_key").alias("ticker")).agg(
        F.sum(m).alias("rows"),
        weighted(F.col("Date").isNull()).alias("null_date"),
        weighted(close.isNull() | F.isnan(close) | (close <= 0)).alias("bad_close"),
        weighted(F.col("High") < F.col("Low")).alias("high_below_low"),
        weighted(F.col("Volume").isNull()).alias("null_volume"),
        (F.sum(m) - F.count(F.lit(1))).alias("repeat_rows"),
    )
    versions = (
        t.where(F.col("Date").isNotNull())
        .groupBy("_key", "Date")
        .agg(F.countDistinct(F.struct(*OHLCV)).alias("_v"))
        .groupBy(F.col("_key").alias("ticker"))
        .agg(F.count(F.when(F.col("_v") >= 2, 1)).alias("restated_keys"))
    )
    out = base.join(versions, "ticker", "left")
    return out.select(
        "ticker",
        *[F.col(c).cast("bigint").alias(c) for c in ["rows", "null_date", "bad_close", "high_below_low", "null_volume", "repeat_rows"]],
        F.coalesce("restated_keys", F.lit(0)).cast("bigint").alias("restated_keys"),
    )
