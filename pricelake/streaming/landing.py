"""Landed bar files streamed into bronze.

A file-source stream with an explicit schema reads each new file once; the
file sink writes every micro-batch exactly once (its commit log lives next
to the data), and the checkpoint records the files already read.  A stop at
any point followed by a restart neither loses nor repeats a file's rows.
NaN prices become NULL on the way in; nothing else changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.cleaning import nan_to_null
from pricelake.plans.incremental import gold_as_of_arrival, upsert_landed_bars
from pricelake.schemas import FEATURE_COLUMNS, LANDED_BARS


def read_landed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_BARS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source)
    return rows.withColumns({c: nan_to_null(c) for c in ["Open", "High", "Low", "Close"]})


def stream_to_bronze(
    spark: SparkSession,
    source: str,
    bronze: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every landed file's rows to the bronze folder."""
    writer = (
        read_landed_stream(spark, source, files_per_batch)
        .writeStream.format("parquet")
        .option("path", bronze)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_current_bars(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the current version of every daily bar up to date as files land.

    ``table`` holds one row per (ticker, Date), partitioned by year.  Each
    micro-batch is merged into it by ``plans.incremental.upsert_landed_bars``:
    the latest landed version wins, so a restatement replaces the bar it
    restates and a resent file changes nothing.  Only the years a batch
    touches are rewritten.  Merging a replayed micro-batch again gives the
    same table, so a stop at any point followed by a restart is safe.
    """

    def merge(batch: DataFrame, epoch: int) -> None:
        upsert_landed_bars(batch.sparkSession, table, batch)

    writer = read_landed_stream(spark, source, files_per_batch).writeStream.foreachBatch(merge)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_bars(spark: SparkSession, table: str) -> DataFrame:
    """The current-bars table kept by ``stream_current_bars``."""
    return spark.read.parquet(table).select(*[f.name for f in LANDED_BARS.fields])


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """Bronze as written by the stream (only committed files are visible)."""
    return spark.read.schema(LANDED_BARS).parquet(bronze).select(*[f.name for f in LANDED_BARS.fields])



class RefreshPipeline:
    """Carry newly landed bar files through silver and gold.

    Each micro-batch's rows become silver rows (ticker verbatim, trade_date,
    price with NaN as NULL, batch_id, landed_at).  Their gold features are
    computed as of their arrival (``plans.incremental.gold_as_of_arrival``)
    with the stored silver rows as history, so frames continue from what is
    already stored and stored gold rows are never recomputed.  Both tables
    are written under an ``epoch`` partition that a replayed micro-batch
    overwrites, so every landed row reaches silver and gold exactly once.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold_path(self) -> str:
        return f"{self.root}/gold"

    def _write(self, df: DataFrame, path: str, epoch: int) -> None:
        (
            df.withColumn("epoch", F.lit(epoch))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(path)
        )

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = batch.select(
            "ticker", F.col("Date").alias("trade_date"), F.col("Close").alias("price"), "batch_id", "landed_at"
        )
        try:
            history = spark.read.parquet(self.silver_path).where(F.col("epoch") != epoch).drop("epoch")
        except AnalysisException:
            history = None
        gold = gold_as_of_arrival(history, new)
        self._write(new, self.silver_path, epoch)
        self._write(gold, self.gold_path, epoch)

    def start(
        self,
        spark: SparkSession,
        source: str,
        checkpoint: str,
        files_per_batch: int | None = None,
        available_now: bool = True,
    ) -> StreamingQuery:
        writer = read_landed_stream(spark, source, files_per_batch).writeStream.foreachBatch(self.process)
        writer = writer.option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def read_gold(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.gold_path).select(
            "ticker", "trade_date", "price", "batch_id", *FEATURE_COLUMNS
        )
