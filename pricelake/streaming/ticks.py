"""The trade feed as a stream.

Files of trade prints land in a folder in arrival order.  A file-source
stream picks up new files; the checkpoint records which files were
processed, so a stopped job resumes where it stopped.  Each micro-batch is
handled by ``TickPipeline.process`` (``foreachBatch``):

1. Copies of a trade inside the batch are reduced to the first to arrive
   (``operators.ticks.unique_trades``).
2. Trades already stored are removed by an anti-join with the stored trades
   of the same UTC days (a resend has the same trade time, so the same day;
   the day partitions bound the lookup).
3. New trades are appended to the trades table, partitioned by day, with
   the micro-batch ``epoch`` as a column.  A replayed epoch appends only the
   trades its earlier attempt did not store, so each trade is written once;
   derived tables are rebuilt from all of the epoch's trades either way.
4. Derived tables are recomputed only for the keys the new trades touch and
   merged in: minute (or any width) bars by (ticker, bucket), daily VWAP by
   (ticker, day), hourly bars, and hourly gold features from the first
   touched hour of each ticker on, with the 29 bars before it as warm-up.
   Only the touched day partitions of the trades are read.

The stored trades table is the dedup state: it is exact for resends of any
age, where a state store with a watermark would forget old ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.timecols import utc_day
from pricelake.operators.ticks import TICK_COLUMNS, daily_vwap, resample_ticks, unique_trades
from pricelake.plans.incremental import gold_for_new_rows, in_partitions, touched_partitions
from pricelake.schemas import GOLD_COLUMNS, TRADE_TICKS
from pricelake.session import shared_dir


# Hourly bars of warm-up a gold row needs, and the days first searched for them.
HOURLY_WARM_UP = 29
WARM_UP_DAYS = 14


def read_feed(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder of trade files as a stream with a fixed schema."""
    reader = spark.readStream.schema(TRADE_TICKS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _replace_keys(spark: SparkSession, path: str, fresh: DataFrame, key: list[str], partition: str) -> None:
    """Replace the rows of ``fresh``'s keys in the table at ``path``.

    Only partitions holding a fresh key are read (a pruned scan) and
    rewritten; the result is checkpointed first because the same job
    overwrites what it reads.  ``fresh`` is computed once and then read back.
    """
    current = _read(spark, path)
    rows = fresh = fresh.checkpoint(eager=True)
    if current is not None:
        touched = touched_partitions(fresh, partition)
        kept = in_partitions(current, partition, touched).join(fresh.select(*key), key, "left_anti")
        rows = kept.select(*fresh.columns).unionByName(fresh).checkpoint(eager=True)
    (
        rows.repartition(partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


@dataclass
class TickPipeline:
    """Tables kept current from the feed, all below ``root``.

    ``bar_interval`` is the width of the bar table (``1m`` by default);
    ``outputs`` selects the derived tables to maintain: ``bars``, ``vwap``
    and ``hourly_gold``.  The deduplicated trades are always kept.
    """

    root: str
    bar_interval: str = "1m"
    outputs: tuple[str, ...] = ("bars", "vwap", "hourly_gold")

    @property
    def trades_path(self) -> str:
        return f"{self.root}/trades"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        # Copies of a trade share its time, so the raw batch tells the days.
        days = touched_partitions(batch.select(utc_day("ts").alias("day")), "day")
        pending = unique_trades(batch).withColumn("day", utc_day("ts")).withColumn("epoch", F.lit(epoch))
        stored = _read(spark, self.trades_path)
        if stored is not None:
            pending = pending.join(in_partitions(stored, "day", days).select("tick_id"), "tick_id", "left_anti")
        # Clustered by day: otherwise every task writes a file into every day.
        pending.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(self.trades_path)
        trades = _read(spark, self.trades_path)
        if trades is None or not self.outputs:
            return
        recent = in_partitions(trades, "day", days)
        # All of the epoch's trades, also those that an earlier attempt stored before it stopped.
        new = recent.where(F.col("epoch") == epoch)
        days = touched_partitions(new, "day")
        if not days:
            return
        new, recent = new.select(*TICK_COLUMNS), in_partitions(recent, "day", days).select(*TICK_COLUMNS)
        if "bars" in self.outputs:
            self._update_bars(spark, new, recent, self.bar_interval, "bars")
        if "vwap" in self.outputs:
            vw = daily_vwap(recent, unique=True).withColumn("day_key", F.col("day"))
            _replace_keys(spark, self.table("vwap"), vw, ["ticker", "day"], "day_key")
        if "hourly_gold" in self.outputs:
            self._update_bars(spark, new, recent, "1h", "hourly_bars")
            self._update_hourly_gold(spark, new)

    def _update_bars(self, spark: SparkSession, new: DataFrame, recent: DataFrame, interval: str, name: str) -> None:
        """Recompute the bars of the (ticker, bucket) keys new trades fall in."""
        bars = resample_ticks(recent, interval, unique=True)
        touched = resample_ticks(new, interval, unique=True).select("ticker", "Date")
        fresh = bars.join(touched, ["ticker", "Date"], "left_semi").withColumn("day", utc_day("Date"))
        _replace_keys(spark, self.table(name), fresh, ["ticker", "Date"], "day")

    def _update_hourly_gold(self, spark: SparkSession, new: DataFrame) -> None:
        """Recompute gold from each ticker's first touched hour on; earlier
        hourly bars serve as warm-up.

        Only day partitions from ``WARM_UP_DAYS`` before the earliest touched
        hour are read; tickers that find fewer than 29 earlier bars there
        (new or long-quiet ones) also read the older days, for those tickers
        only.
        """
        stored = spark.read.parquet(self.table("hourly_bars"))
        hourly = stored.select("ticker", F.col("Date").alias("trade_date"), F.col("Close").alias("price"), "day")
        starts = resample_ticks(new, "1h", unique=True).groupBy("ticker").agg(F.min("Date").alias("_from"))
        lower = starts.agg(F.date_sub(F.min(utc_day("_from")), WARM_UP_DAYS)).first()[0]
        if lower is None:
            return
        recent = hourly.where(F.col("day") >= F.lit(lower)).join(starts, "ticker")
        changed = recent.where(F.col("trade_date") >= F.col("_from")).drop("_from", "day")
        history = recent.where(F.col("trade_date") < F.col("_from")).drop("_from", "day").checkpoint(eager=True)
        found = history.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n"))
        short = starts.join(found, "ticker", "left").where(F.coalesce("_n", F.lit(0)) < HOURLY_WARM_UP).select("ticker", "_from")
        if not short.isEmpty():
            older = hourly.where(F.col("day") < F.lit(lower)).join(short, "ticker")
            history = history.unionByName(older.where(F.col("trade_date") < F.col("_from")).drop("_from", "day"))
        # Partitioned by day: recomputation starts at each ticker's first
        # touched hour, so a batch rewrites only the days from there on.
        gold = gold_for_new_rows(history, changed).withColumn("day", utc_day("trade_date"))
        _replace_keys(spark, self.table("hourly_gold"), gold, ["ticker", "trade_date"], "day")

    def start(
        self,
        spark: SparkSession,
        source: str,
        checkpoint: str,
        files_per_batch: int | None = None,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Start the stream; with ``available_now`` it stops once every
        landed file is processed (a restartable batch job)."""
        writer = read_feed(spark, source, files_per_batch).writeStream.foreachBatch(self.process)
        writer = writer.option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A maintained table without its partition helper columns."""
        if name == "trades":
            return spark.read.parquet(self.trades_path).select(*TICK_COLUMNS)
        df = spark.read.parquet(self.table(name))
        if name == "bars":
            return df.select("ticker", "Date", "Open", "High", "Low", "Close", "Volume", "trades")
        if name == "vwap":
            return df.select("ticker", "day", "volume", "trades", "vwap")
        if name == "hourly_gold":
            return df.select(*GOLD_COLUMNS)
        return df
