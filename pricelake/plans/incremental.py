"""Incremental jobs: keyed merges, promotion of new batches only, and gold
features for new rows with stored history as warm-up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions.cleaning import nan_to_null, symbol_key
from pricelake.operators.features import gold_features
from pricelake.operators.series import rolling
from pricelake.plans.lake import Lake
from pricelake.schemas import FEATURE_COLUMNS
from pricelake.session import shared_dir


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def touched_partitions(df: DataFrame, column: str) -> list:
    """Distinct values of the partition column ``column`` in ``df``.

    One value per day or year partition a batch touches, so the list is
    bounded by the calendar, not by the data; it becomes a literal filter
    (``in_partitions``) that Spark prunes at planning time, which a join with
    the batch would not do.
    """
    return [r[0] for r in df.select(column).distinct().collect()]


def in_partitions(table: DataFrame, column: str, values: list) -> DataFrame:
    """Rows of ``table`` in the partitions ``values`` (a pruned scan)."""
    return table.where(F.col(column).isin(values))


def merge_by_key(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    partition_by: str,
) -> None:
    """Insert or update ``batch`` into the Parquet table at ``path``.

    For every key the row greatest in ``order`` (NULLs losing) wins, so
    merging is idempotent and the result does not depend on how batches are
    grouped.  Only the partitions the batch touches are read and rewritten
    (dynamic partition overwrite).  The merged partitions are checkpointed
    into the shared folder first, because Spark cannot overwrite files the
    same job reads.
    """
    columns = batch.columns
    current = read_or_none(spark, path, batch.schema)
    rows = batch
    if current is not None:
        touched = touched_partitions(batch, partition_by)
        rows = in_partitions(current, partition_by, touched).select(*columns).unionByName(batch)
    payload = [c for c in columns if c not in key]
    best = rows.groupBy(*key).agg(F.max(F.struct(*order, *[c for c in payload if c not in order])).alias("_v"))
    merged = best.select(*key, *[F.col(f"_v.{c}").alias(c) for c in payload]).select(*columns)
    shared_dir(spark)
    merged = merged.checkpoint(eager=True)
    (
        merged.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def conform_landed_for_merge(landed: DataFrame) -> DataFrame:
    """Landed bars keyed by (trimmed upper-case ticker, Date), NaN as NULL,
    with a ``year`` partition column."""
    prices = ["Open", "High", "Low", "Close"]
    rows = landed.where(F.col("Date").isNotNull()).withColumn("ticker", symbol_key("ticker"))
    rows = rows.withColumns({c: nan_to_null(c) for c in prices})
    return rows.withColumn("year", F.year("Date"))


# Version order of a bar: latest landing, larger batch, then greatest values.
BAR_VERSION_ORDER = ["landed_at", "batch_id", "Close", "High", "Low", "Open", "Volume"]


def upsert_landed_bars(spark: SparkSession, path: str, landed_batch: DataFrame) -> None:
    """Merge a batch of landed bars into the keyed bronze table at ``path``."""
    merge_by_key(spark, path, conform_landed_for_merge(landed_batch), ["ticker", "Date"], BAR_VERSION_ORDER, "year")


def promote_new_batches(lake: Lake, bronze: str = "bronze", silver: str = "silver") -> DataFrame:
    """Append to silver the bronze deliveries that are not promoted yet.

    A delivery is all rows that share ``batch_id`` and ``landed_at``.  Silver
    rows keep both, so silver itself records what was promoted, however often
    the job runs, and since the lake shows finished loads only, a stopped run is
    simply repeated.  Returns the rows appended.
    """
    delivery = ["batch_id", "landed_at"]
    rows = lake.read(bronze).select("ticker", F.col("Date").alias("trade_date"), nan_to_null("Close").alias("price"), *delivery)
    if lake.exists(silver):
        done = lake.read(silver, columns=delivery).distinct().toDF("_batch", "_landed")
        same = rows["batch_id"].eqNullSafe(done["_batch"]) & rows["landed_at"].eqNullSafe(done["_landed"])
        rows = rows.join(done, same, "left_anti")
    return lake.append(silver, rows)


def _order_key(time: str, value: str):
    return F.struct(F.col(time).alias("t"), F.col(value).alias("v"))


def gold_for_new_rows(
    history: DataFrame,
    new: DataFrame,
    lookback: int = 29,
    key: str = "ticker",
    time: str = "trade_date",
    value: str = "price",
) -> DataFrame:
    """Gold features for ``new`` silver rows, using ``history`` as warm-up.

    Per ticker only the history rows a new row can see are used: those
    between the ticker's first and last new row in (time, price) order, and
    the ``lookback`` rows just before the first.  The latter are a top-k
    per ticker, which Spark limits inside each task before the shuffle.
    The result equals a full recomputation restricted to the new rows, with
    stored rows ordered before new rows equal to them.
    """
    cols = [key, time, value]
    new = new.select(*cols).withColumn("_new", F.lit(True))
    k = _order_key(time, value)
    bounds = new.groupBy(key).agg(F.min(k).alias("_lo"), F.max(k).alias("_hi"))
    bounds = bounds.withColumnRenamed(key, "_bk")
    hist = history.select(*cols).join(bounds, F.col(key).eqNullSafe(F.col("_bk")), "inner").drop("_bk").withColumn("_k", k)
    inside = hist.where((F.col("_k") >= F.col("_lo")) & (F.col("_k") <= F.col("_hi")))
    before = hist.where(F.col("_k") < F.col("_lo"))
    last = Window.partitionBy(key).orderBy(F.col(time).desc_nulls_last(), F.col(value).desc_nulls_last())
    before = before.withColumn("_r", F.row_number().over(last)).where(F.col("_r") <= lookback)
    warm = inside.select(*cols).unionByName(before.select(*cols)).withColumn("_new", F.lit(False))
    gold = gold_features(warm.unionByName(new), then_by=[F.col("_new").asc()])
    return gold.where(F.col("_new")).select(*cols, *FEATURE_COLUMNS)


# Positions a late row first looks back over for earlier-landed rows; the
# band grows by this factor for the rows that need to look further.
FIRST_BAND = 64
BAND_GROWTH = 8


def _same_ticker(a: DataFrame, b: DataFrame) -> Column:
    return a["ticker"].eqNullSafe(b["ticker"])


def _positions(rows: DataFrame, order: list) -> DataFrame:
    """Each row's 1-based position in its ticker's ``order`` (``_pos``).

    Rows on earlier days are counted per (ticker, day), a table of one row
    per ticker and day, and rows of the same day are ranked in order.
    """
    tagged = rows.withColumn("_day", F.coalesce(F.unix_date(F.to_date("trade_date")), F.lit(-(2**31))))
    counts = tagged.groupBy("ticker", "_day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("ticker").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(F.col("ticker").alias("_t"), F.col("_day").alias("_d"), F.coalesce(earlier, F.lit(0)).alias("_start"))
    ranked = tagged.withColumn("_r", F.row_number().over(Window.partitionBy("ticker", "_day").orderBy(*order)))
    joined = ranked.join(starts, ranked["ticker"].eqNullSafe(starts["_t"]) & (ranked["_day"] == starts["_d"]))
    return joined.withColumn("_pos", F.col("_start") + F.col("_r")).drop("_day", "_r", "_t", "_d", "_start")


def _visible_predecessors(late: DataFrame, seen: DataFrame, k: int, band: int | None = None) -> DataFrame:
    """For each late row, the ``k`` nearest rows of its ticker that come
    before it in order and landed no later than it, ranked 1..k.

    Both inputs carry ``_pos`` (see ``_positions``).  A late row at position
    p is joined only with the rows in positions blocks of ``band`` that
    cover the ``band`` positions before p (an equi-join on ticker and
    block, so a busy ticker is spread over its blocks).  Rows that find k
    there, or whose blocks reach back to the first position, are done; the
    others look again with a band ``BAND_GROWTH`` times wider.  No row is
    ever paired with more than twice the span it needs.
    """
    band = band or FIRST_BAND
    pending = late.select("ticker", "_id", "_pos", "landed_at")
    done_parts = []
    while True:
        def block(c: Column) -> Column:
            return F.floor((c - 1) / F.lit(band)).cast("long")

        lq = pending.select("ticker", "_id", "_pos", "landed_at", F.explode(F.array(block(F.col("_pos")), block(F.col("_pos")) - 1)).alias("_blk"))
        needed = lq.select(F.col("ticker").alias("_nt"), F.col("_blk").alias("_nb")).distinct()
        cq = seen.select(
            F.col("ticker").alias("_ct"), F.col("_pos").alias("_q"), F.col("landed_at").alias("_l"), F.col("price").alias("_p"), block(F.col("_pos")).alias("_cb")
        )
        cq = cq.join(needed, cq["_ct"].eqNullSafe(needed["_nt"]) & (cq["_cb"] == needed["_nb"]), "left_semi")
        cond = lq["ticker"].eqNullSafe(cq["_ct"]) & (lq["_blk"] == cq["_cb"]) & (cq["_q"] < lq["_pos"]) & (cq["_l"] <= lq["landed_at"])
        pairs = lq.join(cq, cond).select("_id", "_q", "_p")
        nearest = Window.partitionBy("_id").orderBy(F.col("_q").desc())
        ranked = pairs.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= k).checkpoint(eager=True)
        counts = ranked.groupBy("_id").agg(F.count(F.lit(1)).alias("_n"))
        status = pending.join(counts, "_id", "left").select(
            "ticker", "_id", "_pos", "landed_at", ((F.coalesce("_n", F.lit(0)) >= k) | (block(F.col("_pos")) <= 1)).alias("_done")
        ).checkpoint(eager=True)
        done_parts.append(ranked.join(status.where("_done").select("_id"), "_id", "left_semi").select("_id", "_p", "_rank"))
        pending = status.where(~F.col("_done")).drop("_done")
        if pending.isEmpty():
            break
        band *= BAND_GROWTH
    out = done_parts[0]
    for part in done_parts[1:]:
        out = out.unionByName(part)
    return out


def gold_as_of_arrival(
    history: DataFrame | None,
    new: DataFrame,
    short: int = 7,
    long: int = 30,
) -> DataFrame:
    """Gold features for ``new`` silver rows, each computed over the rows of
    its ticker that had landed by its own ``landed_at``.

    Rows need ``ticker``, ``trade_date``, ``price``, ``batch_id`` and
    ``landed_at``.  Rows of a ticker are ordered by (trade_date, price NULLs
    first, landed_at, batch_id).  A row whose ``long - 1`` predecessors in
    that order all landed no later than it sees exactly those rows, so its
    features come from one ordinary window.  Only rows preceded by a later-landed row
    (a late delivery) take the exact path: a band join with the
    earlier-landed rows just before it in the ticker's order, widened only
    for rows that need to look further back (``_visible_predecessors``).
    """
    cols = ["ticker", "trade_date", "price", "batch_id", "landed_at"]
    spark = new.sparkSession
    shared_dir(spark)
    fresh = new.select(*cols).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    rows = fresh.withColumn("_new", F.lit(True))
    if history is not None:
        hist = history.select(*cols)
        tickers = fresh.select(F.col("ticker").alias("_t")).distinct()
        hist = hist.join(tickers, hist["ticker"].eqNullSafe(tickers["_t"]), "left_semi")
        rows = rows.unionByName(hist.withColumn("_id", F.lit(None).cast("long")).withColumn("_new", F.lit(False)))
    order = [
        F.col("trade_date").asc_nulls_first(),
        F.col("price").asc_nulls_first(),
        F.col("landed_at").asc(),
        F.col("batch_id").asc(),
        F.col("_id").asc_nulls_first(),
    ]
    price = F.col("price")
    feats = [f"moving_avg_{short}d", f"moving_avg_{long}d", f"volatility_{long}d", f"high_{long}d", f"low_{long}d"]

    def columns(w):
        ws, wl = w.rowsBetween(1 - short, 0), w.rowsBetween(1 - long, 0)
        return {
            "_latest_before": F.max("landed_at").over(w.rowsBetween(1 - long, -1)),
            feats[0]: F.avg(price).over(ws),
            feats[1]: F.avg(price).over(wl),
            feats[2]: F.stddev_samp(price).over(wl),
            feats[3]: F.max(price).over(wl),
            feats[4]: F.min(price).over(wl),
        }

    framed = rolling(rows, ["ticker"], order, "trade_date", long - 1, columns)
    # History only served as warm-up; its rows are not stored again.
    new_rows = framed.where(F.col("_new")).checkpoint(eager=True)
    clean = new_rows.where(F.col("_latest_before").isNull() | (F.col("_latest_before") <= F.col("landed_at")))
    late = new_rows.where(F.col("_latest_before") > F.col("landed_at")).select(*cols, "_id")
    if late.isEmpty():
        return clean.select(*cols, *feats)
    # Nearest earlier-landed predecessors of each late row, found by a band
    # join over positions in the ticker's order.
    late_tickers = late.select(F.col("ticker").alias("_t")).distinct()
    candidates = rows.select(*cols, "_id")
    candidates = candidates.join(late_tickers, candidates["ticker"].eqNullSafe(late_tickers["_t"]), "left_semi")
    placed = _positions(candidates, order).checkpoint(eager=True)
    late_placed = placed.join(late.select("_id"), "_id", "left_semi")
    before = _visible_predecessors(late_placed, placed, long - 1)
    own = late.select("_id", F.col("price").alias("_p"), F.lit(0).alias("_rank"))
    frame = before.select("_id", "_p", "_rank").unionByName(own)
    p = F.col("_p")
    exact = frame.groupBy("_id").agg(
        F.avg(F.when(F.col("_rank") <= short - 1, p)).alias(feats[0]),
        F.avg(p).alias(feats[1]),
        F.stddev_samp(p).alias(feats[2]),
        F.max(p).alias(feats[3]),
        F.min(p).alias(feats[4]),
    )
    late_out = late.join(exact, "_id").select(*cols, *feats)
    return clean.select(*cols, *feats).unionByName(late_out)
