"""Ready-to-run jobs over a folder of raw tables.

Each job takes a SparkSession and the folder holding the raw Parquet tables
(``landed_bars``, ``trade_ticks``, ``download_rows``, ``bar_requests``,
``wide_downloads``) and returns a DataFrame.  Jobs that write tables create a
fresh run folder below the session's shared checkpoint folder and return
what they wrote, read back.

Beside this module, one ``.sql`` file per job states in SQL, over the raw
tables registered as views under their own names, what the job returns; the
tests run each statement in DuckDB and compare it with the job.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.cleaning import nan_to_null
from pricelake.functions.requests import check_request
from pricelake.functions.timecols import utc_instant
from pricelake.operators import approx, calendar, features, quality, requests, ticks
from pricelake.operators.bars import (
    conform_bars,
    current_bars,
    flatten_wide_bars,
    latest_download_bars,
    period_filter,
    prices_nan_to_null,
    silver_project,
    tag_from_requests,
    ticker_filter,
)
from pricelake.operators.correlation import return_correlations
from pricelake.operators.features import gold_features
from pricelake.operators.resample import resample_bars
from pricelake.plans import incremental
from pricelake.plans.lake import Lake, write_partitioned
from pricelake.plans.mirror import SqlMirror, timestamps_to_text
from pricelake.schemas import GOLD_COLUMNS, LANDED_BARS
from pricelake.session import new_run_dir
from pricelake.sources.files import read_bars, read_table

LANDED_COLUMNS = [f.name for f in LANDED_BARS.fields]


def reference_sql() -> dict[str, str]:
    """The SQL statement of each job that has one, by result name."""
    out = {}
    for item in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out


def landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed bar files under ``root`` with the landed-bars schema."""
    return read_bars(spark, f"{root.rstrip('/')}/landed_bars.parquet")


def default_mirror(spark: SparkSession, run_dir: str) -> SqlMirror:
    """The SQL mirror named by ``pricelake.mirror.url``, else an embedded
    Derby database in the run folder (which suits a single-machine session)."""
    url = spark.conf.get("pricelake.mirror.url", None)
    if not url:
        local = run_dir.removeprefix("file:")
        url = f"jdbc:derby:{local}/mirror;create=true"
    return SqlMirror(url)


# ---- bars and tiers -------------------------------------------------------


def scan_landed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed bar files as typed bars, every row and value unchanged."""
    return landed(spark, root)


def conform_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Raw download rows with bronze types."""
    raw = read_table(spark, root, "download_rows")
    return conform_bars(raw).select("request_id", "Date", "Open", "High", "Low", "Close", "Volume", "Dividends")


def tag_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Download rows tagged with their request's ticker, verbatim."""
    return tag_from_requests(read_table(spark, root, "download_rows"), read_table(spark, root, "bar_requests"))


def project_silver(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars projected to the silver closing-price series."""
    return silver_project(landed(spark, root))


def filter_first_tickers(spark: SparkSession, root: str, count: int = 3) -> DataFrame:
    """Landed bars of the first ``count`` tickers in ascending order."""
    bars = landed(spark, root)
    first = [r[0] for r in bars.select("ticker").distinct().orderBy("ticker").limit(count).collect()]
    return ticker_filter(bars, first)


def filter_period(spark: SparkSession, root: str, period: str = "1y", as_of: str | None = None) -> DataFrame:
    """Landed bars inside a look-back period (default: each ticker's last year)."""
    return period_filter(landed(spark, root), period, as_of)


def flatten_wide(spark: SparkSession, root: str) -> DataFrame:
    """Wide multi-symbol downloads as long bars."""
    return flatten_wide_bars(read_table(spark, root, "wide_downloads"))


def wide_to_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """One typed bar per symbol and date from the latest download."""
    return latest_download_bars(flatten_wide_bars(read_table(spark, root, "wide_downloads")))


def render_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars with every timestamp rendered as mirror text."""
    return timestamps_to_text(landed(spark, root))


def changes_since(spark: SparkSession, root: str, since: str = "2026-06-30 00:00:00") -> DataFrame:
    """Landed rows that arrived strictly after ``since`` (a UTC time)."""
    return landed(spark, root).where(F.col("landed_at") > utc_instant(since))


# ---- gold features --------------------------------------------------------


def gold_over_landed(spark: SparkSession, root: str) -> DataFrame:
    """Gold features over every landed row (the flagship query)."""
    return gold_features(silver_project(landed(spark, root))).select(*GOLD_COLUMNS)


def gold_over_hourly_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Gold features over hourly bars rolled up from trade ticks."""
    bars = ticks.resample_ticks(read_table(spark, root, "trade_ticks"), "1h")
    silver = bars.select("ticker", F.col("Date").alias("trade_date"), F.col("Close").alias("price"))
    return gold_features(silver, bounded=True).select(*GOLD_COLUMNS)


# ---- resampling -----------------------------------------------------------


def resample_trades(spark: SparkSession, root: str, interval: str = "1h") -> DataFrame:
    """Trade ticks rolled up into OHLCV bars of ``interval`` (default one hour)."""
    return ticks.resample_ticks(read_table(spark, root, "trade_ticks"), interval)


def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars rolled up to Monday-labelled weeks."""
    return resample_bars(current_bars(landed(spark, root)), "1wk", label="week_start")


def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars rolled up to calendar months."""
    return resample_bars(current_bars(landed(spark, root)), "1mo", label="month_start")


# ---- returns and risk -----------------------------------------------------


def gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing weekdays between each ticker's first and last bar."""
    return calendar.gap_report(landed(spark, root))


def filled_business_days(spark: SparkSession, root: str) -> DataFrame:
    """One row per ticker and weekday with the last known close carried forward."""
    return calendar.forward_fill_business_days(current_bars(landed(spark, root)))


def stale_runs(spark: SparkSession, root: str, min_bars: int = 3) -> DataFrame:
    """Runs of at least ``min_bars`` consecutive bars with an unchanged close."""
    return calendar.stale_price_runs(current_bars(landed(spark, root)), min_bars).select(
        "ticker", "run_start", "run_end", "bars", "Close"
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker counts of data problems in the landed bars."""
    return quality.bar_quality_report(landed(spark, root))


# ---- approximate ----------------------------------------------------------


def distinct_tickers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct tickers trading on each UTC day."""
    return approx.distinct_tickers_per_day(read_table(spark, root, "trade_ticks"))


def close_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated 5th, 50th and 95th percentile close per ticker."""
    return approx.close_quantiles(current_bars(landed(spark, root)))


def busy_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Tickers holding at least one percent of all trades, with trade counts."""
    return approx.heavy_hitters(read_table(spark, root, "trade_ticks"))


# ---- ticks ----------------------------------------------------------------


def dedup_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The trade feed reduced to the first copy of each trade."""
    return ticks.unique_trades(read_table(spark, root, "trade_ticks"))


def vwap_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted price, volume and trade count per ticker and UTC day."""
    return ticks.daily_vwap(read_table(spark, root, "trade_ticks"))


def late_trades(spark: SparkSession, root: str, max_delay_seconds: float = 300.0) -> DataFrame:
    """Per ticker and day, trades that arrived later than ``max_delay_seconds``."""
    return ticks.late_ticks(read_table(spark, root, "trade_ticks"), max_delay_seconds)


# ---- requests -------------------------------------------------------------


def check_requests(spark: SparkSession, root: str) -> DataFrame:
    """Validate every request; rejected ones go to a quarantine table."""
    checked = requests.validate_requests(read_table(spark, root, "bar_requests"))
    lake = Lake(spark, new_run_dir(spark, "requests"))
    lake.append("rejected_requests", checked.where(F.col("status") == "rejected"))
    return checked


def split_requests(spark: SparkSession, root: str) -> DataFrame:
    """Run requests naming several symbols split into one row per symbol."""
    return requests.expand_requests(read_table(spark, root, "bar_requests"))


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each valid daily request, the stored bars inside its period."""
    return requests.request_coverage(read_table(spark, root, "bar_requests"), landed(spark, root))


def busiest_valid_request(spark: SparkSession, root: str) -> Row:
    """The valid request with the most download rows (ties: smallest id)."""
    reqs = read_table(spark, root, "bar_requests")
    checked = requests.validate_requests(reqs).where(F.col("status") == "valid").select("request_id")
    counts = read_table(spark, root, "download_rows").groupBy("request_id").count()
    best = (
        reqs.join(checked, "request_id")
        .join(counts, "request_id")
        .orderBy(F.desc("count"), "request_id")
        .select("request_id", "ticker", "period", "interval", "as_of")
        .first()
    )
    if best is None:
        raise ValueError("no valid request has download rows")
    return best


# ---- flows ----------------------------------------------------------------


def _request_inputs(spark: SparkSession, root: str, request_id: int | None = None):
    """A request and its download rows: the given one, else the busiest valid one.

    A given request is checked before any download is read; an unknown or
    invalid one raises ValueError.
    """
    if request_id is None:
        req = busiest_valid_request(spark, root)
    else:
        req = read_table(spark, root, "bar_requests").where(F.col("request_id") == request_id).first()
        if req is None:
            raise ValueError(f"no request has the id {request_id}")
        check_request(req.ticker, req.period, req.interval)
    downloads = read_table(spark, root, "download_rows").where(F.col("request_id") == req.request_id)
    return req, downloads.drop("request_id")


def mirror_failure_keeps_lake(spark: SparkSession, root: str) -> DataFrame:
    """Write landed bars to the lake with the mirror pointed at a database
    that cannot be opened; the job completes and reports the failure."""
    run = new_run_dir(spark, "mirror-fail")
    lake = Lake(spark, f"{run}/lake")
    batch = prices_nan_to_null(landed(spark, root))
    rows = lake.append("bronze", batch)
    outcome = SqlMirror("jdbc:derby:memory:missing-database-never-created").write(rows, "bronze")
    if outcome.ok:
        raise RuntimeError("the mirror write was expected to fail")
    return rows.select(*LANDED_COLUMNS)


def mirror_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver over landed bars mirrored into an empty database; the SQL
    table read back."""
    run = new_run_dir(spark, "mirror-silver")
    mirror = default_mirror(spark, run)
    outcome = mirror.write(silver_project(landed(spark, root)), "silver")
    if not outcome.ok:
        raise RuntimeError(outcome.error)
    return mirror.read(spark, "silver").select("ticker", "trade_date", "price")


def partitioned_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold over landed bars written partitioned by ticker and year, twice
    (the rerun replaces its partitions); the table read back."""
    run = new_run_dir(spark, "partitioned-gold")
    gold = gold_over_landed(spark, root).withColumn("year", F.year("trade_date"))
    path = f"{run}/gold"
    write_partitioned(gold, path, ["ticker", "year"])
    write_partitioned(gold, path, ["ticker", "year"])
    schema = gold.schema
    return spark.read.schema(schema).parquet(path).select(*GOLD_COLUMNS, "year")


# ---- incremental ----------------------------------------------------------


def gold_for_late_batch(spark: SparkSession, root: str, cutoff: str = "2026-07-01 00:00:00") -> DataFrame:
    """Gold for the silver rows landed from ``cutoff`` (UTC) on, with the
    rows landed before it stored as history and used as warm-up; the new
    gold rows are appended to the gold table and returned read back."""
    run = new_run_dir(spark, "incremental-gold")
    lake = Lake(spark, f"{run}/lake")
    rows = landed(spark, root)
    tagged = rows.withColumn("_old", F.col("landed_at") < utc_instant(cutoff))
    lake.append("silver", silver_project(tagged.where(F.col("_old"))))
    new = silver_project(tagged.where(~F.col("_old")))
    gold = incremental.gold_for_new_rows(lake.read("silver", columns=["ticker", "trade_date", "price"]), new)
    return lake.append("gold", gold.select(*GOLD_COLUMNS))


def gold_as_landed(spark: SparkSession, root: str) -> DataFrame:
    """Gold for every landed row as of its own arrival (batch form of the
    refresh-on-new-files stream)."""
    rows = landed(spark, root).select(
        "ticker", F.col("Date").alias("trade_date"), nan_to_null("Close").alias("price"), "batch_id", "landed_at"
    )
    return incremental.gold_as_of_arrival(None, rows).select(
        "ticker", "trade_date", "price", "batch_id", "moving_avg_7d", "moving_avg_30d", "volatility_30d", "high_30d", "low_30d"
    )


# ---- models ---------------------------------------------------------------


# ---- single tier writes and single features ------------------------------


def append_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars appended unchanged to a new bronze table and mirrored;
    the appended rows read back."""
    run = new_run_dir(spark, "bronze-append")
    rows = Lake(spark, f"{run}/lake").append("bronze", landed(spark, root))
    default_mirror(spark, run).write(rows, "bronze")
    return rows


def append_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver projection of landed bars appended and mirrored; the batch read back."""
    run = new_run_dir(spark, "silver-append")
    rows = Lake(spark, f"{run}/lake").append("silver", silver_project(landed(spark, root)))
    default_mirror(spark, run).write(rows, "silver")
    return rows


def append_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold over the silver projection appended and mirrored; the batch read back."""
    run = new_run_dir(spark, "gold-append")
    gold = gold_features(silver_project(landed(spark, root))).select(*GOLD_COLUMNS)
    rows = Lake(spark, f"{run}/lake").append("gold", gold)
    default_mirror(spark, run).write(rows, "gold")
    return rows


def frame_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each silver row's 7- and 30-row trailing frames."""
    return features.trailing_frame_sizes(silver_project(landed(spark, root)))


def moving_avg_7(spark: SparkSession, root: str) -> DataFrame:
    """The 7-row moving average of every silver row."""
    return features.moving_average(silver_project(landed(spark, root)), 7)


def moving_avg_30(spark: SparkSession, root: str) -> DataFrame:
    """The 30-row moving average of every silver row."""
    return features.moving_average(silver_project(landed(spark, root)), 30)


def volatility_30(spark: SparkSession, root: str) -> DataFrame:
    """The 30-row price volatility of every silver row."""
    return features.rolling_volatility(silver_project(landed(spark, root)), 30)


def high_30(spark: SparkSession, root: str) -> DataFrame:
    """The 30-row high close of every silver row."""
    return features.rolling_high(silver_project(landed(spark, root)), 30)


def low_30(spark: SparkSession, root: str) -> DataFrame:
    """The 30-row low close of every silver row."""
    return features.rolling_low(silver_project(landed(spark, root)), 30)
