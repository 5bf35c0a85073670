"""Row-level operators on bar tables: conforming, tagging, projecting,
filtering and choosing the current version of each bar.

None of these needs a shuffle except ``current_bars`` (one aggregation on
(ticker, Date)) and ``tag_ticker`` (a join with the request table).
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions.cleaning import nan_to_null, symbol_key, whole_number
from pricelake.functions.requests import check_request, in_period
from pricelake.functions.timecols import wall_literal
from pricelake.schemas import OHLCV

PRICES = ["Open", "High", "Low", "Close"]
FIELDS = ("Open", "High", "Low", "Close", "Volume")


def prices_nan_to_null(df: DataFrame, columns: Iterable[str] = PRICES) -> DataFrame:
    """NaN prices become NULL; rows and other columns are untouched."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: nan_to_null(c) for c in present})


def conform_bars(raw: DataFrame) -> DataFrame:
    """Give downloaded bars their bronze types.

    The bar time is ``Date`` when present, else ``Datetime`` (intraday
    downloads use that name); prices turn NaN into NULL; ``Volume`` becomes
    BIGINT.  Columns other than the time columns and OHLCV pass through.
    """
    cols = raw.columns
    has_date, has_datetime = "Date" in cols, "Datetime" in cols
    if has_date and has_datetime:
        when = F.coalesce(F.col("Date"), F.col("Datetime"))
    elif has_date:
        when = F.col("Date")
    elif has_datetime:
        when = F.col("Datetime")
    else:
        raise ValueError("raw bars need a Date or Datetime column")
    out = [when.cast("timestamp_ntz").alias("Date")]
    for name in OHLCV:
        if name == "Volume":
            out.append((whole_number(name) if name in cols else F.lit(None).cast("bigint")).alias(name))
        else:
            out.append((nan_to_null(F.col(name).cast("double")) if name in cols else F.lit(None).cast("double")).alias(name))
    rest = [c for c in cols if c not in ("Date", "Datetime", *OHLCV)]
    return raw.select(*out, *rest)


def tag_ticker(rows: DataFrame, symbol: str | Column) -> DataFrame:
    """Add the requested symbol, verbatim, as a ``ticker`` column."""
    value = F.lit(symbol) if isinstance(symbol, str) else symbol
    return rows.withColumn("ticker", value.cast("string"))


def tag_from_requests(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Tag download rows with the ticker of their request, as written.

    A left join on ``request_id``: rows of unknown requests get NULL.  The
    request table holds one row per request, so the join never multiplies
    rows; Spark broadcasts it when its measured size is small and shuffles
    both sides otherwise.
    """
    req = requests.select("request_id", "ticker")
    return rows.join(req, on="request_id", how="left").select(*rows.columns, "ticker")


def silver_project(bronze: DataFrame, ticker: str = "ticker", time: str = "Date", price: str = "Close") -> DataFrame:
    """Bronze to silver: ``ticker``, ``trade_date`` and ``price`` in that order.

    No filter, cast or de-duplication; NaN prices become NULL.
    """
    return bronze.select(
        F.col(ticker).alias("ticker"),
        F.col(time).alias("trade_date"),
        nan_to_null(price).alias("price"),
    )


def ticker_filter(df: DataFrame, symbols: str | Iterable[str] | None, column: str = "ticker") -> DataFrame:
    """Rows whose symbol equals one of ``symbols`` exactly.

    ``None`` (or the string ``"all"``) keeps every row; an empty list keeps
    none.  Equality is exact because tickers are stored verbatim.  The
    predicate is an IN list, which Parquet scans push down.
    """
    if symbols is None or (isinstance(symbols, str) and symbols == "all"):
        return df
    if isinstance(symbols, str):
        symbols = [symbols]
    wanted = sorted(set(symbols))
    if not wanted:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(wanted))


def period_filter(
    bars: DataFrame,
    period: str,
    as_of: str | None = None,
    ticker: str = "ticker",
    time: str = "Date",
) -> DataFrame:
    """Bars inside a look-back period ending at ``as_of``.

    With ``as_of`` given the bounds are literals and reach the Parquet scan.
    Without it each ticker ends at its own latest bar: the latest times are
    one aggregation (one row per ticker) joined back, never a window over a
    whole ticker.  NULL times are dropped.
    """
    check_request("X", period, "1d")
    t = F.col(time)
    if as_of is not None:
        end = wall_literal(as_of)
        return bars.where(t.isNotNull() & in_period(t, end, period))
    latest = bars.where(t.isNotNull()).groupBy(ticker).agg(F.max(time).alias("_as_of"))
    joined = bars.where(t.isNotNull()).join(latest, on=ticker, how="inner")
    return joined.where(in_period(t, F.col("_as_of"), period)).select(*bars.columns)


def current_bars(landed: DataFrame, keep_dividends: bool = False) -> DataFrame:
    """One current version of every daily bar.

    Rows with a NULL Date are dropped, tickers are trimmed and upper-cased and
    NaN prices become NULL.  For each (ticker, Date) the winner is the row
    with the latest ``landed_at``, then the larger ``batch_id``, then the
    greatest (Close, High, Low, Open, Volume) with NULLs losing; with
    ``keep_dividends`` the Dividends column is carried (and breaks any tie
    left), otherwise it is not read.

    This is a max over a struct, so Spark combines versions map-side before
    the shuffle: a bar delivered a million times sends one row per task.
    """
    extra = ["Dividends"] if keep_dividends and "Dividends" in landed.columns else []
    cleaned = prices_nan_to_null(landed.where(F.col("Date").isNotNull())).withColumn("ticker", symbol_key("ticker"))
    order = ["landed_at", "batch_id", "Close", "High", "Low", "Open", "Volume", *extra]
    best = cleaned.groupBy("ticker", "Date").agg(F.max(F.struct(*order)).alias("_v"))
    out = ["Open", "High", "Low", "Close", "Volume", *extra, "batch_id", "landed_at"]
    return best.select("ticker", "Date", *[F.col(f"_v.{c}").alias(c) for c in out])


_WIDE = re.compile(r"^(Open|High|Low|Close|Volume)_(.+)$")


def wide_symbols(df: DataFrame) -> list[str]:
    """Symbols found in ``<field>_<symbol>`` column names, in first-seen order."""
    seen: list[str] = []
    for name in df.columns:
        m = _WIDE.match(name)
        if m and m.group(2) not in seen:
            seen.append(m.group(2))
    return seen


def flatten_wide_bars(wide: DataFrame, keys: Iterable[str] = ("download_id", "Date")) -> DataFrame:
    """Wide multi-symbol bars to long bars, one row per key and symbol.

    Each symbol's five fields become one struct; ``inline`` over the array of
    structs unpivots inside the scan stage, so there is no shuffle.  A symbol
    whose five fields are all NULL on a row gives no output row (NaN counts
    as a value).  Values are unchanged.
    """
    keys = [k for k in keys if k in wide.columns]
    symbols = wide_symbols(wide)
    if not symbols:
        raise ValueError("no <field>_<symbol> columns found")

    def field(name: str, sym: str) -> Column:
        col = f"{name}_{sym}"
        return (F.col(f"`{col}`") if col in wide.columns else F.lit(None)).cast("double").alias(name)

    per_symbol = [F.struct(F.lit(sym).alias("ticker"), *[field(f, sym) for f in FIELDS]) for sym in symbols]
    long = wide.select(*keys, F.inline(F.array(*per_symbol)))
    present = F.lit(False)
    for f in FIELDS:
        present = present | F.col(f).isNotNull()
    return long.where(present)


def latest_download_bars(long: DataFrame) -> DataFrame:
    """One typed bar per (ticker, Date) from overlapping downloads.

    The bar of the largest ``download_id`` (the latest fetch) wins; NaN
    becomes NULL and Volume BIGINT.  A max-by aggregation, combined map-side.
    """
    typed = long.select(
        "ticker",
        "Date",
        "download_id",
        *[nan_to_null(c).alias(c) for c in PRICES],
        whole_number("Volume").alias("Volume"),
    )
    best = typed.groupBy("ticker", "Date").agg(F.max_by(F.struct(*PRICES, "Volume", "download_id"), F.col("download_id")).alias("_v"))
    return best.select("ticker", F.col("Date").cast(T.TimestampNTZType()).alias("Date"), *[F.col(f"_v.{c}").alias(c) for c in [*PRICES, "Volume", "download_id"]])
