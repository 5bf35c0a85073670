"""The run-request grammar: symbol, look-back period and bar interval.

A request names one symbol, a period (``max``, ``ytd`` or a positive
integer followed by ``d``, ``wk``, ``mo`` or ``y``) and an interval
(``<n>m``, ``<n>h``, ``1d``, ``1wk``, ``1mo`` or ``3mo``).  All checks are
case-sensitive.  The same rules exist as Python checks (for one request given
on a command line) and as column expressions (for a table of requests).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.cleaning import col_of, stripped

# Accepted spellings of a look-back period and of a bar interval.
PERIOD_PATTERN = r"^(max|ytd|[0-9]*[1-9][0-9]*(d|wk|mo|y))(?![\s\S])"
INTERVAL_PATTERN = r"^([0-9]*[1-9][0-9]*(m|h)|1d|1wk|1mo|3mo)(?![\s\S])"
# Intervals of one day or more: their bar time is a date.
DAILY_INTERVALS = ("1d", "1wk", "1mo", "3mo")

# Days after which a look-back period counts as unlimited: about 1,900 years.
FAR = 700_000

REASONS = ("missing_ticker", "multiple_tickers", "bad_period", "bad_interval")


@dataclass(frozen=True)
class Request:
    ticker: str
    period: str
    interval: str


def check_request(ticker: str | None, period: str | None, interval: str | None) -> Request:
    """Validate one request; raise ValueError naming the first failing check."""
    symbol = (ticker or "").strip()
    if not symbol:
        raise ValueError("missing_ticker: the request names no symbol")
    if re.search(r"\s", symbol):
        raise ValueError(f"multiple_tickers: one symbol per request, got {ticker!r}")
    if period is None or not re.fullmatch(PERIOD_PATTERN, period):
        raise ValueError(f"bad_period: {period!r}")
    if interval is None or not re.fullmatch(INTERVAL_PATTERN, interval):
        raise ValueError(f"bad_interval: {interval!r}")
    return Request(symbol, period, interval)


def rejection_reason(ticker: str | Column, period: str | Column, interval: str | Column) -> Column:
    """The first failing check of a request row, NULL when it is valid."""
    symbol = stripped(ticker)
    period, interval = col_of(period), col_of(interval)
    return (
        F.when(symbol.isNull() | (symbol == ""), F.lit("missing_ticker"))
        .when(symbol.rlike(r"\s"), F.lit("multiple_tickers"))
        .when(period.isNull() | ~period.rlike(PERIOD_PATTERN), F.lit("bad_period"))
        .when(interval.isNull() | ~interval.rlike(INTERVAL_PATTERN), F.lit("bad_interval"))
    )


def period_start(as_of: Column, period: str | Column) -> Column:
    """Exclusive lower bound of a look-back window ending at ``as_of``.

    ``<n>d`` and ``<n>wk`` subtract n or 7n days, ``<n>mo`` and ``<n>y`` whole
    calendar months or years (month ends clamp).  ``ytd`` gives the instant
    just before 1 January so that 1 January is kept.  ``max`` gives NULL: no
    lower bound.  Works for a literal period and for a period column.
    """
    p = F.lit(period) if isinstance(period, str) else period
    n = F.regexp_extract(p, r"^([0-9]+)", 1)
    unit = F.regexp_extract(p, r"^[0-9]+([a-z]+)$", 1)
    # A window that starts before the calendar does has no lower bound.
    count = F.when(n != "", F.coalesce(n.try_cast("int"), F.lit(FAR)))
    reach = count * F.when(unit == "wk", 7).when(unit == "mo", 31).when(unit == "y", 366).otherwise(1).cast("bigint")
    count = F.when(reach < FAR, count)
    jan_first = F.make_timestamp_ntz(F.year(as_of), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (
        F.when(p == "max", F.lit(None).cast("timestamp_ntz"))
        .when(p == "ytd", jan_first - F.expr("INTERVAL 1 MICROSECOND"))
        .when(unit == "d", as_of - F.make_dt_interval(days=count))
        .when(unit == "wk", as_of - F.make_dt_interval(days=count * 7))
        .when(unit == "mo", as_of - F.make_ym_interval(months=count))
        .when(unit == "y", as_of - F.make_ym_interval(years=count))
    )


def in_period(t: Column, as_of: Column, period: str | Column) -> Column:
    """``start < t <= as_of``; ``max`` has no lower bound."""
    start = period_start(as_of, period)
    return (t <= as_of) & (start.isNull() | (t > start))
