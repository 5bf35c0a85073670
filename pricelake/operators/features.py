"""Gold features: rolling statistics of the closing price per ticker.

The frames count rows, not days: the 7-bar frame is a row and the 6 rows
before it, the 30-bar frame the row and 29 before.  Early rows use shorter
frames.  A NULL price takes a slot but is skipped by every statistic; a
frame of NULLs gives NULL.  Volatility is the sample standard deviation of
price levels, not annualised.  High and low are of the closing price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from pricelake.operators.series import rolling


def trailing_frame(window: WindowSpec, bars: int) -> WindowSpec:
    """The current row and the ``bars - 1`` rows before it."""
    return window.rowsBetween(1 - bars, 0)


def gold_features(
    silver: DataFrame,
    short: int = 7,
    long: int = 30,
    key: str | list[str] = "ticker",
    time: str = "trade_date",
    value: str = "price",
    bounded: bool = False,
    tie_break: bool = True,
    then_by: list | None = None,
) -> DataFrame:
    """Add moving_avg_7d, moving_avg_30d, volatility_30d, high_30d and low_30d.

    Rows of a ticker are ordered by time, then (``tie_break``) by price with
    NULLs first, so equal timestamps get a reproducible order; ``then_by``
    adds further sort keys for rows equal in both.  All five columns share one
    partitioning and order.  ``bounded`` says that a ticker always fits a task,
    as one bar per day does; without it a ticker may have any number of rows
    (``operators.series.rolling``).
    """
    order = [F.col(time).asc_nulls_first()]
    if tie_break:
        order.append(F.col(value).asc_nulls_first())
    order.extend(then_by or [])
    price = F.col(value)

    def columns(window: WindowSpec) -> dict:
        ws, wl = trailing_frame(window, short), trailing_frame(window, long)
        return {
            f"moving_avg_{short}d": F.avg(price).over(ws),
            f"moving_avg_{long}d": F.avg(price).over(wl),
            f"volatility_{long}d": F.stddev_samp(price).over(wl),
            f"high_{long}d": F.max(price).over(wl),
            f"low_{long}d": F.min(price).over(wl),
        }

    return rolling(silver, [key] if isinstance(key, str) else key, order, time, max(short, long) - 1, columns, bounded)


def _series_order(time: str, value: str) -> list:
    return [F.col(time).asc_nulls_first(), F.col(value).asc_nulls_first()]


def rolling_statistic(
    silver: DataFrame,
    name: str,
    statistic,
    bars: int,
    key: str = "ticker",
    time: str = "trade_date",
    value: str = "price",
    bounded: bool = False,
) -> DataFrame:
    """Add one rolling statistic of ``value`` over the trailing ``bars`` rows.

    ``statistic`` is an aggregate such as ``F.avg`` or ``F.stddev_samp``.
    The gold features are the five instances of this with 7 and 30 bars.
    """
    price = F.col(value)
    return rolling(
        silver,
        [key],
        _series_order(time, value),
        time,
        bars - 1,
        lambda w: {name: statistic(price).over(trailing_frame(w, bars))},
        bounded,
    )


def moving_average(silver: DataFrame, bars: int = 7, **kw) -> DataFrame:
    """Mean price of the trailing ``bars`` rows (``moving_avg_<bars>d``)."""
    return rolling_statistic(silver, f"moving_avg_{bars}d", F.avg, bars, **kw)


def rolling_volatility(silver: DataFrame, bars: int = 30, **kw) -> DataFrame:
    """Sample standard deviation of price over the trailing ``bars`` rows."""
    return rolling_statistic(silver, f"volatility_{bars}d", F.stddev_samp, bars, **kw)


def rolling_high(silver: DataFrame, bars: int = 30, **kw) -> DataFrame:
    """Highest closing price of the trailing ``bars`` rows."""
    return rolling_statistic(silver, f"high_{bars}d", F.max, bars, **kw)


def rolling_low(silver: DataFrame, bars: int = 30, **kw) -> DataFrame:
    """Lowest closing price of the trailing ``bars`` rows."""
    return rolling_statistic(silver, f"low_{bars}d", F.min, bars, **kw)


def trailing_frame_sizes(silver: DataFrame, sizes=(7, 30), key: str = "ticker", time: str = "trade_date", value: str = "price") -> DataFrame:
    """Rows in each trailing frame (``frame_7``, ``frame_30``), NULL prices
    included: shows that frames count rows and that early rows get short
    frames."""
    return rolling(
        silver,
        [key],
        _series_order(time, value),
        time,
        max(sizes) - 1,
        lambda w: {f"frame_{n}": F.count(F.lit(1)).over(trailing_frame(w, n)) for n in sizes},
    )
