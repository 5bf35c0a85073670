"""Pairwise return correlations without a per-date self-join.

Joining returns to themselves on the date would emit every pair of tickers
on every date: quadratic in the tickers of a date, repeated for each date.
Instead each ticker's returns become one row with two arrays, and tickers are
hashed into tiles.  A row is sent to the (tile, tile) pairs it takes part in;
one task per tile pair gets the co-moments of all its ticker pairs with a few
matrix products, a block of dates at a time, and returns finished
correlations.  The shuffled volume is (returns x tiles), and nothing but the
result has a row for each ticker pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_TICKERS = 1024
BLOCK_DAYS = 256


def return_correlations(
    returns: DataFrame,
    symbols: Iterable[str] | None = None,
    min_days: int = 60,
    tile_tickers: int = TILE_TICKERS,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Pearson correlation of simple returns for every ticker pair a < b with
    at least ``min_days`` common dates; NULL when either side is constant."""
    r = returns.where(F.col("simple_return").isNotNull()).select("ticker", "Date", "simple_return")
    if symbols is not None:
        r = r.where(F.col("ticker").isin(sorted(set(symbols))))
    n_tickers = r.select("ticker").distinct().count()
    n_tiles = max(1, math.ceil(n_tickers / tile_tickers))
    day = F.unix_date(F.to_date("Date")).alias("d")
    series = r.groupBy("ticker").agg(F.avg("simple_return").alias("_mu"), F.collect_list(F.struct(day, F.col("simple_return").alias("r"))).alias("_s"))
    series = series.select(
        "ticker",
        F.pmod(F.xxhash64("ticker"), F.lit(n_tiles)).cast("int").alias("_tile"),
        F.col("_s.d").alias("_days"),
        F.transform("_s.r", lambda x: x - F.col("_mu")).alias("_values"),
    )
    routed = series.withColumn("_u", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
    routed = routed.withColumns({"_ta": F.least("_tile", "_u"), "_tb": F.greatest("_tile", "_u")}).drop("_u")
    schema = "ticker_a string, ticker_b string, days long, correlation double"
    return routed.groupBy("_ta", "_tb").applyInPandas(_tile_correlations(min_days, tile_tickers, block_days), schema)


def _tile_correlations(min_days: int, chunk: int, block_days: int):
    """The function that correlates the tickers of one tile with those of another."""

    # Defined here so that they are shipped to the workers by value.
    class Side:
        """The series of one tile, in order of date."""

        def __init__(self, rows: pd.DataFrame, dates: np.ndarray):
            self.names = rows["ticker"].to_numpy(dtype=object)
            ticker = np.repeat(np.arange(len(rows)), [len(d) for d in rows["_days"]])
            at = np.searchsorted(dates, np.concatenate(rows["_days"].to_list()))
            order = np.argsort(at, kind="stable")
            self.ticker, self.at = ticker[order], at[order]
            self.values = np.concatenate(rows["_values"].to_list())[order]

        def matrix(self, lo: int) -> np.ndarray:
            """Tickers by the ``block_days`` dates from ``lo`` on; NaN where a ticker has no return."""
            i, j = np.searchsorted(self.at, [lo, lo + block_days])
            out = np.full((len(self.names), block_days), np.nan)
            out[self.ticker[i:j], self.at[i:j] - lo] = self.values[i:j]
            return out

        def frequent(self) -> tuple[np.ndarray, np.ndarray]:
            """(ticker, value) for the values a ticker has often enough to be constant over ``min_days`` dates."""
            order = np.lexsort((self.values, self.ticker))
            t, v = self.ticker[order], self.values[order]
            starts = np.flatnonzero(np.r_[True, (t[1:] != t[:-1]) | (v[1:] != v[:-1])])
            often = starts[np.diff(np.r_[starts, len(t)]) >= max(min_days, 2)]
            return t[often], v[often]

    def constant(a: Side, b: Side, n: np.ndarray, blocks: range) -> np.ndarray:
        """Where the returns of ``a`` are all equal over the dates common with ``b``."""
        out = n == 1
        tickers, values = a.frequent()
        for i in range(0, len(tickers), chunk):
            t, v = tickers[i : i + chunk], values[i : i + chunk]
            equal = sum((a.matrix(lo)[t] == v[:, None]).astype(float) @ (~np.isnan(b.matrix(lo))).T.astype(float) for lo in blocks)
            k, other = np.nonzero((equal == n[t]) & (equal > 0))
            out[t[k], other] = True
        return out

    def correlate(pdf: pd.DataFrame) -> pd.DataFrame:
        ta, tb = pdf["_ta"].iloc[0], pdf["_tb"].iloc[0]
        rows_a, rows_b = pdf[pdf["_tile"] == ta], pdf[pdf["_tile"] == tb]
        if rows_a.empty or rows_b.empty:
            return pd.DataFrame({"ticker_a": [], "ticker_b": [], "days": [], "correlation": []})
        dates = np.unique(np.concatenate(pdf["_days"].to_list()))
        a, b = Side(rows_a, dates), Side(rows_b, dates)
        blocks = range(0, len(dates), block_days)
        n, sa, sb, saa, sbb, sab = (np.zeros((len(rows_a), len(rows_b))) for _ in range(6))
        for lo in blocks:
            x, y = a.matrix(lo), b.matrix(lo).T
            fx, fy = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
            x, y = np.nan_to_num(x, copy=False), np.nan_to_num(y, copy=False)
            n += fx @ fy
            sa += x @ fy
            sb += fx @ y
            saa += (x * x) @ fy
            sbb += fx @ (y * y)
            sab += x @ y
        flat = constant(a, b, n, blocks) | constant(b, a, n.T, blocks).T
        spread = (n * saa - sa * sa) * (n * sbb - sb * sb)
        with np.errstate(all="ignore"):
            r = np.clip((n * sab - sa * sb) / np.sqrt(spread), -1.0, 1.0)
        r[flat | ~(spread > 0)] = np.nan
        keep = n >= max(min_days, 1)
        if ta == tb:
            keep &= a.names[:, None] < b.names[None, :]
        i, j = np.nonzero(keep)
        first, second = a.names[i], b.names[j]
        swap = first > second
        days, r = n[i, j].astype("int64"), r[i, j]
        return pd.DataFrame(
            {
                "ticker_a": np.where(swap, second, first),
                "ticker_b": np.where(swap, first, second),
                "days": days,
                "correlation": r,
            }
        )

    return correlate
