"""Row-set comparison of a Spark result with a DuckDB statement.

Both sides are turned into Python rows with timestamps normalised to naive
UTC, sorted, and compared value by value; doubles are compared with a
relative tolerance because the engines sum in different orders.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("landed_bars", "trade_ticks", "download_rows", "bar_requests", "wide_downloads")


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    names = list(rel.columns)
    table = rel.to_arrow_table()
    return names, [tuple(r.values()) for r in table.to_pylist()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return df.columns, [tuple(r.values()) for r in table.to_pylist()]


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def close(a, b, rel=1e-7, abs_tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when equal)."""
    g = sorted((tuple(canon(v) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(canon(v) for v in r) for r in want), key=_sort_key)
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for i, (a, b) in enumerate(zip(g, w)):
        if not close(a, b):
            problems.append(f"row {i}: spark {a} != sql {b}")
            if len(problems) >= limit:
                break
    return problems
