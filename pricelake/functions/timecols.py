"""Time expressions that do not depend on the session time zone.

Bar times are TIMESTAMP_NTZ (wall time) and arrival times are TIMESTAMP
(instants).  Instants are bucketed through their epoch microseconds, so the
result is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.cleaning import col_of

MICROS = {"m": 60_000_000, "h": 3_600_000_000}
DAY_MICROS = 86_400_000_000


def utc_wall_time(ts: str | Column) -> Column:
    """An instant as the TIMESTAMP_NTZ wall time it has in UTC."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col_of(ts).cast("timestamp_ntz"))


def wall_literal(value) -> Column:
    """A wall time (``datetime`` without zone, or ``yyyy-MM-dd[ HH:mm:ss]``
    text) as a TIMESTAMP_NTZ literal.  Going through text keeps the value
    independent of the session and process time zones."""
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def utc_instant(text: str) -> Column:
    """A literal ``yyyy-MM-dd HH:mm:ss`` read as a UTC instant."""
    wall = F.lit(text).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall).cast("timestamp")


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / DAY_MICROS).cast("int"))


def parse_intraday(interval: str) -> int:
    """``<n>m`` or ``<n>h`` as microseconds; anything else raises ValueError."""
    m = re.fullmatch(r"([1-9][0-9]*)([mh])", interval or "")
    if not m:
        raise ValueError(f"interval must be a positive number of minutes or hours, e.g. 5m or 1h: {interval!r}")
    return int(m.group(1)) * MICROS[m.group(2)]


def instant_bucket(ts: str | Column, width_micros: int) -> Column:
    """Start of the fixed-width bucket holding an instant, buckets counted
    from 1970-01-01 00:00 UTC; the result is an instant."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(width_micros)) * F.lit(width_micros))


def wall_midnight(d: Column) -> Column:
    """A DATE as TIMESTAMP_NTZ midnight."""
    return d.cast("timestamp_ntz")


def week_start(ts: str | Column) -> Column:
    """Monday midnight of the week of a wall time."""
    return wall_midnight(F.trunc(F.to_date(col_of(ts)), "week"))


def month_start(ts: str | Column) -> Column:
    """First day of the month of a wall time, at midnight."""
    return wall_midnight(F.trunc(F.to_date(col_of(ts)), "month"))


def timestamp_text(c: str | Column, zoned: bool, date_only: bool) -> Column:
    """Fixed-format text for a timestamp; zoned values are rendered in UTC."""
    c = col_of(c)
    if zoned:
        c = utc_wall_time(c)
    return F.date_format(c, "yyyy-MM-dd" if date_only else "yyyy-MM-dd HH:mm:ss")
