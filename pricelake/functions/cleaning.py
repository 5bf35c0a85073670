"""Column expressions that clean raw vendor values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def whole_number(c: str | Column) -> Column:
    """A loosely typed whole number (DOUBLE, NaN for missing) as BIGINT.

    NaN must be removed before the cast: under ANSI rules casting NaN raises.
    """
    return nan_to_null(c).cast("bigint")


def stripped(c: str | Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+\z", "")


def symbol_key(c: str | Column) -> Column:
    """The comparison form of a symbol: surrounding space trimmed, upper case."""
    return F.upper(stripped(c))


def positive(c: str | Column) -> Column:
    """The value when it is above zero, else NULL (for prices used in ratios)."""
    c = col_of(c)
    return F.when(c > 0, c)
