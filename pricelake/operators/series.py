"""Trailing windows over series of any size.

One window per series needs one shuffle, but sorts each series inside one task.
That is right for series with a natural bound (one current bar per ticker and
day) and wrong for raw tables, in which one symbol, or one bar delivered over
and over, may hold a large share of all rows.

``rolling`` therefore cuts every series by calendar years and computes the
windows inside each part.  The first rows of a part also need the last rows before
it, so these two groups, a few dozen rows a part, get a second window of their
own.  Equal rows are counted before the shuffle.  They stand next to each other in
a series, and from a certain copy on their windows hold nothing but copies, so
these copies are computed once, in pieces that many tasks expand again.

The plan is the same at every size, and nothing runs while it is built.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: Copies of one row that a task writes at once.
PIECE_ROWS = 100_000
_BEFORE_ALL_YEARS = -(2**31)


def _columns(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


def counted_copies(df: DataFrame, lookback: int) -> DataFrame:
    """Equal rows cut down to ``lookback + 1`` copies, the rest set aside in pieces.

    ``_nth`` numbers the copies and ``_copies`` says how many rows each stands
    for.  Rows of the series have no ``_piece``.  A piece holds ``lookback`` copies
    to look back on and one that stands for up to ``PIECE_ROWS`` rows.
    """
    columns = _columns(df)
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    surplus = F.col("_rows") - (lookback + 1)
    last = F.greatest(F.ceil(surplus / PIECE_ROWS), F.lit(0)).cast("long")
    groups = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_number"))
    aside = F.col("_number") > 0
    copies = F.when(aside, F.lit(lookback + 1)).otherwise(F.least("_rows", F.lit(lookback + 1))).cast("int")
    rows = groups.select("*", F.explode(F.sequence(F.lit(1), copies)).alias("_nth"))
    stands_for = F.least(F.lit(PIECE_ROWS), surplus - (F.col("_number") - 1) * PIECE_ROWS)
    return rows.select(
        *columns,
        "_nth",
        F.when(aside & (F.col("_nth") > lookback), stands_for).otherwise(F.lit(1)).cast("long").alias("_copies"),
        F.when(aside, F.struct(F.struct(*columns).alias("row"), "_number")).alias("_piece"),
    )


def rolling(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    time: str,
    lookback: int,
    make_columns: Callable[[WindowSpec], dict[str, Column]],
    bounded: bool = False,
) -> DataFrame:
    """Add window columns computed per ``key`` in ``order``, which starts with ``time`` ascending, NULLs first.

    ``make_columns`` receives the partitioned, ordered window and returns the
    new columns; every frame must look back at most ``lookback`` rows and
    its statistic must depend only on the rows in the frame (their values
    and number), not on where the frame sits in the series.  Rows equal in
    ``order`` are ordered by all their columns, which must be sortable.
    ``bounded`` says that a series always fits a task, and gives one window per key.
    """
    key = list(key)
    if bounded:
        return df.withColumns(make_columns(Window.partitionBy(*key).orderBy(*order)))
    total = [*order, *(F.col(f"`{c}`") for c in df.columns if c not in key), F.col("_nth")]
    rows = counted_copies(df, lookback).withColumn("_part", F.coalesce(F.year(time), F.lit(_BEFORE_ALL_YEARS)))
    inside = Window.partitionBy(*key, "_part", "_piece").orderBy(*total)
    new = make_columns(inside)
    among_last = F.lead(F.lit(True), lookback).over(inside).isNull() if lookback else F.lit(False)
    framed = rows.withColumns({**new, "_place": F.row_number().over(inside), "_among_last": among_last})
    complete = framed.where(F.col("_place") > lookback)
    # In this shorter series the first rows of each part follow the last rows before it.
    # One condition on computed columns, so that both branches read the same shuffle.
    edge = (F.col("_place") <= lookback) | F.col("_among_last")
    edges = framed.where(F.when(F.col("_piece").isNull(), edge).otherwise(F.col("_place") < 0))
    across = Window.partitionBy(*key).orderBy("_part", *total)
    first = edges.withColumns(make_columns(across)).where(F.col("_place") <= lookback)
    both = complete.unionByName(first)
    names = [*df.columns, *(c for c in new if c not in df.columns)]
    every = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy")
    return both.select(*[F.col(f"`{c}`") for c in names], every).drop("_copy")
