"""Mirroring lake batches into SQL tables over JDBC.

The mirror is a serving copy: each lake write appends the same batch to the
SQL table named after its tier, with timestamps stored as text.  It is best
effort: a mirror failure is reported to the caller and never undoes or fails
the lake write.  No transaction spans the lake and the database, and JDBC
commits per partition, so a failed mirror write may be partial; see
``reconcile`` for catching up.

Rows go from the executors straight to the database; ``partitions`` bounds
the number of concurrent connections, for writes and for split reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions.timecols import timestamp_text
from pricelake.session import shared_dir

# Bar-time columns of daily or coarser bars: rendered as dates.
DAILY_TIME_COLUMNS = ("Date", "trade_date", "first_date", "last_date", "month_start", "week_start")


@dataclass(frozen=True)
class MirrorOutcome:
    table: str
    ok: bool
    error: str | None = None


def timestamps_to_text(df: DataFrame, date_columns=DAILY_TIME_COLUMNS, daily: bool | str = True) -> DataFrame:
    """Every timestamp column as text, other columns unchanged and in order.

    Columns in ``date_columns`` (when ``daily``) become ``yyyy-MM-dd``; all
    other timestamps ``yyyy-MM-dd HH:mm:ss``, zoned ones in UTC.  NULL stays
    NULL.  ``daily`` may name a boolean column that decides row by row; the
    result leaves that column out.
    """
    out = []
    for f in df.schema.fields:
        if f.name == daily:
            continue
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            zoned = isinstance(f.dataType, T.TimestampType)
            text = [timestamp_text(F.col(f"`{f.name}`"), zoned, date_only) for date_only in (False, True)]
            if f.name not in date_columns:
                out.append(text[0].alias(f.name))
            elif isinstance(daily, str):
                out.append(F.when(F.col(daily), text[1]).otherwise(text[0]).alias(f.name))
            else:
                out.append(text[daily].alias(f.name))
        else:
            out.append(F.col(f"`{f.name}`"))
    return df.select(*out)


class SqlMirror:
    """A JDBC database holding one table per tier."""

    def __init__(
        self,
        url: str,
        properties: dict[str, str] | None = None,
        daily: bool = True,
        partitions: int | None = None,
        batchsize: int = 5000,
    ):
        self.url = url
        self.properties = dict(properties or {})
        self.daily = daily
        if partitions is None:
            # An embedded database lives in one process: parallel writers only contend.
            partitions = 1 if self.embedded else 8
        self.partitions = partitions
        self.batchsize = batchsize

    @property
    def embedded(self) -> bool:
        """True for an in-process database (such as embedded Derby)."""
        return self.url.startswith("jdbc:derby:") and not self.url.startswith("jdbc:derby://")

    def _props(self) -> dict[str, str]:
        return {"batchsize": str(self.batchsize), **self.properties}

    def write(self, df: DataFrame, table: str, mode: str = "append", daily: bool | str | None = None) -> MirrorOutcome:
        """Write ``df`` to ``table``; report failure instead of raising.

        Append creates a missing table and never alters an existing one, so
        a batch with a column the table lacks fails and is reported.
        ``daily`` tells for this batch whether bar times are dates (see
        ``timestamps_to_text``), by default as the mirror was set up.
        """
        rows = timestamps_to_text(df, daily=self.daily if daily is None else daily)
        if self.partitions:
            rows = rows.coalesce(self.partitions)
        try:
            rows.write.jdbc(self.url, table, mode=mode, properties=self._props())
        except Exception as exc:
            first = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            return MirrorOutcome(table, False, first[:500])
        return MirrorOutcome(table, True)

    @property
    def quote(self) -> str:
        """The identifier quote of the database (Spark quotes the columns it creates)."""
        return "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'

    def read(self, spark: SparkSession, table: str, split_column: str | None = None) -> DataFrame:
        """The rows of ``table``.

        With ``split_column`` (a text date or timestamp column) and more than
        one partition, the table is read through up to ``partitions``
        connections, each taking a contiguous range of months; one more
        reads NULLs and anything outside the months seen.  Each range is its
        own query, so the split pays off when the column is indexed.
        """
        predicates = self._month_ranges(spark, table, split_column) if split_column and self.partitions > 1 else None
        if not predicates:
            return spark.read.jdbc(self.url, table, properties=self.properties)
        return spark.read.jdbc(self.url, table, predicates=predicates, properties=self.properties)

    def _month_ranges(self, spark: SparkSession, table: str, column: str) -> list[str] | None:
        q = self.quote
        text = f"CAST({q}{column}{q} AS VARCHAR(64))"
        bounds = (
            spark.read.format("jdbc")
            .options(**self.properties)
            .option("url", self.url)
            .option("query", f"SELECT MIN({text}) AS lo, MAX({text}) AS hi FROM {table}")
            .load()
            .first()
        )
        try:
            first, last = _month_of(bounds[0]), _month_of(bounds[1])
        except (TypeError, ValueError, IndexError):
            return None
        months = (last[0] - first[0]) * 12 + last[1] - first[1] + 1
        pieces = min(self.partitions, months)
        cuts = [_month_text(first, months * i // pieces) for i in range(pieces + 1)]
        ranges = [f"{text} >= '{lo}' AND {text} < '{hi}'" for lo, hi in zip(cuts, cuts[1:])]
        rest = f"{q}{column}{q} IS NULL OR {text} < '{cuts[0]}' OR {text} >= '{cuts[-1]}'"
        return ranges + [rest]


def _month_of(text: str) -> tuple[int, int]:
    """(year, month) of a ``yyyy-MM...`` text."""
    year, month = int(text[0:4]), int(text[5:7])
    if text[4] != "-" or not 1 <= month <= 12:
        raise ValueError(text)
    return year, month


def _month_text(start: tuple[int, int], offset: int) -> str:
    """``yyyy-MM`` of the month ``offset`` months after ``start``."""
    n = start[0] * 12 + start[1] - 1 + offset
    return f"{n // 12:04d}-{n % 12 + 1:02d}"


def reconcile(lake_rows: DataFrame, mirror: SqlMirror, table: str, daily: bool | str | None = None) -> tuple[DataFrame, MirrorOutcome]:
    """Append the lake rows missing from the mirror table.

    Rows are compared in mirror form (timestamps as text), as multisets with
    NULLs equal: a row held n times in the lake and m < n times in the
    mirror is appended n - m times.  Both sides are reduced to (row, count)
    by aggregation first, so only distinct rows are joined.  Returns the
    appended rows and the write outcome.  The mirror is read split by the
    table's bar-date column when it has one (see ``SqlMirror.read``).
    ``daily`` must be what the mirrored batches were written with.
    """
    spark = lake_rows.sparkSession
    lake_form = timestamps_to_text(lake_rows, daily=mirror.daily if daily is None else daily)
    cols = lake_form.columns
    split = next((c for c in DAILY_TIME_COLUMNS if c in cols), None)
    have = mirror.read(spark, table, split_column=split).select(*cols)
    want = lake_form.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    got = have.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    cond = [want[c].eqNullSafe(got[c]) for c in cols]
    diff = want.join(got, cond, "left").select(*[want[c] for c in cols], (F.col("_n") - F.coalesce(F.col("_m"), F.lit(0))).alias("_k"))
    missing = diff.where(F.col("_k") > 0).select(*cols, F.explode(F.array_repeat(F.lit(True), F.col("_k").cast("int"))).alias("_x")).drop("_x")
    # The mirror is read again after the write; pin the rows to append first
    # (a reliable checkpoint in the shared checkpoint folder).
    shared_dir(spark)
    missing = missing.checkpoint(eager=True)
    outcome = mirror.write(missing, table)
    return missing, outcome
