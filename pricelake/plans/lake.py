"""The lake: bronze, silver and gold tables under one root.

Tables are Parquet directories (any file format Spark can write may be
named).  Every append is written as its own ``load_id`` partition and then
recorded in the ordinary table ``finished_loads``, with the columns it brought.
Reads take recorded loads only.  What a stopped append left behind is therefore
never seen, and repeating the append neither loses nor doubles a row.  The recorded
columns are also the table's schema, so an append opens no file of earlier ones.

Appends may add or drop columns; rows lacking a column read it as NULL.
A column whose type differs from the table's is rejected *before* any file
is written, because Parquet would accept the write and then fail every
merged read.

A table format with a log of its own, such as Delta, needs no such record and gets none.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.sources.tiers import LOAD_COLUMN, read_tier

TIERS = ("bronze", "silver", "gold")
FINISHED = "load_id string, delivery string, columns string, replaces boolean, finished_at timestamp"


class SchemaConflict(ValueError):
    """A batch column has a different type from the same column in the table."""


def _plain(t: T.DataType) -> str:
    return t.simpleString()


def conflicts(table: T.StructType | None, batch: T.StructType) -> list[str]:
    """Columns present in both schemas with different types."""
    if table is None:
        return []
    have = {f.name: f.dataType for f in table.fields}
    return [
        f"{f.name}: table {_plain(have[f.name])}, batch {_plain(f.dataType)}"
        for f in batch.fields
        if f.name in have and _plain(have[f.name]) != _plain(f.dataType)
    ]


def union_of(schemas: list[T.StructType]) -> T.StructType:
    """All columns by name, in the order in which they first appeared."""
    return T.StructType(list({f.name: f for schema in schemas for f in schema.fields}.values()))


class Lake:
    """Tables ``<root>/<name>`` written in ``fmt``."""

    def __init__(
        self, spark: SparkSession, root: str, fmt: str = "parquet", rebalance: bool = False, schemas: dict[str, T.StructType] | None = None
    ):
        """``rebalance`` adds a rebalancing shuffle before each write so that
        adaptive execution writes fewer, evenly sized files (worth it when a
        batch arrives in many small or skewed partitions).  ``schemas`` fixes
        the columns of tables by name: they read as these columns, and
        batches must agree with them; other tables take what batches bring."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.rebalance = rebalance
        self.schemas = schemas or {}
        self.recorded = fmt != "delta"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def finished_loads(self, table: str) -> list[Row]:
        """The recorded loads since the table was last overwritten, oldest first; one small row for each append."""
        if not self.recorded:
            return []
        try:
            loads = self.spark.read.schema(FINISHED).parquet(f"{self.root}/finished_loads/{table}").orderBy("finished_at").collect()
        except AnalysisException:
            return []
        last = max((i for i, load in enumerate(loads) if load["replaces"]), default=0)
        return loads[last:]

    def schema(self, table: str) -> T.StructType | None:
        """The table's columns, or None when it does not exist yet."""
        return self._schema(table, self.finished_loads(table))

    def _schema(self, table: str, loads: list[Row]) -> T.StructType | None:
        if table in self.schemas:
            return self.schemas[table]
        if loads:
            return union_of([T.StructType.fromJson(json.loads(columns)) for columns in dict.fromkeys(load["columns"] for load in loads)])
        # A table that was written without this class tells its columns only in its files.
        try:
            df = self.spark.read.format(self.fmt).option("mergeSchema", True).load(self.path(table))
        except AnalysisException:
            return None
        return T.StructType([f for f in df.schema.fields if f.name != LOAD_COLUMN])

    def exists(self, table: str) -> bool:
        return bool(self.finished_loads(table)) or self._schema(table, []) is not None

    def read(self, table: str, load: str | None = None, columns: list[str] | None = None) -> DataFrame:
        """The whole table, or one load of it, columns matched by name."""
        loads = self.finished_loads(table)
        schema = T.StructType([*self._schema(table, loads).fields, T.StructField(LOAD_COLUMN, T.StringType())]) if loads else None
        df = read_tier(self.spark, self.path(table), self.fmt, schema, keep_load_id=True)
        if loads:
            df = df.where(F.col(LOAD_COLUMN).isin([x["load_id"] for x in loads]))
        if load is not None:
            df = df.where(F.col(LOAD_COLUMN) == load)
        df = df.drop(LOAD_COLUMN)
        return df.select(*columns) if columns is not None else df

    def _write(self, table: str, batch: DataFrame, mode: str, delivery: str | None = None) -> DataFrame:
        """Write a load, record it, and give it back as it was stored."""
        load = f"L{uuid.uuid4().hex}"
        rows = batch.hint("rebalance") if self.rebalance else batch
        writer = rows.withColumn(LOAD_COLUMN, F.lit(load)).write.format(self.fmt).mode(mode).partitionBy(LOAD_COLUMN)
        # A session may default to replacing only the partitions that a write touches.
        writer = writer.option("partitionOverwriteMode", "static")
        if self.fmt == "delta":
            writer = writer.option("mergeSchema", "true")
        writer.save(self.path(table))
        if self.recorded:
            row = (load, delivery, batch.schema.json(), mode == "overwrite", datetime.now(timezone.utc))
            record = self.spark.createDataFrame([row], FINISHED).coalesce(1)
            record.write.mode("append").parquet(f"{self.root}/finished_loads/{table}")
        return self._read_load(table, load, batch.schema)

    def _read_load(self, table: str, load: str, schema: T.StructType) -> DataFrame:
        if not self.recorded:
            return self.read(table, load, schema.names)
        try:
            return self.spark.read.schema(schema).format(self.fmt).load(f"{self.path(table)}/{LOAD_COLUMN}={load}")
        except AnalysisException:
            # An empty batch writes no partition.
            return self.spark.createDataFrame([], schema)

    def append(self, table: str, batch: DataFrame, delivery: str | None = None) -> DataFrame:
        """Append ``batch`` and return the appended rows read back from the table.

        Raises SchemaConflict before anything is written if a column has another type
        than in the table.  A ``delivery`` is appended once: if a load of that name is
        finished, nothing is written and its rows are returned.  Appends of one
        delivery must not run at the same time.
        """
        if delivery is not None and not self.recorded:
            raise ValueError(f"named deliveries need a recorded table, not {self.fmt}")
        loads = self.finished_loads(table)
        for load in loads:
            if delivery is not None and load["delivery"] == delivery:
                return self._read_load(table, load["load_id"], T.StructType.fromJson(json.loads(load["columns"])))
        found = conflicts(self._schema(table, loads), batch.schema)
        if found:
            raise SchemaConflict(f"{self.path(table)} rejects the batch: " + "; ".join(found))
        return self._write(table, batch, "append", delivery)

    def overwrite(self, table: str, batch: DataFrame) -> DataFrame:
        """Replace the table with ``batch``; return it read back.

        ``batch`` must not be computed from the same table: Spark cannot
        overwrite a path that the same job reads.
        """
        return self._write(table, batch, "overwrite")

    def write(self, table: str, batch: DataFrame, mode: str = "append") -> DataFrame:
        if mode == "append":
            return self.append(table, batch)
        if mode == "overwrite":
            return self.overwrite(table, batch)
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    fmt: str = "parquet",
) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions it holds rows for (dynamic partition overwrite).

    Rows are first clustered by the partition columns, so that each partition
    gets few files; adaptive execution splits a large one among several tasks.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )
