"""Reading a tier table whose files were written with different columns.

Parquet keeps one schema per file.  Reading with ``mergeSchema`` takes the
union of all file schemas, matching columns by name; a column that a file
lacks reads as NULL for its rows.  Merging reads every file footer, so a
caller that knows the schema can pass it and skip that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAD_COLUMN = "load_id"


def read_tier(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    columns: list[str] | None = None,
    keep_load_id: bool = False,
) -> DataFrame:
    """The whole table at ``path`` with the union of its columns.

    ``columns`` fixes the output order (columns missing everywhere read as
    NULL only when ``schema`` names them).  The lake's per-append
    ``load_id`` partition column is dropped unless asked for.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("mergeSchema", True)
    df = reader.load(path)
    if LOAD_COLUMN in df.columns and not keep_load_id:
        df = df.drop(LOAD_COLUMN)
    if columns is not None:
        df = df.select(*columns)
    return df
