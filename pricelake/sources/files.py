"""Readers for landed files.

Text formats are always read with an explicit schema: a value that does not
parse as its type becomes NULL and the row is kept (PERMISSIVE mode), so a
malformed field never shifts or drops a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelake.schemas import LANDED_BARS

TEXT_FORMATS = ("csv", "json")
# Text forms of timestamps: wall times without zone, instants with their offset,
# both to the microsecond (the fraction may be shorter when reading).
NTZ_READ = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
LTZ_READ = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
NTZ_WRITE = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
LTZ_WRITE = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_bars(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType = LANDED_BARS,
) -> DataFrame:
    """Landed OHLCV bar files as typed bars.

    Parquet files carry their own types; the schema is applied so that
    columns come back in a fixed order and missing ones read as NULL.
    """
    fmt = fmt.lower()
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nanValue", "NaN")
            .option("timestampNTZFormat", NTZ_READ)
            .option("timestampFormat", LTZ_READ)
            .csv(path)
        )
    if fmt == "json":
        return (
            reader.option("mode", "PERMISSIVE")
            .option("allowNonNumericNumbers", True)
            .option("timestampNTZFormat", NTZ_READ)
            .option("timestampFormat", LTZ_READ)
            .json(path)
        )
    if fmt == "parquet":
        return reader.parquet(path)
    return reader.format(fmt).load(path)


def write_bars(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write bars in a landing format (used to stage text copies of a table)."""
    writer = df.write.mode("overwrite")
    if fmt in TEXT_FORMATS:
        writer = writer.option("timestampNTZFormat", NTZ_WRITE).option("timestampFormat", LTZ_WRITE)
    if fmt == "csv":
        # Symbols keep surrounding white space: it is part of the value as landed.
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.format(fmt).save(path)
