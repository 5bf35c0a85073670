"""Intermediate tables in the folder that the cluster's executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.session import new_run_dir

#: Folders that this process wrote, by the name Spark gives them when it reads them.
MADE: dict[str, str] = {}
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted(name: str) -> str:
    """A column name as Spark reads it whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def hashable(df: DataFrame, name: str) -> Column:
    """A column in a form that Spark can hash: those with maps as JSON."""
    column = F.col(quoted(name))
    return F.to_json(F.struct(column)) if "map<" in df.schema[name].dataType.simpleString() else column


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, each finished query gives back the disk of its shuffles."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it again.

    Later steps then depend on files that survive the loss of any executor.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    with shuffle_files_removed(spark):
        df.write.parquet(path)
    found = spark.read.schema(df.schema).parquet(path)
    MADE.update({file.rpartition("/")[0]: path for file in found.inputFiles()[:1]})
    return found


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` made in this run and that no later step reads."""
    for df in tables:
        context = df.sparkSession.sparkContext
        folders = {file.rpartition("/")[0] for file in df.inputFiles()}
        for folder in folders & MADE.keys():
            path = context._jvm.org.apache.hadoop.fs.Path(MADE.pop(folder))
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
