"""Shared pieces of the streaming jobs: sources, table existence and idempotent appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.session import exists

#: The batches that a job has finished, each with the run that wrote its rows.
BATCHES = T.StructType([T.StructField("batch", T.LongType()), T.StructField("run", T.StringType())])


def source_path(folder: str, name: str) -> str:
    """Streaming source for a table of an extract folder.

    A landing folder is watched as it is. A single-file table (``<name>.parquet``) is
    addressed through a one-file pattern, since file streams watch folders or patterns.
    """
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that a streaming job fills; without rows as long as it has written none."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def batch_days(df: DataFrame, day: str = "day") -> list:
    """Distinct days in a micro-batch; bounded by the calendar span, so small."""
    return [r[0] for r in df.select(day).distinct().collect()]


def new_rows(df: DataFrame, path: str, key: Sequence[str], day: str = "day") -> DataFrame:
    """Rows of a micro-batch whose key is not yet in the day-partitioned table at ``path``.

    The table is its own deduplication state: only the partitions of the batch's days
    are read, so no state lives in executor memory, and a replayed batch finds its
    earlier rows already stored. The result is checkpointed so that later steps see
    the same rows even after the table changes.
    """
    spark = df.sparkSession
    fresh = df.dropDuplicates(list(key))
    if exists(spark, path):
        days = batch_days(fresh, day)
        if days:
            stored = spark.read.parquet(path).where(F.col(day).isin(*days)).select(day, *key)
            fresh = fresh.join(stored, [day, *key], "left_anti")
    return fresh.checkpoint(eager=True)


def append(df: DataFrame, path: str, day: str = "day") -> None:
    """Append rows to a day-partitioned table."""
    df.write.mode("append").partitionBy(day).parquet(path)
