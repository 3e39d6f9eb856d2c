"""Sinks: JSON lines, record message lines and a warehouse table with a JSON column.

Every sink writes a complete copy into a new folder and returns what it wrote, read
back; earlier outputs are left in place for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.functions.names import python_column_name

# JSON rendering: every member present (nulls as null), instants in UTC with microseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def record_json(df: DataFrame, columns: Sequence[str]) -> object:
    """JSON text of the named columns of each row (nested values as objects and arrays)."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def sink_jsonl(df: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON lines (one object per row, every column) and read them back."""
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)
    return df.sparkSession.read.schema(df.schema).options(**JSON_OPTIONS).json(path)


def record_messages(df: DataFrame, stream: str, columns: Sequence[str]) -> DataFrame:
    """Rows as extractor record messages: ``{"type": "RECORD", "stream", "record"}``."""
    message = F.struct(F.lit("RECORD").alias("type"), F.lit(stream).alias("stream"),
                       F.struct(*[F.col(c) for c in columns]).alias("record"))
    return df.select(F.to_json(message, JSON_OPTIONS).alias("value"))


def sink_record_messages(df: DataFrame, stream: str, columns: Sequence[str],
                         path: str) -> DataFrame:
    """Write record message lines as text and read them back."""
    record_messages(df, stream, columns).write.mode("errorifexists").text(path)
    return df.sparkSession.read.text(path)


def warehouse_rows(df: DataFrame, key: Sequence[str], columns: Sequence[str],
                   lineage: Sequence[str] = ("_fetched_at",)) -> DataFrame:
    """Key columns, the record as one JSON column ``data``, and lineage columns.

    Column names are normalised to warehouse-safe names.
    """
    out = df.select(*[F.col(k) for k in key], record_json(df, columns).alias("data"),
                    *[F.col(c) for c in lineage])
    return out.toDF(*[python_column_name(c) if not c.startswith("_") else c
                      for c in out.columns])


def sink_warehouse(df: DataFrame, path: str, fmt: str = "parquet",
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Load rows into a warehouse table folder (Parquet by default) and read it back."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    back = df.sparkSession.read.format(fmt).load(path)
    return back.select(*df.columns)
