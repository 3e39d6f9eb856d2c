"""Continuous decoding of newly landed API pages into one table per stream.

A batch of pages is parsed once. Its accepted records are appended to six tables and its
rejected pages and records to a seventh, each row marked with the run that wrote it; then one
row in ``batches`` makes the run count. A batch that is repeated after a stop finds that row and
adds nothing, and rows of a run that never got there are not read. Records are appended as
decoded, one row per occurrence; deduplication is a batch job over the appended table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adtide.plans.load import QUARANTINE_COLUMNS, StagedExtract, table_columns
from adtide.schemas import API_PAGE, STREAMS, table_schema
from adtide.session import shared_dir
from adtide.streaming.common import BATCHES, read_stored, read_stream


def ingest_pages(spark: SparkSession, pages: DataFrame, batch: int, out_root: str) -> None:
    """Decode a batch of pages into the tables under ``out_root``, unless that is done already."""
    batches = f"{out_root}/batches"
    if not read_stored(spark, batches, BATCHES).where(F.col("batch") == batch).isEmpty():
        return
    run = uuid.uuid4().hex
    stage = StagedExtract(spark, pages, f"{out_root}/_decoded/{run}")
    tables = {s: stage.accepted(s).select(*table_columns(s), "_page_no", "_pos") for s in STREAMS}
    tables["quarantine"] = stage.quarantine()
    for name, rows in tables.items():
        rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{out_root}/{name}")
    spark.createDataFrame([(batch, run)], BATCHES).coalesce(1).write.mode("append").parquet(batches)


def start_page_ingest(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the query that fills ``<out_root>/<stream>`` and ``<out_root>/quarantine``."""
    shared_dir(spark)
    pages = read_stream(spark, source, API_PAGE, max_files_per_trigger)
    writer = pages.writeStream.foreachBatch(
        lambda batch, number: ingest_pages(spark, batch, number, out_root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """What the finished batches put into one of the tables: a stream's, or ``quarantine``."""
    # One row per batch; Spark broadcasts them while they are few and then reads no other run.
    done = read_stored(spark, f"{out_root}/batches", BATCHES).select("run")
    rows = read_stored(spark, f"{out_root}/{name}", _stored_schema(name))
    return rows.join(done, "run", "left_semi").drop("run")


def _stored_schema(name: str) -> T.StructType:
    text, number, time = T.StringType(), T.IntegerType(), T.TimestampType()
    if name == "quarantine":
        types = (text, text, text, time, number, number, T.ArrayType(text), text)
        fields = list(map(T.StructField, QUARANTINE_COLUMNS, types))
    else:
        types = {f.name: f.dataType for f in table_schema(name)} | {"_account_id": text, "_fetched_at": time}
        fields = [T.StructField(c, types[c]) for c in table_columns(name)]
        fields += [T.StructField("_page_no", number), T.StructField("_pos", number)]
    return T.StructType([*fields, T.StructField("run", text)])
