"""Continuous event ingest: validate, normalise and deduplicate arriving ad events.

Each micro-batch is split into valid and quarantined events; copies are removed
within the batch and against the stored table (see
:func:`adtide.streaming.common.new_rows`), so the clean table holds one row per
``event_id`` whatever the batch boundaries, restarts or redeliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtide.functions.time import utc_day
from adtide.operators.events import EVENT_COLUMNS, split_events
from adtide.schemas import AD_EVENT
from adtide.session import shared_dir
from adtide.streaming.common import append, new_rows, read_stored, read_stream


def start_event_ingest(spark: SparkSession, source: str, table: str, quarantine: str,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest query; clean events go to ``table``, rejected ones to ``quarantine``."""
    shared_dir(spark)
    events = read_stream(spark, source, AD_EVENT, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        valid, rejected = split_events(batch)
        valid = valid.withColumn("day", utc_day(F.col("ts")))
        rejected = rejected.withColumn("day", utc_day(F.col("ts")))
        append(new_rows(rejected, quarantine, ["event_id"]), quarantine)
        append(new_rows(valid, table, ["event_id"]), table)

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def clean_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean event table in its input column order."""
    return read_stored(spark, table, AD_EVENT).select(*EVENT_COLUMNS)
