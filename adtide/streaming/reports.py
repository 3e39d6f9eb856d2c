"""Daily reports kept current from the event stream, late events included.

Per micro-batch: its counted events that no finished batch has stored are added to the event
store; the report keys they touch are recomputed exactly (REACH is a true distinct count) from
all stored events of those keys; the recomputed rows are appended to a version log; then one row
in ``batches`` makes the batch count. Readers take the latest version per report key. A batch
that is repeated after a stop does not see what its first run stored and produces the same
versions again. Nothing is ever rewritten in place.

The log holds the sums that a report row is made from. They are a fraction of its size, and rows
are finished only when the report is read.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adtide.functions.time import utc_day
from adtide.operators import reports as RP
from adtide.operators.entities import latest_by_key
from adtide.operators.events import clean_events, filter_report_range
from adtide.operators.metrics import ADDITIVE_COLUMNS, AMOUNT_INPUTS
from adtide.schemas import AD_EVENT
from adtide.session import shared_dir
from adtide.streaming.common import BATCHES, batch_days, read_stored, read_stream

#: What the reports need of an event.
_STORED = ("event_id", "day", "ad_id", "user_id", *AMOUNT_INPUTS)
_TYPES = {f.name: f.dataType for f in AD_EVENT} | {"day": T.DateType()}
_EVENTS = T.StructType([*[T.StructField(c, _TYPES[c]) for c in _STORED], T.StructField("run", T.StringType())])
_SUMS = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ("entity_type", "entity_id", "entity_name", "entity_status")],
    T.StructField("day", T.DateType()),
    *[T.StructField(c, T.LongType()) for c in (*ADDITIVE_COLUMNS, "reach", "_version")],
    T.StructField("run", T.StringType())])
#: A day's events are dealt over so many tasks, and lie in so many files at most.
_SLOTS = 8


def distinct_events(counted: DataFrame) -> DataFrame:
    """One row per event, a day's events together in few tasks.

    Copies are looked for only after the events have been dealt out: there are few of them, and
    looking for them earlier would hold a whole input split in one task's memory.
    """
    slot = F.pmod(F.xxhash64("event_id"), F.lit(_SLOTS))
    dealt = counted.withColumn("slot", slot).repartition("day", "slot")
    return dealt.dropDuplicates(["day", "slot", "event_id"]).drop("slot")


def update_report(spark: SparkSession, batch: DataFrame, number: int, grain: str, ads: DataFrame,
                  ad_sets: DataFrame | None, campaigns: DataFrame | None, store: str, versions: str,
                  start: _dt.date, end: _dt.date) -> None:
    """Store a batch's new events and append the report rows they change, unless that is done already."""
    done = read_stored(spark, f"{store}/batches", BATCHES)
    if not done.where(F.col("batch") == number).isEmpty():
        return
    run = uuid.uuid4().hex
    first = done.isEmpty()
    counted = clean_events(filter_report_range(batch, start, end)).withColumn("day", utc_day(F.col("ts"))).select(*_STORED)
    earlier = read_stored(spark, f"{store}/events", _EVENTS).join(done.select("run"), "run", "left_semi").drop("run")
    if not first:
        seen = earlier.where(F.col("day").isin(*batch_days(counted)))
        counted = counted.join(seen.select("day", "event_id"), ["day", "event_id"], "left_anti").select(*_STORED)
    distinct_events(counted).withColumn("run", F.lit(run)).write.mode("append").partitionBy("run", "day").parquet(
        f"{store}/events")
    # Read from the store, so that later steps see the same rows, and their sizes are known.
    fresh = read_stored(spark, f"{store}/events", _EVENTS).where(F.col("run") == run).drop("run")
    mapping = RP.ad_to_campaign(ads, ad_sets, campaigns) if grain == "CAMPAIGN" else None
    related = fresh
    if not first:
        keys = fresh.select("ad_id", "day").distinct()
        if mapping is not None:
            touched = keys.join(mapping, "ad_id").select("campaign_id", "day").distinct()
            keys = touched.join(mapping, "campaign_id").select("ad_id", "day")
        before = earlier.where(F.col("day").isin(*batch_days(fresh)))
        related = fresh.unionByName(before.join(keys, ["ad_id", "day"], "left_semi"))
    entity, names = ("ad_id", ads) if mapping is None else ("campaign_id", campaigns)
    sums = RP.named(RP.distinct_event_sums(related, mapping, [entity, "day"]), entity, grain, names)
    sums = sums.withColumns({"_version": F.lit(number).cast("long"), "run": F.lit(run)})
    sums.select(*_SUMS.names).write.mode("append").partitionBy("run").parquet(versions)
    spark.createDataFrame([(number, run)], BATCHES).coalesce(1).write.mode("append").parquet(f"{store}/batches")


def start_live_report(spark: SparkSession, source: str, grain: str, ads: DataFrame,
                      ad_sets: DataFrame | None, campaigns: DataFrame | None,
                      store: str, versions: str, checkpoint: str, start: _dt.date,
                      end: _dt.date, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a query maintaining the ``grain`` ('AD' or 'CAMPAIGN') daily report."""
    if grain not in ("AD", "CAMPAIGN"):
        raise ValueError("grain must be 'AD' or 'CAMPAIGN'")
    shared_dir(spark)
    events = read_stream(spark, source, AD_EVENT, max_files_per_trigger)
    writer = events.writeStream.foreachBatch(lambda batch, number: update_report(
        spark, batch, number, grain, ads, ad_sets, campaigns, store, versions, start, end))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_report(spark: SparkSession, versions: str) -> DataFrame:
    """The report as of the latest version of each key."""
    log = read_stored(spark, versions, _SUMS)
    # What one run has written holds each key once.
    if len(log.select("run").distinct().take(2)) > 1:
        log = latest_by_key(log.drop("run"), ("entity_id", "day"), ("_version",))
    return RP.report_rows(log).select(*RP.REPORT_COLUMNS)
