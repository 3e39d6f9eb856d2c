"""Streaming jobs over an extract folder, run until the available input is processed.

Each job watches the folder's table as a file stream, processes everything present
(``availableNow``), and returns the resulting table. Running a job again with the
same checkpoint processes only files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtide.functions.time import report_bounds
from adtide.session import read_table, run_dir, use_utc
from adtide.streaming import events as SE
from adtide.streaming import pages as SP
from adtide.streaming import reports as SR
from adtide.streaming.common import source_path


def _state_folder(spark: SparkSession, job: str, out_root: str | None) -> str:
    """Where a job keeps its tables and progress: the same folder for every call with one
    ``out_root``, which then goes on where the last one ended; a new one without."""
    return f"{out_root.rstrip('/')}/{job}" if out_root else run_dir(spark, job)


def stream_ingest_events(spark: SparkSession, folder: str, out_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate and deduplicate the arriving event log into the clean event table."""
    use_utc(spark)
    root = _state_folder(spark, "stream_ingest_events", out_root)
    q = SE.start_event_ingest(spark, source_path(folder, "ad_events"), f"{root}/events",
                              f"{root}/quarantine", f"{root}/_checkpoint",
                              max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return SE.clean_table(spark, f"{root}/events")


def stream_ingest_pages(spark: SparkSession, folder: str, out_root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode arriving pages of all six streams; return the appended ad records."""
    use_utc(spark)
    root = _state_folder(spark, "stream_ingest_pages", out_root)
    SP.start_page_ingest(spark, source_path(folder, "api_pages"), root, f"{root}/_checkpoint",
                         max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return SP.ingested(spark, root, "ads")


def _live(spark: SparkSession, folder: str, grain: str, job: str, out_root: str | None,
          start_date, end_date, max_files_per_trigger: int | None) -> DataFrame:
    use_utc(spark)
    start, end = report_bounds(start_date, end_date)
    root = _state_folder(spark, job, out_root)
    ads = read_table(spark, folder, "ads")
    ad_sets = read_table(spark, folder, "ad_sets") if grain == "CAMPAIGN" else None
    campaigns = read_table(spark, folder, "campaigns") if grain == "CAMPAIGN" else None
    q = SR.start_live_report(spark, source_path(folder, "ad_events"), grain, ads, ad_sets,
                             campaigns, f"{root}/store", f"{root}/report_sums",
                             f"{root}/_progress", start, end,
                             max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return SR.current_report(spark, f"{root}/report_sums")


def stream_ad_daily_report(spark: SparkSession, folder: str, out_root: str | None = None,
                           start_date=None, end_date=None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-ad daily report maintained from the event stream."""
    return _live(spark, folder, "AD", "stream_ad_daily_report", out_root, start_date, end_date,
                 max_files_per_trigger)


def stream_campaign_daily_report(spark: SparkSession, folder: str, out_root: str | None = None,
                                 start_date=None, end_date=None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-campaign daily report maintained from the event stream."""
    return _live(spark, folder, "CAMPAIGN", "stream_campaign_daily_report", out_root,
                 start_date, end_date, max_files_per_trigger)
