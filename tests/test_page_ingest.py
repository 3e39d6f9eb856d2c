"""Pages that land in steps, with a batch that is repeated and one that never finished."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adtide.plans import load, streaming
from adtide.schemas import STREAMS
from adtide.session import read_table, run_dir, use_utc
from adtide.streaming import pages


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


def _texts(df) -> list[str]:
    return sorted(r[0] for r in df.select(F.to_json(F.struct(*df.columns))).collect())


def test_every_table_equals_the_batch_decode(spark, small, out_root):
    use_utc(spark)
    landing = f"{out_root}/landing"
    every = read_table(spark, small, "api_pages")
    even = F.pmod(F.crc32(F.col("body")), F.lit(2)) == 0
    for part in (even, ~even):
        every.where(part).coalesce(1).write.mode("append").parquet(landing)
        pages.start_page_ingest(spark, landing, f"{out_root}/tables", f"{out_root}/progress",
                                max_files_per_trigger=1).awaitTermination()
    stage = load.StagedExtract(spark, every, run_dir(spark, "batch", out_root))
    for stream in STREAMS:
        wanted = stage.accepted(stream).select(*load.table_columns(stream), "_page_no", "_pos")
        assert _texts(pages.ingested(spark, f"{out_root}/tables", stream)) == _texts(wanted)
    assert _texts(pages.ingested(spark, f"{out_root}/tables", "quarantine")) == _texts(stage.quarantine())
    # Each page was decoded once: one store of records per batch.
    assert len(os.listdir(f"{out_root}/tables/_decoded")) == 2


def test_repeated_and_broken_batches_add_nothing(spark, small, out_root, monkeypatch):
    every = read_table(spark, small, "api_pages")
    pages.ingest_pages(spark, every, 0, out_root)
    first = _texts(pages.ingested(spark, out_root, "ads"))
    pages.ingest_pages(spark, every, 0, out_root)
    with monkeypatch.context() as broken:
        broken.setattr(spark, "createDataFrame", lambda *a: 1 / 0)  # stops before the run counts
        with pytest.raises(ZeroDivisionError):
            pages.ingest_pages(spark, every, 1, out_root)
    assert first and _texts(pages.ingested(spark, out_root, "ads")) == first


def test_no_pages_give_no_rows(spark, small, tmp_path):
    read_table(spark, small, "api_pages").limit(0).write.parquet(f"{tmp_path}/api_pages.parquet")
    assert streaming.stream_ingest_pages(spark, str(tmp_path)).isEmpty()
