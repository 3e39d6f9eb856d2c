"""Sinks write complete records that read back to the same values."""

from __future__ import annotations

import datetime as _dt
import json

import pytest
from pyspark.sql import types as T

from adtide.operators.entities import latest_by_key
from adtide.plans import entities as EN
from adtide.schemas import STREAMS
from adtide.session import read_table
from helpers import norm


def _instant(text):
    return _dt.datetime.fromisoformat(text.replace("Z", "+00:00")) if text else None


def _plain(value, field_type):
    """A collected Spark value in the form of its parsed JSON rendering."""
    if value is None:
        return None
    if isinstance(field_type, T.StructType):
        return {f.name: _plain(value[f.name], f.dataType) for f in field_type.fields}
    if isinstance(field_type, T.ArrayType):
        return [_plain(v, field_type.elementType) for v in value]
    if isinstance(field_type, T.TimestampType):
        return norm(value)
    return value


def _parsed(record: dict, schema) -> dict:
    out = {}
    for f in schema.fields:
        v = record[f.name]
        out[f.name] = norm(_instant(v)) if f.dataType.typeName() == "timestamp" else \
            _parsed_nested(v, f.dataType)
    return out


def _parsed_nested(v, t):
    if v is None:
        return None
    if isinstance(t, T.StructType):
        return _parsed(v, t)
    if isinstance(t, T.ArrayType):
        return [_parsed_nested(x, t.elementType) for x in v]
    return v


def _sorted_rows(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def test_jsonl_reads_back_the_same_rows(spark, sf001, out_root):
    back = EN.sink_jsonl(spark, sf001, out_root=out_root)
    current = latest_by_key(read_table(spark, sf001, "campaigns")).select(*back.columns)
    assert _sorted_rows(back) == _sorted_rows(current)


def test_record_messages_carry_every_field(spark, sf001, out_root):
    lines = [json.loads(r["value"]) for r in EN.sink_record_messages(spark, sf001, out_root=out_root)
             .collect()]
    schema = STREAMS["campaigns"].schema
    current = {r["id"]: r for r in latest_by_key(read_table(spark, sf001, "campaigns")).collect()}
    assert len(lines) == len(current)
    for msg in lines:
        assert msg["type"] == "RECORD" and msg["stream"] == "campaigns"
        assert set(msg["record"]) == {f.name for f in schema.fields}
        row = current[msg["record"]["id"]]
        assert _parsed(msg["record"], schema) == {f.name: _plain(row[f.name], f.dataType)
                                                  for f in schema.fields}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_warehouse_data_column_is_the_record(spark, request, out_root, which):
    folder = request.getfixturevalue(which)
    back = EN.sink_warehouse(spark, folder, out_root=out_root)
    assert back.columns == ["id", "data", "_fetched_at"]
    schema = STREAMS["ads"].schema
    current = {r["id"]: r for r in latest_by_key(read_table(spark, folder, "ads")).collect()}
    got = back.collect()
    assert sorted(r["id"] for r in got) == sorted(current)
    for r in got:
        record = json.loads(r["data"])
        assert set(record) == {f.name for f in schema.fields}
        row = current[r["id"]]
        assert _parsed(record, schema) == {f.name: _plain(row[f.name], f.dataType)
                                           for f in schema.fields}
