"""Number literals of report metric values, exactly as written in a page body.

Spark's JSON readers hand numbers over as decimals or doubles, which loses the
literal spelling (``1e25`` comes back as ``1.0E25``). Listing the literals is the one
place that needs the text itself, so each Arrow batch of bodies is scanned by
Python's JSON decoder with number hooks that keep the literal text. Only bodies that
Spark already accepted as valid JSON are passed in, and the decimal value is then
computed on the JVM from the text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa

LITERAL_SCHEMA = ("account_id string, stream string, fetched_at timestamp, page_no int, "
                  "row_pos int, stat_pos int, field_type string, value_text string")

_PAGE_FIELDS = ("account_id", "stream", "fetched_at", "page_no")
_FIELDS = (*_PAGE_FIELDS, "row_pos", "stat_pos", "field_type", "value_text")

# Literals after which a result batch is handed on; the page that reaches it is finished first.
BATCH_LITERALS = 10_000


class _Number(str):
    """Text of a JSON number literal, told apart from JSON strings."""


def _decode(body: str):
    return json.loads(body, parse_float=_Number, parse_int=_Number)


def stat_literals(body: str) -> list[tuple[int, int, str | None, str]]:
    """(row_pos, stat_pos, field_type, literal) for each numeric ``field_value`` in a body."""
    try:
        doc = _decode(body)
    except ValueError:
        return []
    rows = doc.get("rows") if isinstance(doc, dict) else None
    if not isinstance(rows, list):
        return []
    out = []
    for row_pos, row in enumerate(rows):
        stats = row.get("stats") if isinstance(row, dict) else None
        if not isinstance(stats, list):
            continue
        for stat_pos, stat in enumerate(stats):
            if not isinstance(stat, dict):
                continue
            value = stat.get("field_value")
            if isinstance(value, _Number):
                ft = stat.get("field_type")
                ft = ft if isinstance(ft, str) and not isinstance(ft, _Number) else None
                # Half of an escaped pair names no character and can't be stored as text.
                ft = ft and ft.encode("utf-8", "replace").decode()
                out.append((row_pos, stat_pos, ft, str(value)))
    return out


def literal_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: page batches in, one row per numeric stats entry out."""
    schema = pa.schema([
        ("account_id", pa.string()), ("stream", pa.string()),
        ("fetched_at", pa.timestamp("us", tz="UTC")), ("page_no", pa.int32()),
        ("row_pos", pa.int32()), ("stat_pos", pa.int32()), ("field_type", pa.string()),
        ("value_text", pa.string()),
    ])
    out: dict[str, list] = {f: [] for f in _FIELDS}
    for batch in batches:
        for i, body in enumerate(batch.column("body")):
            # One page at a time: thousands of them decoded at once fill a worker's memory.
            found = stat_literals(body.as_py()) if body.is_valid else []
            for f in _PAGE_FIELDS:
                out[f] += [batch.column(f)[i].as_py()] * len(found)
            for f, values in zip(_FIELDS[len(_PAGE_FIELDS):], zip(*found)):
                out[f] += values
            if len(out["value_text"]) >= BATCH_LITERALS:
                yield pa.RecordBatch.from_pydict(out, schema=schema)
                out = {f: [] for f in _FIELDS}
    yield pa.RecordBatch.from_pydict(out, schema=schema)
