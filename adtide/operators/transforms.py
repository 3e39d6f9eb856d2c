"""Per-stream record transforms: field selection, stream maps and the record hook."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _resolve(schema: T.StructType, path: list[str]) -> None:
    t: T.DataType = schema
    for part in path:
        if not isinstance(t, T.StructType) or part not in t.fieldNames():
            raise ValueError(f"no declared field {'.'.join(path)!r}")
        t = t[part].dataType


def _pick(col: Column, t: T.DataType, members: list[list[str]]) -> Column:
    """``col`` reduced to the named nested members (null when ``col`` is null)."""
    if any(not m for m in members):
        return col
    assert isinstance(t, T.StructType)
    order: list[str] = []
    groups: dict[str, list[list[str]]] = {}
    for m in members:
        if m[0] not in groups:
            order.append(m[0])
            groups[m[0]] = []
        groups[m[0]].append(m[1:])
    inner = [_pick(col[name], t[name].dataType, groups[name]).alias(name) for name in order]
    return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*inner))


def select_catalog(df: DataFrame, fields: Sequence[str], key: Sequence[str] = ("id",)) -> DataFrame:
    """Keep the chosen fields (dotted paths for nested members); key columns always stay first.

    A dotted path keeps its parent struct with only the named members. Naming a field
    that is not declared is an error.
    """
    paths = [f.split(".") for f in fields]
    for p in paths:
        _resolve(df.schema, p)
    order: list[str] = [k for k in key]
    groups: dict[str, list[list[str]]] = {k: [[]] for k in key}
    for p in paths:
        if p[0] not in groups:
            order.append(p[0])
            groups[p[0]] = []
        groups[p[0]].append(p[1:])
    return df.select(*[_pick(F.col(c), df.schema[c].dataType, groups[c]).alias(c) for c in order])


def stream_map(df: DataFrame, where: str | None = None, rename: Mapping[str, str] | None = None,
               drop: Sequence[str] = (), mask: Sequence[str] = (),
               add: Mapping[str, str] | None = None) -> DataFrame:
    """Apply a stream map: filter rows, rename, drop, hash-mask and add fields.

    ``where`` and the ``add`` expressions are Spark SQL over the input columns. Masked
    fields become the lower-case hex SHA-256 digest of their UTF-8 text (null stays
    null). Remaining columns keep their order; added columns go last.
    """
    rename = dict(rename or {})
    out = df.where(F.expr(where)) if where else df
    added = {name: F.expr(sql) for name, sql in (add or {}).items()}
    cols = []
    for c in df.columns:
        if c in drop:
            continue
        value = F.sha2(F.col(c).cast("string"), 256) if c in mask else F.col(c)
        cols.append(value.alias(rename.get(c, c)))
    cols += [e.alias(n) for n, e in added.items()]
    return out.select(*cols)


RecordHook = Callable[[dict], "dict | None"]


def post_process(df: DataFrame, hook: Callable[[DataFrame], DataFrame] | None = None,
                 record_hook: RecordHook | None = None) -> DataFrame:
    """Run the per-record hook over a stream; without one every record passes unchanged.

    ``hook`` is a DataFrame transform (stays in the JVM). ``record_hook`` is a Python
    function from a record dict to a changed dict or None (drop); it runs on Arrow
    batches inside the tasks, keeping the stream's schema.
    """
    out = df.transform(hook) if hook is not None else df
    if record_hook is None:
        return out
    schema = out.schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [r for r in (record_hook(rec) for rec in batch.to_pylist()) if r is not None]
            yield pa.RecordBatch.from_pylist(kept, schema=batch.schema)

    return out.mapInArrow(apply, schema)
