"""Stored API pages: record extraction, typed decoding and page-level checks.

``api_pages`` holds one row per HTTP response. :func:`page_records` parses each body once and
gives a row per record, with all that is to know about its page: whether it is readable, and
the token that leads to the next one. Everything else works on those rows: records are typed
member by member (see :mod:`adtide.functions.variant`), and rejected pages and open request
chains are read off them. This is a narrow, per-row transformation with no shuffle, so it
scales with the number of pages and stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions import variant as V
from adtide.schemas import REPORT_STREAMS, STREAMS, plain
from adtide.session import use_json_rules
from adtide.vocab import METRIC_NAMES

PAGE_COLUMNS = ("account_id", "stream", "entity_id", "page_no", "request_token", "body",
                "fetched_at")
LINEAGE = ("_account_id", "_fetched_at", "_page_no", "_pos")


def spread(pages: DataFrame) -> DataFrame:
    """Pages spread over at least the cluster's parallelism.

    Parsing and typing bodies is the costly step and has no shuffle of its own; a few
    large files of pages would otherwise be decoded by a few tasks. Inputs that
    already have enough splits are left as they are.
    """
    if pages.isStreaming:
        return pages
    want = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < want:
        return pages.repartition(want)
    return pages


def record_array(doc: Column, stream: str) -> Column:
    """The records of a parsed body at the stream's record path, as ``array<variant>``.

    Account bodies hold one record as the root object or several as a root array;
    listings and reports hold them in an array member. Null when the path is missing.
    """
    at = STREAMS[stream].records_at
    if at is None:
        root = V.kind(doc)
        return F.when(root == "array", V.elements(doc)).when(root == "object", F.array(doc))
    return F.try_variant_get(doc, f"$.{at}", "array<variant>")


def _records_expr(stream_col: Column, doc: Column) -> Column:
    """Record array for whichever stream a page belongs to."""
    out = F.lit(None).cast("array<variant>")
    for name in STREAMS:
        out = F.when(stream_col == name, record_array(doc, name)).otherwise(out)
    return out


def _next_token(stream: Column, doc: Column) -> Column:
    """The token that continues a page's request chain; null when it ends there.

    Listings carry it in ``next_page``; reports in ``next_page`` or else ``continuation_token``.
    A null, absent or empty token, or the number 0, ends the chain. Numbers keep their text.
    """
    nxt = V.member(doc, "next_page")
    other = stream.isin(*REPORT_STREAMS) & F.coalesce(V.kind(nxt) == "null", F.lit(True))
    token = F.when(other, V.member(doc, "continuation_token")).otherwise(nxt)
    k = V.kind(token)
    return (F.when((k == "string") & (V.as_text(token) != ""), V.as_text(token))
            .when(k.isin("integer", "number") & ~F.coalesce(V.exact_decimal(token) == 0, F.lit(False)),
                  V.json_text(token)))


def page_records(pages: DataFrame, streams: Sequence[str] | None = None) -> DataFrame:
    """Every page (optionally of some streams), parsed once: a row per record, or one without.

    Columns: those of the page but its body, ``body_ok`` (valid JSON), ``has_path`` (its record
    array is there), ``next_token``, ``body`` (only of pages that lack either), ``_pos`` (0-based)
    and the record ``_rec`` as a variant. A page without records has one row with null ``_pos``.
    """
    use_json_rules(pages.sparkSession)
    if streams is not None:
        pages = pages.where(F.col("stream").isin(*streams))
    stream, doc = F.col("stream"), F.col("_doc")
    parsed = spread(pages).withColumn("_doc", V.parse_body(F.col("body"))).withColumn(
        "_records", _records_expr(stream, doc))
    return parsed.select(
        "account_id", "stream", "entity_id", "page_no", "request_token", "fetched_at",
        doc.isNotNull().alias("body_ok"), F.col("_records").isNotNull().alias("has_path"),
        _next_token(stream, doc).alias("next_token"),
        F.when(F.col("_records").isNull(), F.col("body")).alias("body"),
        F.posexplode_outer("_records").alias("_pos", "_rec"))


def only_pages(records: DataFrame) -> DataFrame:
    """One row per page from :func:`page_records`."""
    return records.where(F.coalesce("_pos", F.lit(0)) == 0)


def extract_records(pages: DataFrame) -> DataFrame:
    """Every record of every readable page at its record path, as JSON text with lineage."""
    return page_records(pages).where("_pos is not null").select(
        "account_id", "stream", "entity_id", "page_no", "fetched_at", F.col("_pos").alias("pos"),
        V.json_text(F.col("_rec")).alias("record"))


def _stage_members(recs: DataFrame, stream: str) -> tuple[DataFrame, dict[str, str]]:
    """Materialise each top-level member variant and its JSON kind as columns once."""
    fields = STREAMS[stream].schema.fieldNames()
    names = {f: f"_m{i}" for i, f in enumerate(fields)}
    staged = recs.withColumn("_members", F.try_variant_get(F.col("_rec"), "$", V.object_type(fields)))
    staged = staged.select(*recs.columns, (~V.is_object(F.col("_members"))).alias("_not_object"),
                           *[F.col("_members")[f].alias(n) for f, n in names.items()])
    if "stats" in names:  # its kind is told by its entries, which are read anyway
        staged = staged.withColumn("_entries", _stat_entries(F.col(names["stats"])))
    return staged.select("*", *[_stats_kind(F.col(n)).alias(f"{n}k") if f == "stats"
                                else V.kind(F.col(n)).alias(f"{n}k") for f, n in names.items()]), names


def _stat_entries(stats: Column) -> Column:
    """Whether each stats entry is an object, and its two members; null when not an array."""
    whole = F.try_variant_get(stats, "$", f"array<{V.object_type(['field_type', 'field_value'])}>")
    each = F.transform(V.elements(stats), lambda e: F.struct(
        (V.kind(e) == "object").alias("object"), V.member(e, "field_type").alias("ft"),
        V.member(e, "field_value").alias("fv")))
    # Reading all entries at once fails if one is no object.
    return F.coalesce(F.transform(whole, lambda s: F.struct(
        V.is_object(s).alias("object"), s["field_type"].alias("ft"), s["field_value"].alias("fv"))), each)


def _stats_kind(stats: Column) -> Column:
    return F.when(F.col("_entries").isNotNull(), F.lit("array")).otherwise(V.kind(stats))


def _reason_array(pairs: list[tuple[str, Column]]) -> Column:
    """Sorted, distinct reason codes whose condition holds."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in pairs]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))


def typed_stats(entries: Column) -> Column:
    """Each stats entry typed once: kinds of its members, and their values.

    Built as nested transforms so every variant function runs once per entry; the
    checks then read plain struct fields.
    """
    kinds = F.transform(entries, lambda s: F.struct(
        s["object"].alias("object"), s["ft"].alias("ft"), V.kind(s["ft"]).alias("ftk"),
        s["fv"].alias("fv"), V.kind(s["fv"]).alias("fvk")))
    return F.transform(kinds, lambda s: F.struct(
        s["object"].alias("object"), s["ftk"].alias("ftk"), s["fvk"].alias("fvk"),
        F.when(s["ftk"] == "string", V.as_text(s["ft"])).alias("field_type"),
        F.when(s["fvk"].isin("integer", "number"), V.exact_decimal(s["fv"]))
         .alias("field_value")))


def _stats_checks(info: Column, stats_kind: Column) -> dict[str, Column]:
    """Reason flags of a report row's stats from its typed entries."""
    def any_stat(pred) -> Column:
        return (stats_kind == "array") & F.coalesce(F.exists(info, pred), F.lit(False))

    known = F.array(*[F.lit(m) for m in METRIC_NAMES])
    return {
        "missing_required": any_stat(lambda s: s["object"] & (s["ftk"].isNull() | s["fvk"].isNull())),
        "unknown_field_type": any_stat(lambda s: s["ftk"].isNotNull() & ~F.coalesce(
            F.array_contains(known, s["field_type"]), F.lit(False))),
        "overflow": any_stat(lambda s: s["fvk"].isin("integer", "number")
                             & s["field_value"].isNull()),
        "wrong_stat": any_stat(lambda s: ~s["object"]
                               | s["ftk"].isin("integer", "number", "boolean", "object", "array")
                               | s["fvk"].isin("string", "boolean", "object", "array")),
    }


def decode_records(pages: DataFrame, stream: str) -> DataFrame:
    """Typed records of one stream, straight from its pages (see :func:`typed_records`)."""
    return typed_records(page_records(pages, (stream,)), stream)


def typed_records(records: DataFrame, stream: str) -> DataFrame:
    """Typed records of one stream with lineage, reason codes and the text of rejected ones.

    Columns: the stream's declared columns (free-form members as JSON text), then
    ``_account_id``, ``_fetched_at``, ``_page_no``, ``_pos``, ``_entity_id`` (the page's
    request entity), ``_reasons`` (sorted codes, empty when the record is accepted) and
    ``_record`` (the JSON text of a rejected record).
    """
    st = STREAMS[stream]
    staged, names = _stage_members(records.where((F.col("stream") == stream) & F.col("_pos").isNotNull()), stream)
    if st.is_report:
        staged = staged.withColumn("_stats", typed_stats(F.col("_entries")))
    not_object = F.col("_not_object")
    typed_cols, wrong, bad_dt = [], [], []
    for f in st.schema.fields:
        m, k = F.col(names[f.name]), F.col(f"{names[f.name]}k")
        if st.is_report and f.name == "stats":
            typed_cols.append(F.when(k == "array", F.transform(F.col("_stats"), lambda s: F.struct(
                s["field_type"].alias("field_type"), s["field_value"].alias("field_value"))))
                .alias("stats"))
            continue
        typed_cols.append(V.typed(m, f.dataType, k).alias(f.name))
        if not (st.is_report and f.name == "stats"):
            wrong.append(V.wrong_type(m, f.dataType, k))
        bad_dt.append(V.bad_datetime(m, f.dataType, k))
    if st.is_report:
        sk = F.col(f"{names['stats']}k")
        stats = _stats_checks(F.col("_stats"), sk)
        key_k = F.col(f"{names['entity_id']}k")
        required = [F.col(f"{names[n]}k").isNull()
                    for n in ("entity_id", "start_time", "end_time", "stats")]
        pairs = [
            ("missing_required", not_object | _or(required) | stats["missing_required"]),
            ("null_key", key_k == "null"),
            ("null_stats", sk == "null"),
            ("unknown_field_type", stats["unknown_field_type"]),
            ("overflow", stats["overflow"]),
            ("invalid_datetime", _or(bad_dt)),
            ("wrong_type", not_object | _or(wrong) | ((sk != "null") & (sk != "array"))
             | stats["wrong_stat"]),
        ]
    else:
        key_k = F.col(f"{names['id']}k")
        pairs = [
            ("missing_required", not_object | key_k.isNull()),
            ("null_key", key_k == "null"),
            ("invalid_datetime", _or(bad_dt)),
            ("wrong_type", not_object | _or(wrong)),
        ]
    typed = staged.select(
        *typed_cols,
        F.col("account_id").alias("_account_id"), F.col("fetched_at").alias("_fetched_at"),
        F.col("page_no").alias("_page_no"), F.col("_pos"),
        F.col("entity_id").alias("_entity_id"), _reason_array(pairs).alias("_reasons"), "_rec")
    return typed.withColumn("_record", F.when(F.size("_reasons") > 0, V.json_text(F.col("_rec")))).drop("_rec")


def _or(cols: list[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(c, F.lit(False))
    return out


def scan_stream(pages: DataFrame, stream: str) -> DataFrame:
    """Every record of a stream as a typed row with lineage; no validation or dedupe."""
    st = STREAMS[stream]
    decoded = decode_records(pages, stream)
    return decoded.select(*[f.name for f in st.schema.fields], *LINEAGE)


def rejected_pages(records: DataFrame) -> DataFrame:
    """Pages rejected whole: ``unreadable_body`` or ``missing_path``, with the body text."""
    reason = F.when(~F.col("body_ok"), F.lit("unreadable_body")).otherwise(F.lit("missing_path"))
    return records.where(~F.col("has_path")).select(
        "stream", "account_id", "entity_id", "fetched_at", "page_no",
        F.lit(None).cast("int").alias("pos"), F.array(reason).alias("reasons"),
        F.col("body").alias("text"))


def rejected_records(typed: DataFrame, stream: str) -> DataFrame:
    """Typed records of one stream rejected by validation, with reasons and the record text."""
    return typed.where(F.size("_reasons") > 0).select(
        F.lit(stream).alias("stream"), F.col("_account_id").alias("account_id"),
        F.col("_entity_id").alias("entity_id"), F.col("_fetched_at").alias("fetched_at"),
        F.col("_page_no").alias("page_no"), F.col("_pos").alias("pos"),
        F.col("_reasons").alias("reasons"), F.col("_record").alias("text"))


def stored_columns(stream: str) -> list[str]:
    return [f.name for f in plain(STREAMS[stream].schema).fields]


def is_report(stream: str) -> bool:
    return stream in REPORT_STREAMS
