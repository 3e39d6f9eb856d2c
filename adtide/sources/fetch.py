"""Fetching API pages in parallel: request rows in, one page row per response out.

Requests are a DataFrame (one row per request chain: an account's listing of a
stream, or one entity's daily report). They are spread over ``partitions`` tasks,
which also caps concurrency against the API; each task follows its chains page by
page with ``mapInArrow``. The transport is built inside the task from a
caller-supplied factory, so credentials never appear in columns or plans.

Fetching is a side effect: store the pages (``api_pages``) before decoding them,
and run the fetch job without speculative execution. Refetched pages are harmless
downstream, where the latest fetch per key wins.
"""

from __future__ import annotations

import datetime as _dt
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.schemas import ENTITY_STREAMS, REPORT_STREAMS
from adtide.session import ship_by_value

# A transport sends one GET and returns (HTTP status, body text).
Transport = Callable[[str, Sequence[tuple[str, str]]], tuple[int, str]]
TransportFactory = Callable[[], Transport]

# Paths of the entity listings below an account's URL; the account itself is the root.
ENTITY_PATHS = {"ad_accounts": "", "campaigns": "/campaigns", "ad_sets": "/ad_sets",
                "ads": "/ads"}
REPORT_PATH = "/aggregate_reports"
# Parameter a follow-up request carries the token in.
TOKEN_PARAM = {**{s: "offset" for s in ENTITY_STREAMS},
               **{s: "continuation_token" for s in REPORT_STREAMS}}

REQUEST_SCHEMA = ("account_id string, stream string, entity_id string, url string, "
                  "params array<struct<name:string,value:string>>")
PAGE_SCHEMA = ("account_id string, stream string, entity_id string, page_no int, "
               "request_token string, body string, fetched_at timestamp, status int, "
               "chain_error string")

RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})


class HttpTransport:
    """GET over HTTPS with a bearer token from ``token_provider`` (called per request)."""

    def __init__(self, token_provider: Callable[[], str], timeout: float = 60.0):
        self.token_provider = token_provider
        self.timeout = timeout

    def __call__(self, url: str, params: Sequence[tuple[str, str]]) -> tuple[int, str]:
        query = urllib.parse.urlencode(list(params), doseq=True)
        req = urllib.request.Request(f"{url}?{query}" if query else url, headers={
            "Authorization": f"Bearer {self.token_provider()}", "Accept": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


class _Number(str):
    """Text of a JSON number literal."""


def next_token(body: str, stream: str) -> str | None:
    """The token continuing a chain, or None when the chain ends.

    Listings use ``next_page``; reports ``next_page`` or else ``continuation_token``.
    A missing, null or empty token, or the number 0, ends the chain; a number is sent
    back as its literal text.
    """
    try:
        doc = json.loads(body, parse_float=_Number, parse_int=_Number)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    tok = doc.get("next_page")
    if tok is None and stream in REPORT_STREAMS:
        tok = doc.get("continuation_token")
    if isinstance(tok, _Number):
        return None if Decimal(tok) == 0 else str(tok)
    if isinstance(tok, str):
        return tok or None
    return None


def _send(transport: Transport, url: str, params: list[tuple[str, str]], retries: int,
          backoff: float) -> tuple[int, str]:
    for attempt in range(retries + 1):
        status, body = transport(url, params)
        if status not in RETRY_STATUSES or attempt == retries:
            return status, body
        time.sleep(min(backoff * (2 ** attempt), 60.0))
    return status, body


def follow_chains(make_transport: TransportFactory, retries: int = 4, backoff: float = 1.0,
                  fail_on_repeat: bool = False):
    """``mapInArrow`` body: follow each request's chain and emit one row per page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = make_transport()
        schema = pa.schema([
            ("account_id", pa.string()), ("stream", pa.string()), ("entity_id", pa.string()),
            ("page_no", pa.int32()), ("request_token", pa.string()), ("body", pa.string()),
            ("fetched_at", pa.timestamp("us", tz="UTC")), ("status", pa.int32()),
            ("chain_error", pa.string())])
        for batch in batches:
            rows = []
            for req in batch.to_pylist():
                base = [(p["name"], p["value"]) for p in (req["params"] or [])]
                token, seen, page_no = None, set(), 0
                while True:
                    params = base + ([(TOKEN_PARAM[req["stream"]], token)] if token else [])
                    status, body = _send(transport, req["url"], params, retries, backoff)
                    nxt = next_token(body, req["stream"]) if 200 <= status < 300 else None
                    error = None
                    if nxt is not None and nxt in seen:
                        if fail_on_repeat:
                            raise RuntimeError(f"token repeated in chain {req['url']}")
                        error, nxt = "repeated_token", None
                    rows.append({"account_id": req["account_id"], "stream": req["stream"],
                                 "entity_id": req["entity_id"], "page_no": page_no,
                                 "request_token": token, "body": body,
                                 "fetched_at": _dt.datetime.now(_dt.timezone.utc),
                                 "status": status, "chain_error": error})
                    if nxt is None:
                        break
                    seen.add(nxt)
                    token, page_no = nxt, page_no + 1
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def fetch_pages(requests: DataFrame, make_transport: TransportFactory, partitions: int,
                retries: int = 4, backoff: float = 1.0, fail_on_repeat: bool = False) -> DataFrame:
    """Follow every request chain on the executors; one row per fetched page."""
    ship_by_value(sys.modules[__name__])
    spread = requests.select(*[c.split()[0] for c in REQUEST_SCHEMA.split(", ")]) \
        .repartition(partitions)
    return spread.mapInArrow(follow_chains(make_transport, retries, backoff, fail_on_repeat),
                             PAGE_SCHEMA)


def entity_requests(accounts: DataFrame, url_template: str,
                    streams: Sequence[str] = ENTITY_STREAMS) -> DataFrame:
    """One listing request per account and entity stream.

    ``url_template`` names the account URL with ``{account_id}``; listing paths are
    appended to it.
    """
    prefix, _, suffix = url_template.partition("{account_id}")
    ids = accounts.select(F.col(accounts.columns[0]).alias("account_id")).distinct()
    per_stream = F.explode(F.array(*[F.struct(F.lit(s).alias("stream"),
                                              F.lit(ENTITY_PATHS[s]).alias("path"))
                                     for s in streams]))
    rows = ids.select("account_id", per_stream.alias("_s"))
    return rows.select(
        "account_id", F.col("_s.stream").alias("stream"),
        F.lit(None).cast("string").alias("entity_id"),
        F.concat(F.lit(prefix), F.col("account_id"), F.lit(suffix), F.col("_s.path")).alias("url"),
        F.array().cast("array<struct<name:string,value:string>>").alias("params"))


def report_request_params(requests: DataFrame) -> DataFrame:
    """Report request rows (see ``report_requests``) as URL parameter lists.

    The parameters are sent on every page: entity type, id type, the id, the range,
    the granularity and one ``fields`` parameter per metric name.
    """
    def p(name: str, value) -> object:
        return F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))

    fixed = F.array(p("entity_type", F.col("entity_type")),
                    p("entity_ids_type", F.col("entity_ids_type")),
                    p("entity_ids", F.col("entity_id")),
                    p("report_start", F.col("report_start")),
                    p("report_end", F.col("report_end")),
                    p("granularity", F.col("granularity")))
    fields = F.transform(F.col("fields"), lambda f: F.struct(F.lit("fields").alias("name"),
                                                             f.alias("value")))
    return requests.withColumn("params", F.concat(fixed, fields))


def report_requests_for(requests: DataFrame, url_template: str) -> DataFrame:
    """Fetch requests of report request rows, against each row's account URL."""
    prefix, _, suffix = url_template.partition("{account_id}")
    stream = F.when(F.col("entity_type") == "AD", F.lit("ads_daily_report")) \
        .otherwise(F.lit("campaign_daily_report"))
    with_params = report_request_params(requests)
    return with_params.select(
        "account_id", stream.alias("stream"), "entity_id",
        F.concat(F.lit(prefix), F.col("account_id"), F.lit(suffix), F.lit(REPORT_PATH)).alias("url"),
        "params")
