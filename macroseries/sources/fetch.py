"""Fetching the two APIs and landing every raw response.

A fetch is a Spark job over a table of requests: ``mapInPandas`` calls a
transport for each request of its partition and emits one row per HTTP
response, retries included, with the request, fetch time, status and body.
The rows are written to a landing folder at once and every later step reads
the landed copy, so a task Spark re-runs, or a plan it re-evaluates, never
asks the API again for an answer that may have changed in between.

Paging takes two passes, because only a first page reveals the count: pass
0 fetches offset 0 of every request; pass 1 fetches the further pages the
landed first pages call for (``paged.page_plan``). Each fetch needs a landing
folder of its own; responses landed earlier are never replaced.

The number of fetch partitions bounds how many requests run at once against
the API. The transport is any picklable callable
``(request: dict, attempt: int) -> (status, body)``, or None when no response
will come; ``HttpTransport`` uses the standard library with TLS verification on.
"""

from __future__ import annotations

import json
import ssl
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macroseries.catalog import PAGE_LIMIT
from macroseries.functions.dates import iso_text, lookback_start_date
from macroseries.functions.responses import reported_count
from macroseries.schemas import PAGE_BODIES, PAGE_REQUEST_KEY, QUOTE_BODIES, QUOTE_REQUEST_KEY
from macroseries.session import ship_package
from macroseries.sources import paged, quotes

# Status recorded when no HTTP answer arrived (timeout, refused connection).
NO_RESPONSE_STATUS = 599
# Seconds before the first retry of a request that the server could not answer.
RETRY_WAIT = 1.0

PAGE_REQUEST_COLUMNS = ("run_id", "series_id", "entity", "desde", "hasta", "page_offset",
                        "page_limit")
QUOTE_REQUEST_COLUMNS = ("run_id", "entity")


@dataclass(frozen=True)
class HttpTransport:
    """GET ``request['url']`` with ``request['query']`` appended; verifies
    TLS, optionally against a CA bundle."""

    timeout: float = 10.0
    ca_bundle: str | None = None

    def __call__(self, request: dict, attempt: int) -> tuple[int, str | None]:
        url = request["url"]
        if request.get("query"):
            url = f"{url}?{request['query']}"
        context = ssl.create_default_context(cafile=self.ca_bundle)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout, context=context) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError) as error:
            return NO_RESPONSE_STATUS, str(error)


def paged_text_usable(body: str | None) -> bool:
    """Whether a paged response body parses with ``results`` and a count, which
    tells the further pages."""
    try:
        data = json.loads(body) if body is not None else None
        return data["results"] is not None and isinstance(data["metadata"]["resultset"]["count"], int)
    except (ValueError, TypeError, KeyError):
        return False


def quote_text_usable(body: str | None) -> bool:
    """Whether a quote feed body parses as a JSON array."""
    try:
        return isinstance(json.loads(body), list) if body is not None else False
    except ValueError:
        return False


def _landed_schema(request_columns, landing_schema):
    names = [*request_columns, "fetched_at", "http_status", "body", "attempt"]
    fields = {f.name: f for f in landing_schema.fields}
    return T.StructType([fields[n] if n in fields else T.StructField(n, T.IntegerType())
                         for n in names])


def fetch_responses(requests: DataFrame, request_columns, landing_schema, transport: Callable,
                    usable: Callable[[str | None], bool], max_attempts: int = 3,
                    partitions: int | None = None, retry_wait: float = RETRY_WAIT) -> DataFrame:
    """One row per HTTP response to each request, retries included.

    A request is retried, within its task, until a status-200 usable body
    arrives, ``max_attempts`` responses have landed or the transport gives none. After an answer that
    says the server is busy or out of order, the retry waits ``retry_wait``
    seconds, and twice as long each further time.
    """
    schema = _landed_schema(request_columns, landing_schema)
    columns = schema.fieldNames()

    def fetch(batches):
        for pdf in batches:
            landed = []
            for request in pdf.to_dict("records"):
                for attempt in range(max_attempts):
                    response = transport(request, attempt)
                    if response is None:
                        break
                    status, body = response
                    stamp = datetime.now(timezone.utc).replace(tzinfo=None)
                    landed.append({**{c: request[c] for c in request_columns},
                                   "fetched_at": stamp, "http_status": int(status), "body": body,
                                   "attempt": attempt})
                    if status == 200 and usable(body):
                        break
                    if attempt + 1 < max_attempts and (status == 429 or status >= 500):
                        time.sleep(retry_wait * 2 ** attempt)
            yield pd.DataFrame.from_records(landed, columns=columns)

    ship_package(requests.sparkSession)
    # A request table is small, so Spark alone would send all requests from one task.
    spread = partitions or 4 * requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(spread).mapInPandas(fetch, schema)


def _with_body_ids(landed: DataFrame, request_columns, tag: str) -> DataFrame:
    """A stable 64-bit id per response: a hash of the request and attempt,
    the same when Spark re-runs the task."""
    key = [F.col(c) for c in request_columns] + [F.col("attempt"), F.lit(tag)]
    return landed.withColumn("body_id", F.xxhash64(*key))


def with_run(entities: DataFrame, run: Row | None) -> DataFrame:
    """``entities`` with the run_id, as_of and days of the run that fetches them.

    Without ``run``, the rows have these columns already: each loader's run fetches
    entities of its own, and all runs are fetched together.
    """
    if run is None:
        return entities
    return entities.select("entity", F.lit(run["run_id"]).cast("long").alias("run_id"),
                           F.lit(run["as_of"]).cast("timestamp_ntz").alias("as_of"), F.lit(run["days"]).alias("days"))


def paged_first_requests(series_ids: list[int], entities: DataFrame, run: Row | None,
                         base_url: str) -> DataFrame:
    """Offset 0 of every paged series for every entity over its run's lookback.

    ``series_ids`` is the fixed-size catalog; each entity row is expanded to
    one request per series. For ``run`` see ``with_run``.
    """
    requests = with_run(entities, run).select(
        "run_id", F.explode(F.array(*[F.lit(i) for i in series_ids])).alias("series_id"), "entity",
        iso_text(lookback_start_date(F.col("as_of"), F.col("days"))).alias("desde"),
        iso_text(F.to_date("as_of")).alias("hasta"),
        F.lit(0).alias("page_offset"), F.lit(PAGE_LIMIT).alias("page_limit"))
    return with_page_urls(requests, base_url)


def with_page_urls(requests: DataFrame, base_url: str) -> DataFrame:
    """Add the URL and query string of each page request."""
    return requests.withColumn("url", F.format_string(f"{base_url.rstrip('/')}/monetarias/%d",
                                                      F.col("series_id"))) \
        .withColumn("query", F.format_string("desde=%s&hasta=%s&offset=%d&limit=%d", "desde",
                                             "hasta", "page_offset", "page_limit"))


def _land(df: DataFrame, path: str, schema) -> DataFrame:
    df.select(*schema.fieldNames()).write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


class UnansweredRequests(RuntimeError):
    """Requests without a usable response; what arrived has been landed."""


def require_answers(requests: DataFrame, usable: DataFrame, key) -> None:
    """Raise ``UnansweredRequests`` if one of ``requests`` has no ``usable`` response."""
    key = list(key)
    missing = requests.select(key).distinct().join(usable.select(key), key, "left_anti").count()
    if missing:
        raise UnansweredRequests(f"{missing} requests have no usable response")


def fetch_paged_series(spark: SparkSession, first_requests: DataFrame, transport: Callable,
                       landing: str, base_url: str, max_attempts: int = 3,
                       partitions: int | None = None,
                       prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
                       allow_unanswered: bool = False, retry_wait: float = RETRY_WAIT) -> DataFrame:
    """Fetch every page of every request and land the raw responses.

    ``landing`` is a new folder. ``prepare`` may add columns the transport reads
    to each request table before it is fetched. Returns the landed responses of
    both passes. Raises ``UnansweredRequests`` after landing them if a page has
    no usable response, unless ``allow_unanswered``.
    """
    def run_pass(requests: DataFrame, number: int) -> DataFrame:
        responses = fetch_responses(prepare(requests), PAGE_REQUEST_COLUMNS, PAGE_BODIES,
                                    transport, paged_text_usable, max_attempts, partitions, retry_wait)
        return _land(_with_body_ids(responses, PAGE_REQUEST_COLUMNS, "page"),
                     f"{landing}/pass={number}", PAGE_BODIES)

    first = run_pass(first_requests, 0)
    further = paged.page_plan(first).where(F.col("page_offset") > 0)
    run_pass(with_page_urls(further, base_url), 1)
    landed = spark.read.schema(PAGE_BODIES).parquet(f"{landing}/pass=0", f"{landing}/pass=1")
    if not allow_unanswered:
        counted = paged.usable_bodies(landed).where(reported_count(F.col("parsed")).isNotNull())
        asked = first_requests.select(*PAGE_REQUEST_KEY).unionByName(further.select(*PAGE_REQUEST_KEY))
        require_answers(asked, counted, PAGE_REQUEST_KEY)
    return landed


def quote_requests(entities: DataFrame, run: Row | None, url: str) -> DataFrame:
    """One quote feed request per entity for its run; for ``run`` see ``with_run``."""
    return with_run(entities, run).select("run_id", "entity", F.lit(url).alias("url"), F.lit(None).cast("string").alias("query"))


def fetch_quote_feed(spark: SparkSession, requests: DataFrame, transport: Callable, landing: str,
                     max_attempts: int = 3, partitions: int | None = None,
                     prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
                     allow_unanswered: bool = False, retry_wait: float = RETRY_WAIT) -> DataFrame:
    """Fetch each entity's quote feed once for a run and land the responses.

    ``landing`` is a new folder. Raises ``UnansweredRequests`` after landing them
    if a feed has no usable response, unless ``allow_unanswered``.
    """
    responses = fetch_responses(prepare(requests), QUOTE_REQUEST_COLUMNS, QUOTE_BODIES, transport,
                                quote_text_usable, max_attempts, partitions, retry_wait)
    landed = _land(_with_body_ids(responses, QUOTE_REQUEST_COLUMNS, "quote"), landing, QUOTE_BODIES)
    if not allow_unanswered:
        require_answers(requests, quotes.usable_bodies(landed), QUOTE_REQUEST_KEY)
    return landed
