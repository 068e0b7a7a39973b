"""Landed responses of the paged series API.

Each row of ``page_bodies`` is one HTTP response to a request for one
series of one entity between two dates (``desde``, ``hasta``, both
inclusive), at an offset with a page size of 1000. A usable body holds
``metadata.resultset.count`` and the detail rows of the first element of
``results``. Only that first element is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.catalog import PAGE_LIMIT
from macroseries.functions.dates import iso_date
from macroseries.functions.responses import (
    first_result_details,
    paged_body_usable,
    parse_paged_body,
    reported_count,
    exploded_checked,
)
from macroseries.schemas import PAGE_REQUEST_KEY
from macroseries.sources.landed import latest_per_request, succeeded

FIRST_PAGE_KEY = ("run_id", "series_id", "entity", "desde", "hasta")


def parsed(bodies: DataFrame) -> DataFrame:
    """Bodies with their decoded response in ``parsed``."""
    return bodies.withColumn("parsed", parse_paged_body(F.col("body")))


def usable_bodies(page_bodies: DataFrame) -> DataFrame:
    """Every status-200 body that parses with the paged shape, retries and
    superseded bodies included."""
    p = parsed(succeeded(page_bodies))
    return p.where(paged_body_usable(F.col("parsed")))


def used_detail_rows(page_bodies: DataFrame) -> DataFrame:
    """Detail rows of the body a load uses for each request: the latest
    status-200 one. If that body does not parse, the job fails at its first
    action, before anything is written."""
    p = parsed(latest_per_request(succeeded(page_bodies), PAGE_REQUEST_KEY))
    flat = exploded_checked(p, paged_body_usable(F.col("parsed")),
                            first_result_details(F.col("parsed")), "page")
    return (flat.select("*", "_element.fecha", "_element.valor").drop("_element")
                .withColumn("fecha", iso_date(F.col("fecha"))))


def latest_usable_bodies(page_bodies: DataFrame, key=PAGE_REQUEST_KEY) -> DataFrame:
    """The latest status-200 body of each request that parses; requests
    without one are absent."""
    return latest_per_request(usable_bodies(page_bodies), key)


def detail_rows(bodies: DataFrame) -> DataFrame:
    """One row per element of ``results[0].detalle`` of parsed bodies, with
    ``fecha`` as a date and ``valor`` as a double (NULL stays NULL). An empty
    ``results`` or ``detalle`` gives no rows."""
    per_body = (bodies.withColumn("reported_count", reported_count(F.col("parsed")))
                      .withColumn("_details", first_result_details(F.col("parsed"))))
    keep = [c for c in per_body.columns if c not in ("body", "parsed", "_details")]
    return (per_body.select(*keep, F.inline("_details"))
                    .withColumn("fecha", iso_date(F.col("fecha"))))


def within_request_dates(rows: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Rows dated inside the request's bounds, both ends inclusive, and on request those without a date."""
    inside = F.col("fecha").between(iso_date(F.col("desde")), iso_date(F.col("hasta")))
    return rows.where(inside | F.col("fecha").isNull() if keep_undated else inside)


def with_series_names(rows: DataFrame, series_ids: DataFrame) -> DataFrame:
    """Attach the catalog name of each ``series_id``. The catalog is a
    fixed-size dimension and is broadcast."""
    return rows.join(F.broadcast(series_ids.select("series_id", "variable")), "series_id")


def paged_series_rows(page_bodies: DataFrame, series_ids: DataFrame) -> DataFrame:
    """Long observation rows of every run: run_id, variable, entity, fecha,
    valor. Repeated dates and rows of overlapping pages are kept."""
    rows = within_request_dates(used_detail_rows(page_bodies))
    return with_series_names(rows, series_ids).select("run_id", "variable", "entity", "fecha",
                                                      "valor")


def decode_paged_json(page_bodies: DataFrame) -> DataFrame:
    """Every usable body flattened to its detail rows and reported count,
    without any filter or deduplication."""
    rows = detail_rows(usable_bodies(page_bodies))
    return rows.select("body_id", "reported_count", "fecha", "valor")


def planned_offsets(count) -> F.Column:
    """Offsets of every page of a request: 0, then steps of the page size
    while below ``count``."""
    return F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)).cast("int"), F.lit(PAGE_LIMIT))


def page_plan(page_bodies: DataFrame) -> DataFrame:
    """Every page to request, from the reported count of each request's
    latest usable first page."""
    first = latest_usable_bodies(page_bodies.where(F.col("page_offset") == 0), FIRST_PAGE_KEY)
    return first.select(
        *FIRST_PAGE_KEY,
        F.explode(planned_offsets(reported_count(F.col("parsed")))).alias("page_offset"),
        F.lit(PAGE_LIMIT).alias("page_limit"))


def short_page_report(page_bodies: DataFrame) -> DataFrame:
    """Pages that returned fewer detail rows than the count promised."""
    latest = latest_usable_bodies(page_bodies)
    expected = F.greatest(
        F.least(F.col("page_limit").cast("long"),
                reported_count(F.col("parsed")) - F.col("page_offset")),
        F.lit(0).cast("long"))
    received = F.coalesce(F.size(first_result_details(F.col("parsed"))), F.lit(0)).cast("long")
    received = F.when(received < 0, F.lit(0).cast("long")).otherwise(received)
    return (latest.select("run_id", "series_id", "entity", "page_offset",
                          expected.alias("expected"), received.alias("received"))
                  .where(F.col("received") < F.col("expected"))
                  .withColumn("missing", F.col("expected") - F.col("received")))


def out_of_window_rows(page_bodies: DataFrame, series_ids: DataFrame) -> DataFrame:
    """Detail rows dated outside their request's bounds."""
    rows = detail_rows(latest_usable_bodies(page_bodies))
    outside = ((F.col("fecha") < iso_date(F.col("desde")))
               | (F.col("fecha") > iso_date(F.col("hasta"))))
    return with_series_names(rows.where(outside), series_ids).select(
        "run_id", "variable", "entity", "fecha", "valor")


def pending_page_requests(entities: DataFrame, windows: DataFrame, series_ids: list[int],
                          page_bodies: DataFrame) -> DataFrame:
    """Page requests that runs still lack a usable response for.

    Each run of ``windows`` (run_id, desde, hasta) needs offset 0 of every series
    for every entity, and the further pages that the reported count of its latest
    usable first page calls for. The series answered for an entity are gathered
    before they are compared, so the needed requests are never shuffled one by one.
    """
    asked = (page_bodies.where(F.col("series_id").isin(series_ids))
             .join(F.broadcast(windows), ["run_id", "desde", "hasta"], "left_semi"))
    usable = usable_bodies(asked).select(*PAGE_REQUEST_KEY)
    answered = (usable.where(F.col("page_offset") == 0).groupBy("run_id", "entity")
                .agg(F.collect_set("series_id").alias("answered")))
    wanted = F.array(*[F.lit(i) for i in series_ids]).cast("array<int>")
    open_series = F.array_except(wanted, F.coalesce("answered", F.array().cast("array<int>")))
    first = (entities.select("entity").crossJoin(F.broadcast(windows)).join(answered, ["run_id", "entity"], "left")
             .select("run_id", F.explode(open_series).alias("series_id"), "entity", "desde", "hasta", F.lit(0).alias("page_offset")))
    further = page_plan(asked).where(F.col("page_offset") > 0).select(*PAGE_REQUEST_KEY)
    return (first.unionByName(further.join(usable, list(PAGE_REQUEST_KEY), "left_anti"))
            .withColumn("page_limit", F.lit(PAGE_LIMIT)))
