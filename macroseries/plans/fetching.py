"""The loader's whole run: fetch both services, store what is new, and report."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from macroseries.operators import store
from macroseries.operators.store import ObservationStore
from macroseries.plans.loads import stored_rows_report
from macroseries.sources import batch as batches
from macroseries.sources import fetch
from macroseries.sources.catalog_table import catalog_series, paged_series_ids


@dataclass(frozen=True)
class Services:
    """Where both services are, and how to reach them.

    ``prepare_pages`` and ``prepare_quotes`` may add columns that the transport
    reads to the request tables.
    """

    page_url: str
    quote_url: str
    transport: Callable = fetch.HttpTransport()
    max_attempts: int = 3
    retry_wait: float = fetch.RETRY_WAIT
    prepare_pages: Callable[[DataFrame], DataFrame] = lambda requests: requests
    prepare_quotes: Callable[[DataFrame], DataFrame] = lambda requests: requests

    def fetch_pages(self, spark: SparkSession, series_catalog: DataFrame, entities: DataFrame, run: Row | None, landing: str) -> DataFrame:
        """Land every page of every paged series of ``entities`` for a run, or for the run that each entity names."""
        ids = [r["series_id"] for r in paged_series_ids(series_catalog).orderBy("series_id").collect()]  # the catalog is small
        requests = fetch.paged_first_requests(ids, entities, run, self.page_url)
        return fetch.fetch_paged_series(spark, requests, self.transport, landing, self.page_url, self.max_attempts,
                                        prepare=self.prepare_pages, retry_wait=self.retry_wait)

    def fetch_quotes(self, spark: SparkSession, entities: DataFrame, run: Row | None, landing: str) -> DataFrame:
        """Land the quote feed of each of ``entities`` for a run, or for the run that each entity names."""
        return fetch.fetch_quote_feed(spark, fetch.quote_requests(entities, run, self.quote_url), self.transport, landing,
                                      self.max_attempts, prepare=self.prepare_quotes, retry_wait=self.retry_wait)


def fetch_and_load(spark: SparkSession, table: ObservationStore, series_catalog: DataFrame, entities: DataFrame,
                   run: Row | None, services: Services, landing: str) -> DataFrame:
    """Fetch every catalog series of every entity for ``run`` (run_id, as_of, days), then append what is not stored yet.

    Without ``run``, each entity row names its own run in these columns, and the runs
    are stored as if one after another.

    All fetching ends before anything is stored: a request without a usable
    response raises ``UnansweredRequests``, and the table stays as it was. The raw
    responses stay in the new folder ``landing``. Returns, per catalog series, the
    rows fetched, those appended, and all that are stored afterwards.
    """
    pages = services.fetch_pages(spark, series_catalog, entities, run, f"{landing}/page_bodies")
    quotes = services.fetch_quotes(spark, entities, run, f"{landing}/quote_bodies")
    clocks = store.checkpointed(fetch.with_run(entities, run).select("run_id", "as_of", "days").distinct())
    batch = batches.stamped_batch(pages, quotes, clocks, paged_series_ids(series_catalog))
    loaded = store.append_unseen(spark, table, batch, source="run_id")
    count = lambda rows, name: rows.groupBy("variable").agg(F.count(F.lit(1)).alias(name))
    report = stored_rows_report(spark, table, catalog_series(series_catalog))
    return (report.join(count(loaded.batch, "fetched_rows"), "variable", "left").join(count(loaded.rows, "appended_rows"), "variable", "left")
            .fillna(0).select("variable", "fetched_rows", "appended_rows", "stored_rows"))
