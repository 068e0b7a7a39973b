"""Fetch jobs with a made-up API: paging, retries and landing.

The responses below are invented for the test; no network is used.
"""

import json
import sys
from datetime import datetime

import pytest
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql import functions as F

from macroseries.operators.store import ObservationStore, init_observation_table
from macroseries.plans import fetching
from macroseries.sources import fetch
from tests.builders import catalog, observations

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE = "https://api.invalid"
RUN = Row(run_id=7, as_of=datetime(2024, 3, 1, 10, 0), days=45)


def fake_api(request, attempt):
    """Series 4 has 2500 rows over three pages; its first attempt at offset
    1000 fails with 503, and the first attempt at offset 2000 is cut short."""
    if request["url"].endswith("/quotes"):
        return 200, json.dumps([{"date": "2024-02-01", "source": "Blue", "value_sell": 1.0}])
    query = dict(part.split("=") for part in request["query"].split("&"))
    offset = int(query["offset"])
    if offset == 1000 and attempt == 0:
        return 503, '{"status":503}'
    body = json.dumps({"metadata": {"resultset": {"count": 2500}},
                       "results": [{"detalle": [{"fecha": query["hasta"], "valor": offset}]}]})
    if offset == 2000 and attempt == 0:
        return 200, body[:30]
    return 200, body


def test_paged_fetch_follows_count_and_retries(spark, tmp_path):
    entities = spark.createDataFrame([("E1",)], "entity string")
    requests = fetch.paged_first_requests([4], entities, RUN, BASE)
    first = requests.first()
    assert (first.desde, first.hasta, first.url) == ("2024-01-16", "2024-03-01", f"{BASE}/monetarias/4")
    landed = fetch.fetch_paged_series(spark, requests, fake_api, str(tmp_path / "landing"), BASE,
                                      partitions=2)
    got = sorted((r.page_offset, r.http_status, r.body is not None and r.body.endswith("}]}")
                  ) for r in landed.collect())
    assert got == [(0, 200, True), (1000, 200, True), (1000, 503, False),
                   (2000, 200, False), (2000, 200, True)]
    assert landed.select("body_id").distinct().count() == 5


def test_quote_fetch_lands_one_feed_per_entity(spark, tmp_path):
    entities = spark.createDataFrame([("E1",), ("E2",)], "entity string")
    requests = fetch.quote_requests(entities, RUN, f"{BASE}/quotes")
    landed = fetch.fetch_quote_feed(spark, requests, fake_api, str(tmp_path / "quotes"))
    assert sorted(r.entity for r in landed.where(F.col("http_status") == 200).collect()) == ["E1", "E2"]


def test_a_request_that_always_fails_stops_the_fetch_after_landing(spark, tmp_path):
    def failing(request, attempt):
        return (503, "") if request["entity"] == "E2" else fake_api(request, attempt)

    entities = spark.createDataFrame([("E1",), ("E2",)], "entity string")
    with pytest.raises(fetch.UnansweredRequests, match="^1 requests"):
        fetch.fetch_quote_feed(spark, fetch.quote_requests(entities, RUN, f"{BASE}/quotes"), failing, str(tmp_path / "quotes"), retry_wait=0.01)
    assert spark.read.parquet(str(tmp_path / "quotes")).count() == 4
    with pytest.raises(fetch.UnansweredRequests, match="^1 requests"):
        fetch.fetch_paged_series(spark, fetch.paged_first_requests([4], entities, RUN, BASE), failing, str(tmp_path / "pages"), BASE, retry_wait=0.01)


def test_a_first_page_without_a_count_stops_the_fetch(spark, tmp_path):
    def countless(request, attempt):
        return 200, '{"metadata": {}, "results": [{"detalle": []}]}'

    requests = fetch.paged_first_requests([4], spark.createDataFrame([("E1",)], "entity string"), RUN, BASE)
    with pytest.raises(fetch.UnansweredRequests, match="^1 requests"):
        fetch.fetch_paged_series(spark, requests, countless, str(tmp_path / "pages"), BASE)


def test_usability_checks():
    assert fetch.paged_text_usable('{"metadata": {"resultset": {"count": 0}}, "results": []}')
    assert not fetch.paged_text_usable('{"metadata": {}, "results": []}')  # without a count, further pages are unknown
    assert not fetch.paged_text_usable('{"metadata": {}}')
    assert not fetch.paged_text_usable(None)
    assert fetch.quote_text_usable("[]") and not fetch.quote_text_usable('{"a": 1}')


def test_a_request_without_any_response_stops_the_fetch_and_lands_nothing_for_it(spark, tmp_path):
    silent = lambda request, attempt: None if request["entity"] == "E2" else fake_api(request, attempt)
    entities = spark.createDataFrame([("E1",), ("E2",)], "entity string")
    with pytest.raises(fetch.UnansweredRequests, match="^1 requests"):
        fetch.fetch_quote_feed(spark, fetch.quote_requests(entities, RUN, f"{BASE}/quotes"), silent, str(tmp_path / "quotes"))
    assert [r.entity for r in spark.read.parquet(str(tmp_path / "quotes")).collect()] == ["E1"]


def _loader(spark, tmp_path, transport):
    table = ObservationStore(str(tmp_path / "observations"))
    init_observation_table(spark, table)
    table.write_segment(observations(spark, [("dolar_blue", "2024-02-01", 5.0), ("dolar_blue", "2024-01-31", 5.0)]), "seed")
    entities = spark.createDataFrame([("E1",), ("E2",)], "entity string")
    services = fetching.Services(BASE, f"{BASE}/quotes", transport, retry_wait=0)
    return table, lambda: fetching.fetch_and_load(spark, table, catalog(spark), entities, RUN, services, str(tmp_path / "landed"))


def test_the_whole_run_stores_what_is_new_and_reports_each_series(spark, tmp_path):
    table, load = _loader(spark, tmp_path, fake_api)
    # Three pages a series and entity, all with one row of the same date; one stored quote is fetched again.
    assert {tuple(r) for r in load().collect()} == {("tipo_cambio_minorista", 6, 6, 6), ("m2", 6, 6, 6), ("dolar_blue", 2, 1, 3)}
    assert table.read(spark).count() == 15


def test_one_unanswered_request_leaves_the_table_unchanged(spark, tmp_path):
    table, load = _loader(spark, tmp_path, lambda request, attempt: (503, None) if request["url"].endswith("/quotes") and request["entity"] == "E2" else fake_api(request, attempt))
    with pytest.raises(fetch.UnansweredRequests, match="^1 requests"):
        load()
    assert table.read(spark).count() == 2
    assert spark.read.parquet(str(tmp_path / "landed/quote_bodies")).count() == 4
