"""Decoding of landed responses, paging and the two load cutoffs.

Every response body below is made up for the tests.
"""

import json
from datetime import datetime

import pytest

from macroseries.sources import batch, paged, quotes
from macroseries.sources.catalog_table import paged_series_ids
from tests.builders import catalog, page_bodies, quote_bodies, runs

AS_OF = datetime(2024, 3, 1, 10, 0)


def _page(body_id, count, details, offset=0, fetched=None, status=200, run_id=1, body=None):
    text = body if body is not None else json.dumps(
        {"status": 200, "metadata": {"resultset": {"count": count, "offset": offset, "limit": 1000}},
         "results": [{"idVariable": 4, "detalle": details}] if details is not None else []})
    return (body_id, run_id, 4, "E1", "2024-01-16", "2024-03-01", offset, 1000,
            fetched or datetime(2024, 3, 1, 10, 0, body_id), status, text)


def test_paged_body_with_unsorted_dates_and_integer_values(spark):
    body = ('{"metadata": {"resultset": {"count": 2}}, "results": [{"detalle": ['
            '{"fecha": "2024-01-03", "valor": 810.5}, {"fecha": "2024-01-02", "valor": 800}]}]}')
    pb = page_bodies(spark, [_page(1, 2, None, body=body)])
    rows = paged.decode_paged_json(pb).orderBy("fecha").collect()
    assert [(str(r.fecha), r.valor, r.reported_count) for r in rows] == [
        ("2024-01-02", 800.0, 2), ("2024-01-03", 810.5, 2)]


@pytest.mark.parametrize("count,offsets", [(0, [0]), (1, [0]), (1000, [0]), (1001, [0, 1000]),
                                           (2500, [0, 1000, 2000])])
def test_page_plan_follows_the_reported_count(spark, count, offsets):
    pb = page_bodies(spark, [_page(1, count, [])])
    assert sorted(r.page_offset for r in paged.page_plan(pb).collect()) == offsets


def test_latest_body_per_request_wins_and_retries_are_skipped(spark):
    details_old = [{"fecha": "2024-02-01", "valor": 1.0}]
    details_new = [{"fecha": "2024-02-01", "valor": 2.0}]
    pb = page_bodies(spark, [
        _page(1, 1, details_old, fetched=datetime(2024, 3, 1, 10, 0, 1)),
        _page(2, 1, None, fetched=datetime(2024, 3, 1, 10, 0, 2), status=503,
              body='{"status":503,"errorMessages":["made up"]}'),
        _page(3, 1, None, fetched=datetime(2024, 3, 1, 10, 0, 3), body='{"metadata": {"resultset"'),
        _page(4, 1, details_new, fetched=datetime(2024, 3, 1, 10, 0, 4)),
    ])
    rows = paged.paged_series_rows(pb, paged_series_ids(catalog(spark))).collect()
    assert [(r.variable, r.valor) for r in rows] == [("tipo_cambio_minorista", 2.0)]


def test_unusable_used_body_fails_the_job(spark):
    pb = page_bodies(spark, [_page(1, 1, [{"fecha": "2024-02-01", "valor": 1.0}]),
                             _page(2, 1, None, body='{"metadata": {"resultset": {"count": 1}}, "res')])
    with pytest.raises(Exception, match="unusable page body_id=2"):
        paged.paged_series_rows(pb, paged_series_ids(catalog(spark))).collect()


def test_empty_results_give_no_rows(spark):
    pb = page_bodies(spark, [_page(1, 0, None)])
    assert paged.paged_series_rows(pb, paged_series_ids(catalog(spark))).count() == 0


def test_paged_range_is_inclusive(spark):
    details = [{"fecha": day, "valor": 1.0} for day in ("2024-01-15", "2024-01-16", "2024-01-17",
                                                         "2024-03-01", "2024-03-02")]
    pb = page_bodies(spark, [_page(1, 5, details)])
    rows = paged.paged_series_rows(pb, paged_series_ids(catalog(spark))).collect()
    assert sorted(str(r.fecha) for r in rows) == ["2024-01-16", "2024-01-17", "2024-03-01"]
    report = paged.out_of_window_rows(pb, paged_series_ids(catalog(spark))).collect()
    assert sorted(str(r.fecha) for r in report) == ["2024-01-15", "2024-03-02"]


def _quotes(spark, records, as_of=AS_OF):
    qb = quote_bodies(spark, [(10, 1, "E1", datetime(2024, 3, 1, 10, 5), 200, json.dumps(records))])
    lr = runs(spark, [(1, "incremental", 45, as_of, "completed", None)])
    return qb, lr


def test_quote_cutoff_keeps_time_of_day_and_has_no_upper_bound(spark):
    records = [{"date": day, "source": "Blue", "value_sell": 1.0, "value_buy": 0.9}
               for day in ("2024-01-15", "2024-01-16", "2024-01-17", "2024-03-02")]
    records.append({"date": "2024-01-20", "source": "blue", "value_sell": 1.0, "value_buy": 1.0})
    records.append({"date": "2024-01-20", "source": "Oficial", "value_sell": 1.0, "value_buy": 1.0})
    qb, lr = _quotes(spark, records)
    got = sorted(str(r.fecha) for r in quotes.quote_feed_rows(qb, lr).collect())
    assert got == ["2024-01-17", "2024-03-02"]
    qb, lr = _quotes(spark, records, as_of=datetime(2024, 3, 1, 0, 0))
    got = sorted(str(r.fecha) for r in quotes.quote_feed_rows(qb, lr).collect())
    assert got == ["2024-01-16", "2024-01-17", "2024-03-02"]
    future = quotes.future_dated_quotes(qb, lr).collect()
    assert [str(r.date) for r in future] == ["2024-03-02"]


def test_quote_profile_exposes_spellings(spark):
    records = [{"date": "2024-01-20", "source": s, "value_sell": v, "value_buy": 1.0}
               for s, v in (("Blue", 1.0), ("blue", None), ("Blue", None), (None, 2.0))]
    qb, _ = _quotes(spark, records)
    got = {r.source: (r.records, r.null_sell, r.kept) for r in quotes.quote_source_profile(qb).collect()}
    assert got == {"Blue": (2, 1, True), "blue": (1, 1, False), None: (1, 0, False)}


def test_malformed_quote_body_fails_the_job(spark):
    qb = quote_bodies(spark, [(10, 1, "E1", datetime(2024, 3, 1, 10, 5), 200, '[{"date": "2024-')])
    lr = runs(spark, [(1, "incremental", 45, AS_OF, "completed", None)])
    with pytest.raises(Exception, match="unusable quote body_id=10"):
        quotes.quote_feed_rows(qb, lr).collect()


def test_batch_stacks_both_providers_with_duplicates(spark):
    details = [{"fecha": "2024-02-01", "valor": 1.0}, {"fecha": "2024-02-01", "valor": 1.0}]
    pb = page_bodies(spark, [_page(1, 2, details)])
    qb, lr = _quotes(spark, [{"date": "2024-02-01", "source": "Blue", "value_sell": 3.0,
                              "value_buy": 2.0}] * 2)
    rows = batch.run_batch(pb, qb, lr, paged_series_ids(catalog(spark))).collect()
    assert sorted((r.variable, r.valor) for r in rows) == [
        ("dolar_blue", 3.0), ("dolar_blue", 3.0), ("tipo_cambio_minorista", 1.0),
        ("tipo_cambio_minorista", 1.0)]
