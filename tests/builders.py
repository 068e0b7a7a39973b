"""Small hand-built inputs. All values are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from macroseries.schemas import LOAD_RUNS, OBSERVATIONS, PAGE_BODIES, QUOTE_BODIES, SERIES_CATALOG

LOADED = datetime(2024, 1, 10, 9, 0)


def d(text: str) -> date:
    return date.fromisoformat(text)


def observations(spark, rows, entity: str = "E1", loaded: datetime = LOADED):
    """Rows given as (variable, fecha text or None, valor) or full 5-tuples."""
    full = []
    for row in rows:
        if len(row) == 3:
            variable, fecha, valor = row
            full.append((variable, entity, d(fecha) if fecha else None, valor, loaded))
        else:
            full.append(row)
    return spark.createDataFrame(full, OBSERVATIONS)


def every_other_day(start: str, count: int):
    first = d(start)
    return [(first + timedelta(days=2 * i)).isoformat() for i in range(count)]


def catalog(spark):
    rows = [("tipo_cambio_minorista", "central_bank_api", 4), ("m2", "central_bank_api", 109),
            ("dolar_blue", "quote_feed", None)]
    return spark.createDataFrame(rows, SERIES_CATALOG)


def runs(spark, rows):
    return spark.createDataFrame(rows, LOAD_RUNS)


def page_bodies(spark, rows):
    return spark.createDataFrame(rows, PAGE_BODIES)


def quote_bodies(spark, rows):
    return spark.createDataFrame(rows, QUOTE_BODIES)
