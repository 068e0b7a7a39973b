"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ("observations", "series_catalog", "load_runs", "page_bodies", "quote_bodies")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, [tuple(r) for r in cursor.fetchall()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9) if abs(value) < 1e15 else value
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, (date, datetime, tuple)) else str(v))
                 for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    expected_cols, expected = duckdb_rows(sql, folder)
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
