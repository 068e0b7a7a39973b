"""Readers of the stored tables, each with its declared schema.

Every table is one Parquet dataset ``<folder>/<name>.parquet``; reading with
the declared schema avoids footer inference and lets Catalyst prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroseries.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the stored tables from ``data_dir`` with its schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_catalog")


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_runs")


def page_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_bodies")


def quote_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_bodies")
