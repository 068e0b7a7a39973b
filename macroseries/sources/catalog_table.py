"""The series catalog: a fixed-size dimension mapping provider ids to names.

The catalog lists the series the loaders fetch. It is small by nature (one
row per series, never per observation), so jobs may read its names into the
driver to build IN lists, pivot columns or the request plan; a guard refuses
a catalog beyond a size that would make that unwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries import catalog

MAX_CATALOG_ROWS = 10_000


def catalog_table(series_catalog: DataFrame) -> DataFrame:
    """The catalog as a dimension: variable, provider and series id (NULL
    for series that come from the quote feed)."""
    return series_catalog.select("variable", "provider", "series_id")


def catalog_series(series_catalog: DataFrame) -> list[str]:
    """Catalog series names, in series-id order with quote-feed series last."""
    rows = (series_catalog.where(F.col("variable").isNotNull())
            .orderBy(F.col("series_id").asc_nulls_last(), "variable")
            .select("variable").limit(MAX_CATALOG_ROWS + 1).collect())
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(f"series catalog holds more than {MAX_CATALOG_ROWS} rows")
    return [r["variable"] for r in rows]


def paged_series_ids(series_catalog: DataFrame) -> DataFrame:
    """Series fetched from the paged API: variable and series id."""
    return (series_catalog.where(F.col("series_id").isNotNull()
                                 & (F.col("provider") == catalog.PAGED_PROVIDER))
            .select("variable", "series_id"))
