"""Series-level building blocks on the long observation table.

Observations are stored long: one row per (variable, entity, fecha, valor).
These operators pick series out of it, align two series on the date, pivot
several series into columns and look back a fixed number of rows. They take
the entity key as ``keys`` so that every join, grouping and window is also
partitioned by entity: work spreads across entities, and no single task sees
more than one entity's calendar.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_KEYS = ("entity",)


def dated(obs: DataFrame) -> DataFrame:
    """Rows with a date; a NULL date never matches in an equi-join."""
    return obs.where(F.col("fecha").isNotNull())


def without_nan(obs: DataFrame) -> DataFrame:
    """The same rows with NULL in place of a value that is not a number."""
    return obs.withColumn("valor", F.when(~F.isnan("valor"), F.col("valor")))


def select_series(obs: DataFrame, name: str, alias: str,
                  keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One series by exact name, with its value renamed to ``alias``.

    The equality on ``variable`` and the NOT NULL on ``fecha`` reach the
    Parquet scan as pushed filters.
    """
    return dated(obs).where(F.col("variable") == F.lit(name)).select(
        *keys, "fecha", F.col("valor").alias(alias))


def select_series_set(obs: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rows of several series by exact name (an IN list)."""
    return obs.where(F.col("variable").isin(list(names)))


def align_on_date(left: DataFrame, right: DataFrame,
                  keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Inner equi-join on entity and date.

    Dates present on one side only drop out and nothing is carried forward;
    repeated dates multiply, as a relational join does.
    """
    return left.join(right, [*keys, "fecha"], "inner")


def pair_series(obs: DataFrame, left: tuple[str, str], right: tuple[str, str],
                keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Two series, each given as (name, alias), aligned on entity and date."""
    return align_on_date(select_series(obs, *left, keys=keys),
                         select_series(obs, *right, keys=keys), keys)


def pivot_max(obs: DataFrame, names_and_aliases: Sequence[tuple[str, str]],
              keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Long to wide: one row per entity and date having any row of the named
    series, one column per series holding its largest non-NULL value.

    Written as one grouped conditional MAX, which Spark plans as a partial
    aggregation before the shuffle and a final one after it.
    """
    names = [name for name, _ in names_and_aliases]
    columns = [F.max(F.when(F.col("variable") == F.lit(name), F.col("valor"))).alias(alias)
               for name, alias in names_and_aliases]
    return dated(select_series_set(obs, names)).groupBy(*keys, "fecha").agg(*columns)


def date_window(keys: Sequence[str] = DEFAULT_KEYS, tiebreak: Sequence[str] = ()):
    """Rows of one entity in date order.

    ``tiebreak`` columns (ascending, NULLs first) order rows that share a
    date, so that a rerun, or a task retried after a lost executor, sees the
    same order and produces the same values.
    """
    return Window.partitionBy(*keys).orderBy(
        "fecha", *[F.col(c).asc_nulls_first() for c in tiebreak])


def lag_rows(column: str | Column, rows: int, keys: Sequence[str] = DEFAULT_KEYS,
             tiebreak: Sequence[str] = ()) -> Column:
    """The value ``rows`` rows earlier in date order within the entity.

    Counts rows, not days: a missing date shifts it, and a NULL value is
    returned as it is rather than skipped.
    """
    return F.lag(column, rows).over(date_window(keys, tiebreak))
