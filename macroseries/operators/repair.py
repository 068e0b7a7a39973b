"""Repairing a stored observation table: one valid row per series, entity and date.

Every stored row is either kept or quarantined with the first reason that applies:

- ``missing``: no series name, date or value (a NaN counts as none)
- ``unknown_name``: a name outside the accepted ones, exactly as written
- ``repeated``: another row of the same series, entity and date was loaded
  earlier or, at the same time, has a larger value
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroseries import catalog
from macroseries.schemas import OBSERVATION_COLUMNS, OBSERVATION_KEY

#: Copies of one row that are written out together.
COPIES_TOGETHER = 10_000


def with_row_fault(obs: DataFrame, accepted: Sequence[str] = catalog.ACCEPTED_SERIES) -> DataFrame:
    """The rows with ``reason``: ``missing`` or ``unknown_name``, NULL for a valid row."""
    missing = F.col("variable").isNull() | F.col("fecha").isNull() | F.col("valor").isNull() | F.isnan("valor")
    return obs.select(*OBSERVATION_COLUMNS, F.when(missing, "missing").when(~F.col("variable").isin(list(accepted)), "unknown_name").alias("reason"))


def _valid_by_key(obs: DataFrame, accepted: Sequence[str]) -> DataFrame:
    """The valid rows, those of one series, entity and date together, so that nothing below shuffles them again."""
    return with_row_fault(obs, accepted).where("reason is null").drop("reason").repartition(*OBSERVATION_KEY)


def kept_rows(obs: DataFrame, accepted: Sequence[str] = catalog.ACCEPTED_SERIES) -> DataFrame:
    """One row per series, entity and date: the earliest loaded, then the largest value."""
    first = F.min(F.struct("ingested_at", (-F.col("valor")).alias("order"), "valor")).alias("first")
    return _valid_by_key(obs, accepted).groupBy(*OBSERVATION_KEY).agg(first).select(*OBSERVATION_KEY, "first.valor", "first.ingested_at")


def quarantined_rows(obs: DataFrame, accepted: Sequence[str] = catalog.ACCEPTED_SERIES) -> DataFrame:
    """All other rows, repeats included, with their ``reason``.

    Equal rows are counted, the kept one is taken off its count, and the rest are
    written out again in portions, so no task holds or writes all copies of a row.
    """
    counts = _valid_by_key(obs, accepted).groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("stored"))
    kept_first = Window.partitionBy(*OBSERVATION_KEY).orderBy("ingested_at", F.desc("valor"))
    kept = F.when(F.row_number().over(kept_first) == 1, 1).otherwise(0)
    left = counts.select(*OBSERVATION_COLUMNS, (F.col("stored") - kept).alias("copies")).where("copies > 0")
    portions = left.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(COPIES_TOGETHER).cast("long"))).alias("before"))
    repeated = portions.repartition(*OBSERVATION_COLUMNS, "before").select(
        *OBSERVATION_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("copies") - F.col("before"), F.lit(COPIES_TOGETHER)))).alias("copy"))
    faulty = with_row_fault(obs, accepted).where("reason is not null")
    return faulty.unionByName(repeated.select(*OBSERVATION_COLUMNS, F.lit("repeated").alias("reason")))
