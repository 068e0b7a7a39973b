"""Every value ever reported for an observation, with the period in which it stood.

Loading keeps the first value of a series, entity and date and ignores later
revisions. Here all reports count, so the history of revisions can be studied
and past states of the data restored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroseries.schemas import OBSERVATION_KEY


def value_vintages(reports: DataFrame) -> DataFrame:
    """The versions of each observation from ``reports`` (variable, entity, fecha, valor, reported_at).

    Reports without a series or date are left out, and a NaN counts as NULL. Of
    several reports at one instant, the largest value counts. A report that
    repeats the value before it adds no version; one that returns to an older
    value does. Returns the key, version (from 1), valor, valid_from and valid_to,
    which is NULL for the latest version.

    All reports of an observation meet in one task, which sorts them once for every
    window. The table is therefore shuffled once, and no task holds more than it sorts.
    """
    value = F.when(~F.isnan("valor"), F.col("valor")).alias("valor")
    dated = reports.where(F.col("variable").isNotNull() & F.col("fecha").isNotNull()).select(*OBSERVATION_KEY, "reported_at", value)
    largest_first = Window.partitionBy(*OBSERVATION_KEY).orderBy("reported_at", F.desc_nulls_last("valor"))
    ordered = dated.select("*", F.row_number().over(largest_first).alias("place"), F.lag("reported_at").over(largest_first).alias("instant_before"))
    instants = ordered.where((F.col("place") == 1) | ~F.col("reported_at").eqNullSafe(F.col("instant_before"))).drop("instant_before")
    history = Window.partitionBy(*OBSERVATION_KEY).orderBy("reported_at")
    before = instants.select("*", F.lag("valor").over(history).alias("earlier"))
    changes = before.where((F.col("place") == 1) | ~F.col("valor").eqNullSafe(F.col("earlier")))
    return changes.select(
        *OBSERVATION_KEY, F.row_number().over(history).alias("version"), "valor",
        F.col("reported_at").alias("valid_from"), F.lead("reported_at").over(history).alias("valid_to"))
