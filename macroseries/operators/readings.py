"""Daily indicator readings set against their own history and against revised values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroseries.operators.monthly import READINGS, daily_readings
from macroseries.operators.series import without_nan
from macroseries.operators.store import checkpointed
from macroseries.schemas import OBSERVATION_KEY

#: The column of ``first_and_latest_values`` that holds the values of each edition.
EDITIONS = {"first": "first_valor", "latest": "valor"}
#: At most so many dates with revised values are broadcast.
BROADCAST_DATES = 1_000_000


def indicator_standing(obs: DataFrame) -> DataFrame:
    """Each entity's latest reading of every indicator, and its place among the earlier ones.

    ``highest_since`` and ``lowest_since`` are the last dates on which the
    indicator was at least as high or as low; NULL marks a record or a first
    reading. Windows hold one row per date of an entity's indicator.
    """
    daily = daily_readings(without_nan(obs)).unpivot(["entity", "fecha"], list(READINGS), "indicator", "reading").where("reading is not null")
    history = Window.partitionBy("entity", "indicator")
    latest = F.max(F.struct("fecha", "reading")).over(history)
    rows = daily.select("*", latest["fecha"].alias("latest"), latest["reading"].alias("latest_reading"))
    earlier, change = F.col("fecha") < F.col("latest"), F.col("reading") - F.col("latest_reading")
    return rows.groupBy("entity", "indicator").agg(
        F.max("latest").alias("fecha"), F.max("latest_reading").alias("reading"),
        F.count_if(earlier).alias("earlier_readings"), F.count_if(earlier & (change < 0)).alias("lower_readings"),
        F.max(F.when(earlier & (change >= 0), F.col("fecha"))).alias("highest_since"),
        F.max(F.when(earlier & (change <= 0), F.col("fecha"))).alias("lowest_since"))


def first_and_latest_values(versions: DataFrame) -> DataFrame:
    """Per observation, the value it was first reported with and the latest one reported.

    ``versions`` are those of ``value_vintages``. A later report without a value
    does not erase the value before it.
    """
    return versions.groupBy(*OBSERVATION_KEY).agg(
        F.min_by("valor", "version").alias("first_valor"),
        F.max_by("valor", F.when(F.col("valor").isNotNull(), F.col("version"))).alias("valor"))


def changed_readings(values: DataFrame, broadcast_dates: int = BROADCAST_DATES) -> DataFrame:
    """The readings that differ between first and latest values, as one row per entity, date and indicator.

    ``values`` has the columns of ``first_and_latest_values``. Only dates with a
    revised value are computed; all others read the same from both. Up to
    ``broadcast_dates`` such dates are broadcast, so the other values are not shuffled.
    """
    revised = checkpointed(values.where(~F.col("first_valor").eqNullSafe(F.col("valor"))).select("entity", "fecha").distinct())
    if revised.count() <= broadcast_dates:
        revised = F.broadcast(revised)
    editions = F.array(*[F.struct(F.lit(edition).alias("edition"), F.col(column).alias("valor")) for edition, column in EDITIONS.items()])
    touched = values.join(revised, ["entity", "fecha"], "left_semi").select("variable", "entity", "fecha", F.inline(editions))
    of = lambda edition, name: F.max(F.when(F.col("edition") == edition, F.col(name))).alias(f"{edition}_reading")
    both = daily_readings(touched, ("entity", "edition")).groupBy("entity", "fecha").agg(
        *[F.struct(F.lit(name).alias("indicator"), *[of(edition, name) for edition in EDITIONS]).alias(name) for name in READINGS])
    return both.select("entity", "fecha", F.inline(F.array(*READINGS))).where(~F.col("first_reading").eqNullSafe(F.col("latest_reading")))
