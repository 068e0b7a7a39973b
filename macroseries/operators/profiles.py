"""Profiles of the stored observation table.

Row and NULL counts, repeated rows and keys, publication lag, freshness,
latest values, per-entity coverage, and approximate distinct counts and
quantiles. All are grouped aggregations: Spark aggregates each partition
before the shuffle, so a series or entity that holds a large share of the
rows is reduced map-side and never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.schemas import OBSERVATION_COLUMNS

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 1_000


def observation_profile(obs: DataFrame) -> DataFrame:
    """Per series name as written (NULL is a group of its own): rows, NULL
    dates and values, repeated rows, date range and distinct entities.

    Complete rows are first counted per distinct row, NULLs equal to each
    other, which also gives the number of distinct rows of each series.
    """
    per_row = obs.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("variable").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.when(F.col("fecha").isNull(), F.col("copies")).otherwise(0)).alias("null_fecha"),
        F.sum(F.when(F.col("valor").isNull(), F.col("copies")).otherwise(0)).alias("null_valor"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.min("fecha").alias("min_fecha"),
        F.max("fecha").alias("max_fecha"),
        F.countDistinct("entity").alias("entities"))


def duplicate_key_report(obs: DataFrame) -> DataFrame:
    """Series dates of an entity held by more than one row, with the number
    of distinct non-NULL values and whether any value is NULL."""
    keyed = obs.where(F.col("variable").isNotNull() & F.col("fecha").isNotNull())
    per_value = keyed.groupBy("variable", "entity", "fecha", "valor").agg(
        F.count(F.lit(1)).alias("copies"))
    return (per_value.groupBy("variable", "entity", "fecha").agg(
                F.sum("copies").alias("rows"),
                F.count("valor").alias("distinct_values"),
                F.max(F.col("valor").isNull()).alias("has_null"))
            .where(F.col("rows") > 1))


def publication_lag(obs: DataFrame, skip_load_date: date | None) -> DataFrame:
    """Rows with a series name and a date, and their lag in days from the
    observation date to the load date. Rows loaded on ``skip_load_date`` (a
    bulk backfill, whose lag says nothing about publication) are left out."""
    rows = obs.where(F.col("variable").isNotNull() & F.col("fecha").isNotNull())
    load_date = F.to_date("ingested_at")
    if skip_load_date is not None:
        rows = rows.where(load_date != F.lit(skip_load_date))
    return rows.withColumn("lag_days", F.datediff(load_date, F.col("fecha")))


def late_arrival_report(obs: DataFrame, skip_load_date: date | None,
                        late_after_days: int = 3) -> DataFrame:
    """Per series: rows considered, rows stored more than
    ``late_after_days`` after their date, and the largest lag."""
    return publication_lag(obs, skip_load_date).groupBy("variable").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > late_after_days).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"))


def approx_publication_lag_quantiles(obs: DataFrame, skip_load_date: date | None,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per series: exact row count and approximate 50th, 90th and 99th
    percentiles of the publication lag."""
    q = F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy)
    return (publication_lag(obs, skip_load_date).groupBy("variable")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("variable", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def approx_value_quantiles(obs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per series: rows with a value, and approximate median and 95th
    percentile of the values."""
    q = F.percentile_approx("valor", [0.5, 0.95], accuracy)
    return (obs.where(F.col("variable").isNotNull() & F.col("valor").isNotNull())
            .groupBy("variable").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("variable", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def approx_distinct_dates(obs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per series: exact rows and HyperLogLog++ estimates of the distinct
    dates and entities it covers. Each estimate is a fixed-size sketch merged
    across partitions, so the memory per group does not grow with the data."""
    return obs.where(F.col("variable").isNotNull()).groupBy("variable").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("fecha", rsd).alias("dates_est"),
        F.approx_count_distinct("entity", rsd).alias("entities_est"))


def series_freshness(obs: DataFrame, reference: date) -> DataFrame:
    """Per series and entity: latest date, latest load time and days behind
    ``reference``."""
    return (obs.where(F.col("variable").isNotNull() & F.col("fecha").isNotNull())
            .groupBy("variable", "entity").agg(
                F.max("fecha").alias("last_fecha"),
                F.max("ingested_at").alias("last_ingested_at"))
            .withColumn("days_behind", F.datediff(F.lit(reference), F.col("last_fecha"))))


def series_last_values(obs: DataFrame) -> DataFrame:
    """Per series and entity: the latest date, the largest value on it, and
    the earliest load time among rows with that date and value.

    One aggregation picks the lexicographic minimum of (later date first,
    larger value first, earlier load first), so no sort of the history runs.
    """
    epoch_days = F.datediff(F.col("fecha"), F.lit(date(1970, 1, 1)))
    pick = F.min(F.struct((-epoch_days).alias("neg_days"), (-F.col("valor")).alias("neg_valor"),
                          F.col("ingested_at").alias("ingested_at")))
    return (obs.where(F.col("variable").isNotNull() & F.col("fecha").isNotNull()
                      & F.col("valor").isNotNull())
            .groupBy("variable", "entity").agg(pick.alias("p"))
            .select("variable", "entity",
                    F.date_add(F.lit(date(1970, 1, 1)), -F.col("p.neg_days")).alias("last_fecha"),
                    (-F.col("p.neg_valor")).alias("valor"),
                    F.col("p.ingested_at").alias("ingested_at")))


def series_row_counts(obs: DataFrame, series: Sequence[str]) -> DataFrame:
    """Stored rows of every listed series for every entity of the table,
    zero where an entity has none of a series.

    The series list is the fixed-size catalog; each entity is expanded to
    one row per series with ``explode``, a linear step.
    """
    entities = obs.select("entity").distinct()
    pairs = entities.select(F.explode(F.array(*[F.lit(s) for s in series])).alias("variable"),
                            "entity")
    counts = (obs.where(F.col("variable").isin(list(series))).groupBy("variable", "entity")
              .agg(F.count(F.lit(1)).alias("stored_rows")))
    return (pairs.join(counts, ["variable", "entity"], "left")
            .select("variable", "entity",
                    F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows")))


def as_of_snapshot(obs: DataFrame, instant: datetime) -> DataFrame:
    """The append-only table as it stood at ``instant``: rows loaded at or
    before it. The predicate is pushed into the Parquet scan."""
    bound = F.lit(instant.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return obs.where(F.col("ingested_at") <= bound)


def table_diff(before: DataFrame, after: DataFrame, keys: Sequence[str] = ("entity",),
               date_column: str = "fecha") -> DataFrame:
    """Per key: rows before and after, rows added and removed, and dates
    whose rows changed; keys without any change are left out.

    Rows compare as multisets over all columns, NULLs equal to each other: a
    row held twice before and once after counts as one removed. Both tables
    are tagged, stacked and grouped by every column, so equal rows meet in an
    aggregation that Spark combines map-side, and no join on all columns is
    needed.
    """
    columns = before.columns
    tagged = (before.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after"))
              .unionByName(after.select(*columns, F.lit(0).alias("_before"),
                                        F.lit(1).alias("_after"))))
    per_row = tagged.groupBy(*columns).agg(F.sum("_before").alias("_nb"),
                                           F.sum("_after").alias("_na"))
    per_date = per_row.groupBy(*keys, date_column).agg(
        F.sum("_nb").alias("_nb"), F.sum("_na").alias("_na"),
        F.sum(F.greatest(F.col("_na") - F.col("_nb"), F.lit(0))).alias("_added"),
        F.sum(F.greatest(F.col("_nb") - F.col("_na"), F.lit(0))).alias("_removed"))
    per_key = per_date.groupBy(*keys).agg(
        F.sum("_nb").alias("rows_before"), F.sum("_na").alias("rows_after"),
        F.sum("_added").alias("added_rows"), F.sum("_removed").alias("removed_rows"),
        F.count_if((F.col("_added") + F.col("_removed")) > 0).alias("changed_dates"))
    return per_key.where((F.col("added_rows") + F.col("removed_rows")) > 0)
