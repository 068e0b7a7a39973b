"""Streaming monitors of the observation table.

- ``series_counts``: running row count and latest load time per series name.
- ``daily_load_volume``: rows per load day and series, in tumbling one-day
  windows over the load time.
- ``late_rows``: rows that arrive more than a tolerance behind the newest
  date already seen for their series and entity.
- ``fx_gap_stream``: the exchange-rate gap kept current as both rates arrive.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from macroseries import catalog
from macroseries.functions import pct_change
from macroseries.session import ship_package
from macroseries.streaming.common import changelog_writer, day_start, event_time

SERIES_COUNTS = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("last_ingested_at", T.TimestampNTZType()),
])

DAILY_VOLUME = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("variable", T.StringType()),
    T.StructField("rows", T.LongType()),
])

LATE_ROWS = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("fecha", T.DateType()),
    T.StructField("valor", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("watermark", T.DateType()),
    T.StructField("days_late", T.IntegerType()),
])

# Per (series, entity), in epoch days and microseconds: newest date seen
# before the latest load time, that load time, and the newest date seen at it.
LATE_STATE = T.StructType([
    T.StructField("before_last", T.LongType()),
    T.StructField("last_load_us", T.LongType()),
    T.StructField("at_last", T.LongType()),
])


def series_counts(stream: DataFrame, out_folder: str, checkpoint: str):
    """Start the running count per series name, written in update mode as a
    changelog; its state is checkpointed."""
    counts = stream.groupBy("variable").agg(F.count(F.lit(1)).alias("rows"),
                                            F.max("ingested_at").alias("last_ingested_at"))
    return (counts.writeStream.outputMode("update").foreachBatch(changelog_writer(out_folder))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_load_volume(stream: DataFrame, out_folder: str, checkpoint: str):
    """Start the per-day, per-series load count. There is no watermark, so no row
    is dropped as late; the state is one row per load day and series."""
    timed = stream.withColumn("load_time", event_time(F.col("ingested_at")))
    volume = (timed.groupBy(F.window("load_time", "1 day"), "variable")
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(day_start(F.col("window.start")).alias("window_start"),
                      day_start(F.col("window.end")).alias("window_end"), "variable", "rows"))
    return (volume.writeStream.outputMode("update").foreachBatch(changelog_writer(out_folder))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _epoch_days(values: pd.Series) -> np.ndarray:
    return pd.to_datetime(values).values.astype("datetime64[D]").astype(np.int64)


def _newest(a, b):
    if a is None:
        return b
    return a if b is None else max(a, b)


def late_row_flagger(tolerance_days: int):
    """The per-group function of ``flag_late_rows``.

    It receives one series-entity's rows of a micro-batch and walks its load
    times in order. A row's watermark is the newest date among rows of
    strictly earlier load times, minus the tolerance. The state carries that
    across micro-batches, including a load time that continues into the next
    micro-batch. Work is vectorised per load time, not per row.
    """
    def flag(key, batches, state):
        pdf = pd.concat(list(batches), ignore_index=True)
        if pdf.empty:
            return
        loads = pd.to_datetime(pdf["ingested_at"]).values.astype("datetime64[us]").astype(np.int64)
        order = np.argsort(loads, kind="stable")
        pdf = pdf.iloc[order].reset_index(drop=True)
        loads = loads[order]
        days = _epoch_days(pdf["fecha"])
        before_last, last_load, at_last = state.get if state.exists else (None, None, None)
        starts = np.flatnonzero(np.r_[True, loads[1:] != loads[:-1]])
        ends = np.r_[starts[1:], len(loads)]
        watermark = np.zeros(len(loads), dtype=np.int64)
        has_mark = np.zeros(len(loads), dtype=bool)
        for start, end in zip(starts, ends):
            load, newest_here = int(loads[start]), int(days[start:end].max())
            if last_load is None or load > last_load:
                prior = _newest(before_last, at_last)
                before_last, last_load, at_last = prior, load, newest_here
            elif load == last_load:
                prior = before_last
                at_last = _newest(at_last, newest_here)
            else:
                prior = before_last
            if prior is not None:
                watermark[start:end] = prior - tolerance_days
                has_mark[start:end] = True
        state.update((before_last, last_load, at_last))
        late = has_mark & (days < watermark)
        if late.any():
            out = pdf.loc[late, ["variable", "entity", "fecha", "valor", "ingested_at"]].copy()
            marks = watermark[late]
            out["watermark"] = [np.datetime64(int(m), "D").astype(object) for m in marks]
            out["days_late"] = (marks - days[late]).astype(np.int32)
            yield out
    return flag


def flag_late_rows(stream: DataFrame, tolerance_days: int = 7) -> DataFrame:
    """Rows dated more than ``tolerance_days`` before the newest date seen,
    at earlier load times, for their series and entity. Rows without series
    name or date are never late. Keyed state per series and entity holds
    three numbers, so it stays small however long the history."""
    ship_package(stream.sparkSession)
    rows = stream.where(F.col("variable").isNotNull() & F.col("fecha").isNotNull())
    return rows.groupBy("variable", "entity").applyInPandasWithState(
        late_row_flagger(tolerance_days), LATE_ROWS, LATE_STATE, "append",
        GroupStateTimeout.NoTimeout)


def late_rows_batch(obs: DataFrame, tolerance_days: int = 7) -> DataFrame:
    """The same flags computed over a stored table in one pass.

    The newest date of each series, entity and load time is a grouped
    aggregate, combined map-side; a window over those (one row per load
    time) carries the newest date of all strictly earlier loads, and the
    watermarks join back to the rows on series, entity and load time. No
    task ever sorts a series-entity's rows.
    """
    keys = ("variable", "entity")
    rows = obs.where(F.col("variable").isNotNull() & F.col("fecha").isNotNull())
    per_load = rows.groupBy(*keys, "ingested_at").agg(F.max("fecha").alias("_newest"))
    earlier = (Window.partitionBy(*keys).orderBy("ingested_at")
               .rowsBetween(Window.unboundedPreceding, -1))
    marks = per_load.select(
        *keys, "ingested_at",
        F.date_sub(F.max("_newest").over(earlier), tolerance_days).alias("watermark"))
    marked = rows.join(marks, [*keys, "ingested_at"])
    return (marked.where(F.col("fecha") < F.col("watermark"))
            .select("variable", "entity", "fecha", "valor", "ingested_at", "watermark",
                    F.datediff("watermark", "fecha").alias("days_late")))


def fx_gap_stream(stream: DataFrame, lateness: str = "1826 days") -> DataFrame:
    """The exchange-rate gap as a stream-stream inner join on entity and date.

    Both sides carry a watermark on the observation date, so join state for a
    date is dropped once ``lateness`` (by default the longest load lookback)
    has passed and neither rate can still arrive for it.
    """
    def side(name: str, prefix: str, value: str) -> DataFrame:
        rows = stream.where((F.col("variable") == F.lit(name)) & F.col("fecha").isNotNull())
        return (rows.select(F.col("entity").alias(f"{prefix}_entity"),
                            F.col("fecha").alias(f"{prefix}_fecha"),
                            F.col("valor").alias(value),
                            event_time(F.col("fecha")).alias(f"{prefix}_time"))
                .withWatermark(f"{prefix}_time", lateness))

    official = side(catalog.OFFICIAL_RATE, "o", "tipo_cambio_oficial")
    parallel = side(catalog.PARALLEL_RATE, "p", "tipo_cambio_blue")
    joined = official.join(parallel, (F.col("o_entity") == F.col("p_entity"))
                           & (F.col("o_fecha") == F.col("p_fecha"))
                           & (F.col("o_time") == F.col("p_time")))
    return joined.select(
        F.col("o_entity").alias("entity"), F.col("o_fecha").alias("fecha"),
        "tipo_cambio_oficial", "tipo_cambio_blue",
        pct_change(F.col("tipo_cambio_blue"), F.col("tipo_cambio_oficial")).alias("brecha_pct"))
