"""Streaming jobs over the stored tables of ``data_dir``.

Each job streams one table of ``data_dir`` (a file or a folder of part files), runs with an available-now trigger until
the input is consumed, and returns its result table as read back from its
sink. Sinks and checkpoints live in a fresh folder below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.operators.store import ObservationStore, init_observation_table
from macroseries.schemas import OBSERVATIONS, PAGE_BODIES, QUOTE_BODIES
from macroseries.session import new_run_dir
from macroseries.sources import tables
from macroseries.sources.catalog_table import paged_series_ids
from macroseries.streaming import ingest, monitors
from macroseries.streaming.common import file_stream, latest_per_key, run_to_end

#: Files of a stored table that are read as one micro-batch.
STORED_FILES = 1000


def _stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """The whole table as a stream, whether it is one file or a folder of them. Files come
    in any order, and in several micro-batches if there are many."""
    return file_stream(spark, f"{data_dir}/{name}.parque[t]", schema, files_per_batch=STORED_FILES)


def streaming_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running row count and latest load time per series name."""
    folder = new_run_dir(spark, "streaming_series_counts")
    stream = _stream(spark, data_dir, "observations", OBSERVATIONS)
    run_to_end(monitors.series_counts(stream, f"{folder}/changes", f"{folder}/checkpoint"))
    return latest_per_key(spark, f"{folder}/changes", monitors.SERIES_COUNTS, ["variable"])


def streaming_daily_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per load day and series, in tumbling one-day windows."""
    folder = new_run_dir(spark, "streaming_daily_load_volume")
    stream = _stream(spark, data_dir, "observations", OBSERVATIONS)
    run_to_end(monitors.daily_load_volume(stream, f"{folder}/changes", f"{folder}/checkpoint"))
    return latest_per_key(spark, f"{folder}/changes", monitors.DAILY_VOLUME,
                          ["window_start", "variable"]).select(
        *monitors.DAILY_VOLUME.fieldNames())


def _append_to_parquet(df: DataFrame, folder: str):
    return (df.writeStream.outputMode("append").format("parquet")
            .option("path", f"{folder}/rows").option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start())


def streaming_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows arriving more than seven days behind the newest date already
    seen for their series and entity. Files need not come in the order of their
    loads, so rows are compared once all have arrived."""
    folder = new_run_dir(spark, "streaming_late_rows")
    stream = _stream(spark, data_dir, "observations", OBSERVATIONS)
    arrived = stream.select("variable", "entity", "fecha", "valor", "ingested_at")
    run_to_end(_append_to_parquet(arrived, folder))
    return monitors.late_rows_batch(spark.read.schema(arrived.schema).parquet(f"{folder}/rows"))


def streaming_fx_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange-rate gap maintained as both rates arrive. Files come in any order,
    so rates are awaited for as long as the table's dates reach."""
    folder = new_run_dir(spark, "streaming_fx_gap")
    stream = _stream(spark, data_dir, "observations", OBSERVATIONS)
    dates = spark.read.schema(OBSERVATIONS).parquet(tables.table_path(data_dir, "observations"))
    days = dates.agg(F.datediff(F.max("fecha"), F.min("fecha"))).first()[0] or 0
    gap = monitors.fx_gap_stream(stream, f"{days + 1} days")
    run_to_end(_append_to_parquet(gap, folder))
    return spark.read.schema(gap.schema).parquet(f"{folder}/rows")


def _ingest(spark: SparkSession, data_dir: str, job: str, name: str, schema, deliveries) -> DataFrame:
    folder = new_run_dir(spark, job)
    table = ObservationStore(f"{folder}/observations", (tables.table_path(data_dir, "observations"),))
    init_observation_table(spark, table)
    ingest.run_ingest(_stream(spark, data_dir, name, schema), deliveries, table, folder)
    return table.read_segments(spark, ingest.SEGMENT_PREFIX)


def streaming_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each observation key the first time a paged response delivers
    it; returns the appended rows."""
    runs = tables.load_runs(spark, data_dir)
    ids = paged_series_ids(tables.series_catalog(spark, data_dir))
    return _ingest(spark, data_dir, "streaming_page_ingest", "page_bodies", PAGE_BODIES,
                   lambda bodies: ingest.page_deliveries(bodies, runs, ids))


def streaming_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each parallel-market date the first time a quote feed delivers
    it; returns the appended rows."""
    runs = tables.load_runs(spark, data_dir)
    return _ingest(spark, data_dir, "streaming_quote_ingest", "quote_bodies", QUOTE_BODIES,
                   lambda bodies: ingest.quote_deliveries(bodies, runs))
