"""Streaming ingestion of landed responses into the observation table.

Landed response files are read as a stream. Files may come in any order, so a
micro-batch cannot tell which response of an observation was fetched first: it
only logs what its responses deliver. Once the input is consumed, the earliest
response of each (series, entity, date) is chosen from the whole log, and its rows
are appended to the table if the table does not hold that key yet. Rows without a
date equal no stored one and are all appended, once. As in every load, rows that
an earlier run has appended never change.

Each micro-batch logs to a folder named after it, which a replay writes again, and
the table segment a run appends is named after its last micro-batch. With the
stream checkpoint, a restart at any point neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macroseries.operators import store
from macroseries.operators.store import SEGMENT_COLUMN, SEGMENTED, ObservationStore
from macroseries.schemas import OBSERVATION_COLUMNS, OBSERVATIONS
from macroseries.session import path_exists
from macroseries.sources import paged, quotes
from macroseries.streaming.common import BATCH_COLUMN, changelog_writer, run_to_end

SEGMENT_PREFIX = "stream-"
SOURCE_COLUMNS = ("fetched_at", "body_id")
DELIVERIES = T.StructType(OBSERVATIONS.fields + [T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("body_id", T.LongType()),
                                                 T.StructField(BATCH_COLUMN, T.LongType())])


def page_deliveries(bodies: DataFrame, load_runs: DataFrame, series_ids: DataFrame) -> DataFrame:
    """Rows of every usable paged response, stamped with its run's clock; those without a date stay."""
    rows = paged.within_request_dates(paged.detail_rows(paged.usable_bodies(bodies)), keep_undated=True)
    stamped = paged.with_series_names(rows, series_ids).join(load_runs.select("run_id", F.col("as_of").alias("ingested_at")), "run_id")
    return stamped.select(*OBSERVATION_COLUMNS, *SOURCE_COLUMNS)


def quote_deliveries(bodies: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Parallel-market rows of every usable quote feed, stamped with its run's clock."""
    kept = quotes.parallel_records(quotes.records(quotes.usable_bodies(bodies)), load_runs)
    return kept.withColumn("ingested_at", F.col("as_of")).select(*OBSERVATION_COLUMNS, *SOURCE_COLUMNS)


def append_first_deliveries(table: ObservationStore, log: DataFrame) -> None:
    """Append each key's rows from its earliest-fetched response, where the table holds none, as one segment."""
    segment = lambda batch: f"{SEGMENT_PREFIX}{batch:012d}"
    size, low, high, newest, series = log.agg(F.count(F.lit(1)), F.min("fecha"), F.max("fecha"), F.max(BATCH_COLUMN), F.collect_set("variable")).first()
    if not size:
        return
    segments = log.sparkSession.read.schema(SEGMENTED).parquet(table.path).where(F.col(SEGMENT_COLUMN).startswith(SEGMENT_PREFIX))
    last = segments.agg(F.max(SEGMENT_COLUMN)).first()[0]
    if last == segment(newest):
        return
    appended_before = -1 if last is None else int(last.removeprefix(SEGMENT_PREFIX))
    waiting = log.where(F.col("fecha").isNotNull() | (F.col(BATCH_COLUMN) > appended_before))
    comparable = table.read(log.sparkSession).where(F.col("variable").isin(series))  # at most the names in the catalog
    unseen = store.unseen_rows(waiting, comparable, size, (low, high))
    new = store.checkpointed(store.first_reports(unseen, "body_id", "fetched_at").select(*OBSERVATION_COLUMNS))
    if not new.isEmpty():
        table.write_segment(new, segment(newest))


def run_ingest(stream: DataFrame, deliveries: Callable[[DataFrame], DataFrame], table: ObservationStore, folder: str) -> None:
    """Run an ingestion stream until its input is consumed, then append what is new to ``table``.

    ``deliveries`` decodes the responses of a micro-batch. ``folder`` holds the log
    and the checkpoint, which records the files already read, so a later run over
    the same input reads only new files.
    """
    log, write = f"{folder}/deliveries", changelog_writer(f"{folder}/deliveries")
    query = (stream.writeStream.foreachBatch(lambda bodies, batch_id: write(deliveries(bodies), batch_id))
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    run_to_end(query)
    spark = stream.sparkSession
    if path_exists(spark, log):
        append_first_deliveries(table, spark.read.schema(DELIVERIES).parquet(log))
