"""Stream sources, event time and result tables shared by the streaming jobs.

Sources are Parquet folders read with a declared schema, one file per
micro-batch, so landed files are processed in arrival order. Watermarks need
a ``TIMESTAMP``, while the tables hold timestamps without time zone; the
event time used here reads the wall clock as UTC with plain date arithmetic,
so windows and watermarks do not depend on the session time zone.

Aggregations in update mode are written with ``foreachBatch`` as a changelog:
each micro-batch writes its updated rows to a folder named after its id,
replacing an earlier attempt of the same micro-batch, so a restart neither
loses nor repeats rows. The current result is the latest row of each key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = date(1970, 1, 1)
BATCH_COLUMN = "micro_batch"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                file_glob: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files landing in ``folder``; ``file_glob``
    keeps only matching file names."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def epoch_seconds(ntz: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock timestamp or date,
    without any time zone."""
    days = F.datediff(F.to_date(ntz), F.lit(EPOCH)).cast("long")
    time_of_day = (F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)).cast("long")
    return days * 86400 + time_of_day


def event_time(ntz: Column) -> Column:
    """The wall clock read as UTC, as a ``TIMESTAMP`` usable for watermarks."""
    return F.timestamp_seconds(epoch_seconds(ntz))


def day_start(day_instant: Column) -> Column:
    """Back from an event time at midnight to a timestamp without time zone."""
    days = F.floor(F.unix_seconds(day_instant) / 86400).cast("int")
    return F.date_add(F.lit(EPOCH), days).cast("timestamp_ntz")


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def changelog_writer(folder: str):
    """A ``foreachBatch`` function writing each micro-batch's rows to
    ``folder/micro_batch=<id>``, replacing an earlier attempt."""
    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")
    return write


def latest_per_key(spark: SparkSession, folder: str, schema: T.StructType,
                   keys: Sequence[str]) -> DataFrame:
    """The current table of a changelog: each key's row from its latest
    micro-batch. NULL keys form groups of their own."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    log = spark.read.schema(full).parquet(folder)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("row"))
    return latest.select(*keys, *[F.col(f"row.{c}").alias(c) for c in values])
