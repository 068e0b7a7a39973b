"""The append-only observation table.

The table is a Parquet folder. Loads only ever add files to it: a batch row
is appended when no stored row has the same series, entity and date, so the
first write wins, later revisions are ignored, every duplicate within a
batch is kept, and a row with a NULL date (which equals nothing) is appended
on every run. Reruns of the same batch therefore add nothing but NULL-date
rows. The table supports one writer at a time.

Each append writes one segment: a partition folder ``load_segment=<id>``
below the table folder. A batch load names its segment uniquely, so every
load adds rows; a stream names it after its last micro-batch, so an append that
is repeated after a failure replaces its own earlier attempt.

A table may also name read-only seed tables: Parquet datasets whose rows
belong to it but live elsewhere, for instance a snapshot taken before the
table was moved to a writable location. Reads take the seeds and the folder
together; appends go to the folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from macroseries.schemas import OBSERVATION_COLUMNS, OBSERVATION_KEY, OBSERVATIONS
from macroseries.session import path_exists, shared_dir

SEGMENT_COLUMN = "load_segment"
SEGMENTED = T.StructType(OBSERVATIONS.fields + [T.StructField(SEGMENT_COLUMN, T.StringType())])

# Batches with at most this many rows have their keys broadcast, so the
# stored table is probed where it is read, without a shuffle of its rows.
BROADCAST_BATCH_ROWS = 1_000_000


@dataclass(frozen=True)
class ObservationStore:
    """Where the observation table lives: the folder that receives appends
    and any read-only seed tables."""

    path: str
    seeds: tuple[str, ...] = ()

    def paths(self) -> tuple[str, ...]:
        return (*self.seeds, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole table with its declared schema, as stored now."""
        own = spark.read.schema(SEGMENTED).parquet(self.path).drop(SEGMENT_COLUMN)
        if not self.seeds:
            return own
        return spark.read.schema(OBSERVATIONS).parquet(*self.seeds).unionByName(own)

    def segment_path(self, segment: str) -> str:
        return f"{self.path}/{SEGMENT_COLUMN}={segment}"

    def write_segment(self, rows: DataFrame, segment: str) -> None:
        """Write ``rows`` as the segment ``segment``, replacing an earlier
        write of the same segment. Columns are written by name.

        Each task sorts its rows by series, entity and date before writing
        (no shuffle), so Parquet row-group statistics let the series and
        date filters that jobs push into the scan skip most row groups."""
        (rows.select(*OBSERVATION_COLUMNS).sortWithinPartitions("variable", "entity", "fecha")
         .write.mode("overwrite").parquet(self.segment_path(segment)))

    def read_segments(self, spark: SparkSession, prefix: str) -> DataFrame:
        """Rows of the segments whose id starts with ``prefix``."""
        return (spark.read.schema(SEGMENTED).parquet(self.path)
                .where(F.col(SEGMENT_COLUMN).startswith(prefix)).drop(SEGMENT_COLUMN))


def init_observation_table(spark: SparkSession, store: ObservationStore) -> DataFrame:
    """Create the table's folder, empty, when it does not exist; leave an
    existing table untouched. Returns the table's rows."""
    if not path_exists(spark, store.path):
        (spark.createDataFrame([], SEGMENTED).write.mode("errorifexists")
         .partitionBy(SEGMENT_COLUMN).parquet(store.path))
    return store.read(spark)


def with_load_time(batch: DataFrame, ingested_at: datetime | Column) -> DataFrame:
    """Batch rows in table order, stamped with the load time of their run."""
    stamp = ingested_at if isinstance(ingested_at, Column) else F.lit(
        ingested_at.strftime("%Y-%m-%d %H:%M:%S.%f"))
    return batch.select("variable", "entity", "fecha", "valor",
                        stamp.cast("timestamp_ntz").alias("ingested_at"))


def unseen_rows(batch: DataFrame, stored: DataFrame, batch_rows: int | None = None,
                date_range: tuple | None = None,
                broadcast_rows: int = BROADCAST_BATCH_ROWS) -> DataFrame:
    """Batch rows whose (variable, entity, fecha) is not stored.

    Only keys are compared, by equality, so NULL never matches. ``date_range``
    (the batch's smallest and largest date) prunes the stored side inside the
    Parquet scan. When the batch has at most ``broadcast_rows`` rows, its keys
    are broadcast and the stored table is semi-joined where it is read, which
    avoids shuffling the table; the few stored keys that match then anti-join
    the batch. For larger batches both sides are shuffled, and stored keys are looked
    up among the batch's, so the table is never sorted. A batch of unknown size
    is computed only once, by a plain anti-join.
    """
    keys = list(OBSERVATION_KEY)
    if date_range is not None:
        low, high = date_range
        if low is None:
            stored = stored.where(F.lit(False))
        else:
            stored = stored.where(F.col("fecha").between(F.lit(low), F.lit(high)))
    stored_keys = stored.select(*keys)
    if batch_rows is not None:
        batch_keys = batch.select(*keys).where(F.col("fecha").isNotNull())
        if batch_rows <= broadcast_rows:
            stored_keys = stored_keys.join(F.broadcast(batch_keys.distinct()), keys, "left_semi").distinct()
        else:
            stored_keys = stored_keys.join(batch_keys.hint("shuffle_hash"), keys, "left_semi").hint("shuffle_hash")
    return batch.join(stored_keys, keys, "left_anti")


def first_reports(rows: DataFrame, source: str, clock: str) -> DataFrame:
    """All rows of each key from the first ``source`` that reports it, by ``clock`` and then by ``source``.

    Rows with a NULL in their key equal no other and all stay. The first source of
    a key is a grouped minimum, which Spark combines before it shuffles, and rows
    are kept by a semi-join on key and source, so copies of a key never have to
    meet in one task.
    """
    keys = list(OBSERVATION_KEY)
    whole = reduce(Column.__and__, (F.col(key).isNotNull() for key in keys))
    firsts = rows.where(whole).groupBy(*keys).agg(F.min(F.struct(clock, source)).alias("first"))
    kept = rows.join(firsts.select(*keys, F.col(f"first.{source}").alias(source)), [*keys, source], "left_semi")
    return kept.unionByName(rows.where(~whole))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Cuts the lineage, so recomputation after a lost executor reads the
    written rows instead of re-running a plan whose inputs an append has
    since changed.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class AppendResult:
    """Rows a load appended, counted before the write, and the whole batch."""

    rows: DataFrame
    count: int
    batch: DataFrame


def append_unseen(spark: SparkSession, store: ObservationStore, batch: DataFrame,
                  broadcast_rows: int = BROADCAST_BATCH_ROWS, source: str | None = None) -> AppendResult:
    """Append the batch rows whose key is not stored yet.

    A batch may hold the rows of many runs, told apart by the column ``source``. A
    key is then appended from the first run that reports it, by ``ingested_at``, which
    is what appending run after run comes to, with one scan of the stored table.

    The batch must already carry ``ingested_at``. It is checkpointed, its
    size and date range measured, and the new rows computed and checkpointed
    in turn; they are counted before anything is written, and nothing is
    written when there are none. The write appends files by column name.
    """
    batch = checkpointed(batch.select(*OBSERVATION_COLUMNS, *([source] if source else [])))
    stats = batch.agg(F.count(F.lit(1)).alias("n"), F.min("fecha").alias("lo"),
                      F.max("fecha").alias("hi")).first()
    new_rows = checkpointed(unseen_rows(batch, store.read(spark), stats["n"],
                                        (stats["lo"], stats["hi"]), broadcast_rows))
    if source:
        new_rows = checkpointed(first_reports(new_rows, source, "ingested_at"))
    count = new_rows.count()
    if count:
        store.write_segment(new_rows, f"load-{uuid.uuid4().hex}")
    return AppendResult(new_rows, count, batch)


def revisions(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Pairs of a batch row and a stored row with the same non-NULL key whose
    values differ (both present and unequal, or exactly one NULL)."""
    keys = list(OBSERVATION_KEY)
    left = batch.where(F.col("fecha").isNotNull()).select(*keys, F.col("valor").alias("batch_valor"))
    right = stored.where(F.col("fecha").isNotNull()).select(*keys,
                                                            F.col("valor").alias("stored_valor"))
    differs = ~F.col("stored_valor").eqNullSafe(F.col("batch_valor"))
    return left.join(right, keys).where(differs).select(*keys, "stored_valor", "batch_valor")


def read_series(obs: DataFrame, variable: str, entity: str) -> DataFrame:
    """All stored rows of one series of one entity, dates ascending with
    NULL dates last. Both equalities reach the Parquet scan."""
    return (obs.where((F.col("variable") == F.lit(variable)) & (F.col("entity") == F.lit(entity)))
               .orderBy(F.col("fecha").asc_nulls_last()))


def staging_view_sql(paths: Sequence[str]) -> str:
    """SQL of the staging view: renamed and typed columns over the table's
    Parquet paths. Spark stores a SQL view as text and plans it again on each
    read, so the view lists the table's files anew and reflects appends."""
    columns = ", ".join(OBSERVATION_COLUMNS)
    reads = [f"SELECT {columns} FROM parquet.`{p}`" for p in paths]
    source = " UNION ALL ".join(reads)
    return ("SELECT variable AS nombre_variable, entity, CAST(fecha AS DATE) AS fecha, "
            "CAST(valor AS DOUBLE) AS valor, CAST(ingested_at AS TIMESTAMP_NTZ) AS cargado_en "
            f"FROM ({source})")


def register_staging_view(spark: SparkSession, store: ObservationStore,
                          name: str = "stg_observations") -> DataFrame:
    """Register the staging view over the table and return it."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {staging_view_sql(store.paths())}")
    return spark.table(name)
