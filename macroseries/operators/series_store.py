"""An observation table in which each series lies apart, so reading one opens only its files.

Series are told apart by name exactly as written. File systems and partition
folders are not that exact (they may fold case, trim, or take an empty name for none), so
folders are named after a hash of the name, and the name itself stays in the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macroseries.schemas import OBSERVATION_COLUMNS, OBSERVATIONS

SERIES_COLUMN = "series"
LAID_OUT = T.StructType(OBSERVATIONS.fields + [T.StructField(SERIES_COLUMN, T.StringType())])


def series_folder(variable: Column) -> Column:
    """The folder value of a series name; rows without a name have one of their own."""
    return F.coalesce(F.concat(F.lit("name-"), F.sha2(variable.cast("binary"), 256)), F.lit("unnamed"))


@dataclass(frozen=True)
class SeriesStore:
    """An observation table laid out by series. Loads append to it as to any other
    (``store.append_unseen``); it supports one writer at a time."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole table."""
        return self._rows(spark).select(*OBSERVATION_COLUMNS)

    def read_series(self, spark: SparkSession, variable: str | None) -> DataFrame:
        """The rows of one series by exact name, or of those without a name; other series' files are not opened."""
        own = self._rows(spark).where(F.col(SERIES_COLUMN) == series_folder(F.lit(variable).cast("string")))
        return own.where(F.col("variable").eqNullSafe(F.lit(variable))).select(*OBSERVATION_COLUMNS)

    def write_segment(self, rows: DataFrame, segment: str) -> None:
        """Append ``rows``; files of one append need no folder of their own here, so ``segment`` is not used.

        Rows are dealt over tasks by ranges of series and entity: a task writes to few
        series, and a series of any size is shared by many tasks.
        """
        (rows.select(*OBSERVATION_COLUMNS, series_folder(F.col("variable")).alias(SERIES_COLUMN))
         .repartitionByRange(SERIES_COLUMN, "entity", "fecha").sortWithinPartitions(SERIES_COLUMN, "entity", "fecha")
         .write.mode("append").partitionBy(SERIES_COLUMN).parquet(self.path))

    def _rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LAID_OUT).parquet(self.path)
