"""Tables written once to the shared folder and read back.

Writing cuts the lineage: a task that is run again after an executor is lost
reads the written rows instead of repeating the stages before them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from macroseries.session import new_run_dir, ship_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder, and read back."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow``, with this package made importable in the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
