"""Sink and reader of the indicator tables.

A mart table is a Parquet folder partitioned by ``entity_bucket``, a stable
hash of the entity. A full build writes a new folder; a refresh after a
load overwrites only the buckets of entities the load touched (dynamic
partition overwrite), so the refresh rewrites a bounded share of the table
and leaves the rest in place. Within each file rows are sorted by entity and
date, which keeps Parquet row-group statistics selective for both.

A marts folder keeps the marts at one place from refresh to refresh. Each
refresh writes complete new builds beside the old ones and then adds them to the
folder's log, which makes them the current ones: readers get either the old or
the new marts, never a mix, and a refresh that fails changes nothing for them.
Old builds are not removed, as running jobs may still read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macroseries.operators.marts import MARTS
from macroseries.schemas import OBSERVATIONS

BUCKET_COLUMN = "entity_bucket"
BUILD_COLUMN = "build"
BUILD_LOG = "mart string, build string"
DEFAULT_BUCKETS = 16
ENTITIES_PER_BUCKET, MOST_BUCKETS = 8, 4096


def entity_bucket(entity: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Stable bucket of an entity code in ``[0, buckets)``."""
    return F.pmod(F.xxhash64(entity), F.lit(buckets)).cast("int")


def bucket_count(entities: int) -> int:
    """Buckets of a mart that is refreshed by bucket: a touched entity has few others rewritten with it."""
    return min(max(entities // ENTITIES_PER_BUCKET, DEFAULT_BUCKETS), MOST_BUCKETS)


def mart_schema(spark: SparkSession, name: str) -> T.StructType:
    """Output schema of a mart, derived from its operator without running it."""
    empty = spark.createDataFrame([], OBSERVATIONS)
    return MARTS[name](empty).schema


def write_mart(df: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS,
               only_touched_buckets: bool = False, gathered: bool = False) -> None:
    """Write a mart table.

    With ``only_touched_buckets`` the write replaces just the buckets present
    in ``df`` (dynamic partition overwrite), for a table built in the same run;
    otherwise ``path`` must be new.
    Rows are clustered before the write, so each task writes few files: the many
    buckets of ``bucket_count`` hold few entities each and become one file each, while
    the entities of a larger bucket are spread over tasks. ``gathered`` says that ``df``
    has each entity's rows in one task already; larger buckets are then not shuffled again.
    """
    out = df.withColumn(BUCKET_COLUMN, entity_bucket(F.col("entity"), buckets))
    if buckets > DEFAULT_BUCKETS:
        out = out.repartition(BUCKET_COLUMN)
    elif not gathered:
        out = out.repartition(BUCKET_COLUMN, "entity")
    writer = out.sortWithinPartitions(BUCKET_COLUMN, "entity", "fecha").write.partitionBy(BUCKET_COLUMN)
    if only_touched_buckets:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_mart(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a mart table back with its declared schema, without the bucket."""
    schema = mart_schema(spark, name).add(BUCKET_COLUMN, T.IntegerType())
    return spark.read.schema(schema).parquet(path).drop(BUCKET_COLUMN)


def replace_marts(spark: SparkSession, marts: dict[str, DataFrame], folder: str, gathered: Collection[str] = ()) -> dict[str, str]:
    """Make ``marts``, by name, the current ones of a marts folder; returns the paths of the new builds.

    For those named in ``gathered`` see ``write_mart``.
    """
    build = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    paths = {name: f"{folder}/{name}/{BUILD_COLUMN}={build}" for name in marts}
    for name, df in marts.items():
        write_mart(df, paths[name], gathered=name in gathered)
    log = spark.createDataFrame([(name, build) for name in marts], BUILD_LOG)
    log.coalesce(1).write.mode("append").parquet(f"{folder}/builds")  # one file: all marts change together
    return paths


def current_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The mart that the last refresh of a marts folder left."""
    builds = spark.read.schema(BUILD_LOG).parquet(f"{folder}/builds").where(F.col("mart") == name)
    build = builds.agg(F.max(BUILD_COLUMN)).first()[0]
    if build is None:
        raise ValueError(f"{folder} holds no {name}")
    return read_mart(spark, f"{folder}/{name}/{BUILD_COLUMN}={build}", name)
