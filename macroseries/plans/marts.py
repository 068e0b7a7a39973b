"""Jobs that build the indicator tables from a folder of stored tables.

Each job reads ``observations`` from ``data_dir``, replaces its mart table in the
folder below the shared folder that is kept for ``data_dir``, and returns the
table as read back from storage, sorted by entity and date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.operators import checks
from macroseries.operators import marts as mart_ops
from macroseries.session import kept_dir, new_run_dir
from macroseries.sources import tables
from macroseries.sources.mart_tables import DEFAULT_BUCKETS, current_mart, read_mart, replace_marts, write_mart


def build_all_marts(spark: SparkSession, obs: DataFrame, folder: str, buckets: int = DEFAULT_BUCKETS) -> dict[str, str]:
    """Write all three mart tables to new folders below ``folder``; returns their paths."""
    paths = {}
    for name in mart_ops.MARTS:
        paths[name] = f"{folder}/{name}"
        write_mart(mart_ops.MARTS[name](obs), paths[name], buckets, gathered=name in mart_ops.GATHERED_MARTS)
    return paths


def replace_all_marts(spark: SparkSession, obs: DataFrame, folder: str) -> dict[str, str]:
    """Build all three marts and make them the current ones of a marts folder; returns their paths."""
    return replace_marts(spark, {name: build(obs) for name, build in mart_ops.MARTS.items()}, folder, mart_ops.GATHERED_MARTS)


def _mart_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    folder = kept_dir(spark, "marts", data_dir)
    replace_marts(spark, {name: mart_ops.MARTS[name](tables.observations(spark, data_dir))}, folder, mart_ops.GATHERED_MARTS)
    return current_mart(spark, folder, name).orderBy("entity", "fecha")


def fx_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange-rate gap mart, per entity and date."""
    return _mart_job(spark, data_dir, "fx_gap")


def monetary_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monetary aggregates mart, per entity and date."""
    return _mart_job(spark, data_dir, "monetary_aggregates")


def private_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Private-credit mart, per entity and date."""
    return _mart_job(spark, data_dir, "private_credit")


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all three marts; returns one row per mart with its path, row
    count, number of entities and date range, read from the written tables."""
    paths = replace_all_marts(spark, tables.observations(spark, data_dir), kept_dir(spark, "marts", data_dir))
    summaries = [
        read_mart(spark, path, name).agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("entity").alias("entities"),
            F.min("fecha").alias("first_fecha"),
            F.max("fecha").alias("last_fecha"),
        ).select(F.lit(name).alias("mart"), F.lit(path).alias("path"), "*")
        for name, path in paths.items()
    ]
    out = summaries[0]
    for part in summaries[1:]:
        out = out.unionByName(part)
    return out


def publish_checked_marts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the three marts, publish the rows that pass all checks and hold back the others.

    The published marts are the current ones of the marts folder ``path``, by default
    the folder kept for ``data_dir``. Each run's full marts go to a new folder below
    it, where ``held_back`` rows lie apart with their ``failed_checks``. Returns, per
    mart and entity, how many rows were built, published and failed each check.
    """
    path = path or kept_dir(spark, "checked_marts", data_dir)
    obs = tables.observations(spark, data_dir)
    run = new_run_dir(spark, "publish_checked_marts")
    passed, counts = {}, []
    for name, build in mart_ops.MARTS.items():
        rows = checks.with_failed_checks(build(obs), name).withColumn("held_back", F.size("failed_checks") > 0)
        rows.write.partitionBy("held_back").parquet(f"{run}/{name}")
        checked = spark.read.schema(rows.schema).parquet(f"{run}/{name}")
        passed[name] = checked.where("not held_back").drop("failed_checks", "held_back")
        counts.append(checks.held_back_counts(checked, name))
    replace_marts(spark, passed, path)
    return reduce(DataFrame.unionByName, counts)
