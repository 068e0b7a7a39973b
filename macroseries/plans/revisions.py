"""Jobs over the revisions that loading ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.operators import readings, vintages
from macroseries.operators.store import checkpointed
from macroseries.plans.loads import Landed
from macroseries.schemas import OBSERVATION_KEY
from macroseries.session import new_run_dir
from macroseries.sources import batch as batches
from macroseries.sources import tables


def all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows at their load time and the rows of every run, stopped ones too, at the run's clock.

    A response that does not parse is passed over for the latest one of its request that does.
    """
    landed = Landed.read(spark, data_dir)
    clocks = landed.load_runs.select("run_id", F.col("as_of").alias("reported_at"))
    batch = batches.run_batch(landed.page_bodies, landed.quote_bodies, landed.load_runs, landed.series_ids, strict=False)
    stored = tables.observations(spark, data_dir).withColumnRenamed("ingested_at", "reported_at")
    return stored.unionByName(batch.join(clocks, "run_id").drop("run_id"))


def value_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value ever reported for a series, entity and date, with the period in which it stood."""
    return vintages.value_vintages(all_reports(spark, data_dir))


def apply_revisions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write a table with the latest reported value of every observation, and return the indicator readings that it changes.

    The table (variable, entity, fecha, valor) goes to the new folder ``path``; the
    stored observations stay as they are.
    """
    values = checkpointed(readings.first_and_latest_values(value_vintages(spark, data_dir)))
    values.select(*OBSERVATION_KEY, "valor").write.parquet(path or new_run_dir(spark, "apply_revisions"))
    return readings.changed_readings(values)
