"""Jobs that keep the stored observation table in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.operators import repair, store
from macroseries.operators.series_store import SeriesStore
from macroseries.operators.store import ObservationStore
from macroseries.plans.loads import Landed, seeded_store
from macroseries.plans.marts import replace_all_marts
from macroseries.schemas import OBSERVATIONS
from macroseries.session import kept_dir, new_run_dir
from macroseries.sources import batch as batches
from macroseries.sources import tables


def repair_stored_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write a repaired copy of the stored table, from which every mart has unique dates.

    ``path`` is a new folder. The repaired table lies in ``observations`` below it,
    and all other rows, with the reason why they were taken out, in
    ``quarantine``. Returns the repaired table.
    """
    path = path or new_run_dir(spark, "repair_stored_table")
    obs = tables.observations(spark, data_dir)
    repair.quarantined_rows(obs).write.parquet(f"{path}/quarantine")
    repair.kept_rows(obs).write.parquet(f"{path}/observations")
    return spark.read.schema(OBSERVATIONS).parquet(f"{path}/observations")


def observation_store_by_series(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rewrite the stored table to the new folder ``path`` so that each series lies apart; returns it as read back."""
    table = SeriesStore(path or new_run_dir(spark, "observation_store_by_series"))
    table.write_segment(tables.observations(spark, data_dir), "rewrite")
    return table.read(spark)


def load_runs_at_once(spark: SparkSession, table: ObservationStore, landed: Landed, runs: DataFrame) -> DataFrame:
    """Apply ``runs``, in order of as_of and run_id, with one scan of the stored table.

    A row is appended if its key is neither stored nor reported by an earlier run,
    which is what applying the runs one by one comes to. Returns run_id, as_of,
    batch_rows, appended_rows, and stored_rows: the table's rows after that run.
    """
    runs = store.checkpointed(runs)
    ids = [r["run_id"] for r in runs.select("run_id").collect()]  # a few rows for each loader
    chosen = F.col("run_id").isin(ids)
    batch = batches.stamped_batch(landed.page_bodies.where(chosen), landed.quote_bodies.where(chosen), runs, landed.series_ids)
    before = table.read(spark).count()
    loaded = store.append_unseen(spark, table, batch, source="run_id")
    count = lambda df, name: df.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))
    report = (runs.join(count(loaded.batch, "batch_rows"), "run_id", "left").join(count(loaded.rows, "appended_rows"), "run_id", "left")
              .fillna(0, ["batch_rows", "appended_rows"]))
    so_far = Window.orderBy("as_of", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return report.select("run_id", "as_of", "batch_rows", "appended_rows", (F.lit(before) + F.sum("appended_rows").over(so_far)).alias("stored_rows"))


def lasting_store_refresh(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Add every completed run to one lasting observation table, and replace the three marts built from it.

    Table and marts lie in ``path``, by default in the folder kept for ``data_dir``.
    The table starts out with the stored observations. Starting the job again
    appends only rows without a date. Returns what each run added.
    """
    path = path or kept_dir(spark, "lasting_store", data_dir)
    landed = Landed.read(spark, data_dir)
    table = seeded_store(spark, data_dir, "lasting_store", f"{path}/observations")
    report = load_runs_at_once(spark, table, landed, landed.load_runs.where(F.col("status") == "completed"))
    replace_all_marts(spark, table.read(spark), f"{path}/marts")
    return report
