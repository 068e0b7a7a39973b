"""Load jobs: apply landed runs to the observation table, and what follows.

The stored table given in ``data_dir`` is read-only here, so each job that
writes starts a table of its own in a fresh folder below the shared folder,
seeded with the given table: appends go to the new folder, reads see seed
and appends together. Every loader has runs of its own, so a job may apply many:
all go into one batch, and each row is stamped with the ``as_of`` of its run.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.dates import iso_date, lookback_start_date
from macroseries.operators import checks, profiles, store
from macroseries.operators import marts as mart_ops
from macroseries.operators.store import AppendResult, ObservationStore
from macroseries.plans.marts import build_all_marts, replace_all_marts
from macroseries.schemas import OBSERVATION_COLUMNS
from macroseries.session import new_run_dir
from macroseries.sources import batch as batches
from macroseries.sources import tables
from macroseries.sources.catalog_table import catalog_series, paged_series_ids
from macroseries.sources.mart_tables import bucket_count, entity_bucket, read_mart, write_mart
from macroseries.sources.quarantine import bad_responses

OBSERVED_COLUMNS = ("variable", "entity", "fecha", "valor")


@dataclass
class Landed:
    """The landed responses and run log a load reads."""

    page_bodies: DataFrame
    quote_bodies: DataFrame
    load_runs: DataFrame
    series_ids: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Landed":
        return cls(tables.page_bodies(spark, data_dir), tables.quote_bodies(spark, data_dir),
                   tables.load_runs(spark, data_dir),
                   paged_series_ids(tables.series_catalog(spark, data_dir)))

    def runs(self, mode: str, status: str) -> list[Row]:
        """The runs of a mode and status, in order of their clock. The run
        log holds a few rows per loader, so it is read on the driver."""
        return (self.load_runs.where((F.col("mode") == mode) & (F.col("status") == status))
                .orderBy("as_of", "run_id").collect())

    def batch(self, runs: list[Row], strict: bool = True) -> DataFrame:
        """The decoded rows of ``runs`` with their run_id, stamped with the run's clock."""
        chosen = F.col("run_id").isin([run["run_id"] for run in runs])
        return batches.stamped_batch(self.page_bodies.where(chosen), self.quote_bodies.where(chosen),
                                     self.load_runs.where(chosen), self.series_ids, strict)

    def comparable(self, stored: DataFrame, runs: list[Row]) -> DataFrame:
        """The rows of ``stored`` whose dates the batch of ``runs`` can reach: none lies before all request windows."""
        chosen = F.col("run_id").isin([run["run_id"] for run in runs])
        starts = (self.page_bodies.where(chosen).select(iso_date(F.col("desde")).alias("start"))
                  .unionByName(self.load_runs.where(chosen).select(lookback_start_date(F.col("as_of"), F.col("days")).alias("start"))))
        return stored.where(F.col("fecha") >= F.lit(starts.agg(F.min("start")).first()[0]))


def seeded_store(spark: SparkSession, data_dir: str, job: str, path: str | None = None) -> ObservationStore:
    """A writable observation table seeded with the one in ``data_dir``: the
    lasting one at ``path``, created if absent, or a new one for this run."""
    table = ObservationStore(path or f"{new_run_dir(spark, job)}/observations",
                             (tables.table_path(data_dir, "observations"),))
    store.init_observation_table(spark, table)
    return table


def apply_runs(spark: SparkSession, table: ObservationStore, landed: Landed,
               runs: list[Row]) -> AppendResult:
    """Apply runs as if one after another in order of their clocks, with one scan of the stored table."""
    return store.append_unseen(spark, table, landed.batch(runs), source="run_id")


def stored_rows_report(spark: SparkSession, table: ObservationStore, names: list[str]) -> DataFrame:
    """Stored rows of every catalog series after a load; 0 when none."""
    counts = (table.read(spark).where(F.col("variable").isin(names)).groupBy("variable")
              .agg(F.count(F.lit(1)).alias("stored_rows")))
    listed = spark.createDataFrame([(n,) for n in names], "variable string")
    return (listed.join(counts, "variable", "left")
            .select("variable", F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows")))


def _load_and_report(spark: SparkSession, data_dir: str, mode: str, job: str) -> DataFrame:
    landed = Landed.read(spark, data_dir)
    table = seeded_store(spark, data_dir, job)
    apply_runs(spark, table, landed, landed.runs(mode, "completed"))
    names = catalog_series(tables.series_catalog(spark, data_dir))
    return stored_rows_report(spark, table, names)


def historical_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the completed historical run and report stored rows per series."""
    return _load_and_report(spark, data_dir, "historical", "historical_backfill")


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the completed 45-day incremental run and report stored rows per series."""
    return _load_and_report(spark, data_dir, "incremental", "incremental_load")


def append_new_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the completed incremental run's unseen rows; returns them."""
    landed = Landed.read(spark, data_dir)
    table = seeded_store(spark, data_dir, "append_new_observations")
    return apply_runs(spark, table, landed, landed.runs("incremental", "completed")).rows.select(*OBSERVATION_COLUMNS)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stopped incremental run's landed responses, then its
    completed rerun; returns every appended row."""
    landed = Landed.read(spark, data_dir)
    table = seeded_store(spark, data_dir, "resume_stopped_load")
    runs = landed.runs("incremental", "stopped") + landed.runs("incremental", "completed")
    return apply_runs(spark, table, landed, runs).rows.select(*OBSERVATION_COLUMNS)


def unseen_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the completed incremental run's rows a load would append."""
    landed = Landed.read(spark, data_dir)
    runs = landed.runs("incremental", "completed")
    stored = landed.comparable(tables.observations(spark, data_dir), runs)
    return store.unseen_rows(landed.batch(runs), stored).select(*OBSERVED_COLUMNS)


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values the completed incremental run reports differently from storage."""
    landed = Landed.read(spark, data_dir)
    runs = landed.runs("incremental", "completed")
    return store.revisions(landed.batch(runs), landed.comparable(tables.observations(spark, data_dir), runs))


def run_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's decoded paged rows and quotes in one long batch."""
    landed = Landed.read(spark, data_dir)
    return batches.run_batch(landed.page_bodies, landed.quote_bodies, landed.load_runs,
                             landed.series_ids)


def ingestion_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: responses landed, failures, decoded rows, and rows new to
    the stored table as given."""
    landed = Landed.read(spark, data_dir)
    obs = tables.observations(spark, data_dir)
    bad = bad_responses(landed.page_bodies, landed.quote_bodies).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("failed"))
    responses = (landed.page_bodies.select("run_id").unionByName(landed.quote_bodies.select("run_id"))
                 .groupBy("run_id").agg(F.count(F.lit(1)).alias("responses")))
    rows = batches.run_batch(landed.page_bodies, landed.quote_bodies, landed.load_runs,
                             landed.series_ids, strict=False)
    decoded = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("decoded_rows"))
    new = (store.unseen_rows(rows, obs).groupBy("run_id")
           .agg(F.count(F.lit(1)).alias("new_rows")))
    zero = F.lit(0).cast("long")
    return (landed.load_runs.select("run_id", "mode", "status")
            .join(responses, "run_id", "left").join(bad, "run_id", "left")
            .join(decoded, "run_id", "left").join(new, "run_id", "left")
            .select("run_id", "mode", "status",
                    *[F.coalesce(c, zero).alias(c)
                      for c in ("responses", "failed", "decoded_rows", "new_rows")]))


def daily_refresh(spark: SparkSession, data_dir: str, table_path: str | None = None,
                  marts_path: str | None = None, run_ids: Collection[int] | None = None) -> DataFrame:
    """Daily entry point: apply the completed incremental runs, rebuild the
    three marts from the updated table, then grade all twenty checks on the
    staging rows and the rebuilt marts. Returns the quality report; a failed
    check does not stop the job, the caller decides.

    With ``table_path`` the rows are added to the lasting table there, so each
    day builds on the days before. ``run_ids`` names the runs to apply, for
    instance those since the last refresh; by default all are. ``marts_path`` is
    the marts folder whose current marts are replaced."""
    landed = Landed.read(spark, data_dir)
    table = seeded_store(spark, data_dir, "daily_refresh", table_path)
    runs = [run for run in landed.runs("incremental", "completed") if run_ids is None or run["run_id"] in run_ids]
    apply_runs(spark, table, landed, runs)
    paths = replace_all_marts(spark, table.read(spark), marts_path or new_run_dir(spark, "daily_refresh-marts"))
    marts = {name: read_mart(spark, path, name) for name, path in paths.items()}
    return checks.quality_report(table.read(spark), marts)


def refresh_touched_entities(spark: SparkSession, table: ObservationStore, appended: DataFrame, paths: dict[str, str], buckets: int) -> DataFrame:
    """Bring marts built before a load up to date, rewriting only the buckets of entities that it touched.

    ``appended`` has the rows that the load added to ``table``. A mart is touched by
    dated rows of its own series alone. Returns, per mart, the entities touched, the
    buckets rewritten and the mart's rows afterwards.
    """
    bucket = entity_bucket(F.col("entity"), buckets)
    summaries = []
    for name, path in paths.items():
        own = appended.where(F.col("variable").isin(*mart_ops.MART_SERIES[name]) & F.col("fecha").isNotNull())
        touched = own.agg(F.collect_set(bucket).alias("buckets"), F.countDistinct("entity").alias("entities")).first()
        if touched["buckets"]:
            scope = table.read(spark).where(bucket.isin(touched["buckets"]))
            write_mart(mart_ops.MARTS[name](scope), path, buckets, only_touched_buckets=True)
        summaries.append(read_mart(spark, path, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("mart"), F.lit(touched["entities"]).cast("long").alias("touched_entities"),
            F.lit(len(touched["buckets"])).cast("long").alias("refreshed_buckets"), "rows"))
    return reduce(DataFrame.unionByName, summaries)


def incremental_mart_refresh(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """After a load, rebuild the marts only for the entities it touched.

    The marts are built once from the table before the load, in the new folder
    ``path``. The completed incremental run is then applied, and each mart is
    refreshed; it then equals a full rebuild.
    """
    landed = Landed.read(spark, data_dir)
    path = path or new_run_dir(spark, "incremental_mart_refresh")
    table = ObservationStore(f"{path}/observations", (tables.table_path(data_dir, "observations"),))
    store.init_observation_table(spark, table)
    buckets = bucket_count(table.read(spark).agg(F.approx_count_distinct("entity")).first()[0])
    paths = build_all_marts(spark, table.read(spark), f"{path}/marts", buckets)
    appended = apply_runs(spark, table, landed, landed.runs("incremental", "completed")).rows
    return refresh_touched_entities(spark, table, appended, paths, buckets)


def mart_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a daily refresh changes in each mart, per entity.

    The marts are built from the table before the load, the completed
    incremental run is applied, and the marts are built again. Returns, per
    mart and entity with any change, rows before and after, rows added and
    removed, and dates whose rows changed: the audit of one refresh.
    """
    landed = Landed.read(spark, data_dir)
    folder = new_run_dir(spark, "mart_rebuild_diff")
    table = ObservationStore(f"{folder}/observations", (tables.table_path(data_dir, "observations"),))
    store.init_observation_table(spark, table)
    before = build_all_marts(spark, table.read(spark), f"{folder}/before")
    apply_runs(spark, table, landed, landed.runs("incremental", "completed"))
    after = build_all_marts(spark, table.read(spark), f"{folder}/after")
    parts = [profiles.table_diff(read_mart(spark, before[name], name),
                                 read_mart(spark, after[name], name))
             .select(F.lit(name).alias("mart"), "entity", "rows_before", "rows_after",
                     "added_rows", "removed_rows", "changed_dates")
             for name in before]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def init_observation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the observation table in ``data_dir`` if absent; returns its rows."""
    table = ObservationStore(tables.table_path(data_dir, "observations"))
    return store.init_observation_table(spark, table)


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored M2 rows of the first entity (by code) holding any, by date."""
    obs = tables.observations(spark, data_dir)
    m2 = obs.where(F.col("variable") == F.lit("m2"))
    first = m2.agg(F.min("entity").alias("entity"))
    return (m2.join(first, "entity", "left_semi")
              .orderBy(F.col("fecha").asc_nulls_last())
              .select(*tables.TABLES["observations"].fieldNames()))


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view over the stored table: renamed, typed, not stored."""
    table = ObservationStore(tables.table_path(data_dir, "observations"))
    return store.register_staging_view(spark, table)
