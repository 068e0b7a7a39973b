"""Loads over a run log that holds runs of many loaders."""

from pyspark.sql import functions as F

from macroseries.plans import loads
from macroseries.schemas import TABLES
from macroseries.sources import tables
from tests.oracle import data_dir


def with_loaders(spark, folder, count):
    """The smallest tables, repeated for ``count`` made-up loaders with runs and entities of their own."""
    loader = spark.range(count).withColumnRenamed("id", "loader")
    shifts = {"run_id": F.col("run_id") + 10 * F.col("loader"), "body_id": F.col("body_id") + 1_000_000 * F.col("loader"),
              "entity": F.concat("loader", F.lit("-"), "entity")}
    for name in TABLES:
        rows = tables.read_table(spark, data_dir("sf0.001"), name)
        if name != "series_catalog":
            rows = rows.crossJoin(loader).withColumns({c: shift for c, shift in shifts.items() if c in rows.columns}).drop("loader")
        rows.write.parquet(tables.table_path(folder, name))
    return folder


def scans(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_previews_read_the_tables_as_often_for_many_loaders_as_for_one(spark, tmp_path):
    one, three = (with_loaders(spark, str(tmp_path / str(n)), n) for n in (1, 3))
    for job in (loads.revision_report, loads.unseen_observations):
        assert scans(job(spark, three)) == scans(job(spark, one)) > 0
        assert job(spark, three).count() == 3 * job(spark, one).count() > 0


def test_a_load_of_many_loaders_appends_one_segment(spark, tmp_path):
    data = with_loaders(spark, str(tmp_path / "data"), 3)
    landed, table = loads.Landed.read(spark, data), loads.seeded_store(spark, data, "test", str(tmp_path / "table"))
    loaded = loads.apply_runs(spark, table, landed, landed.runs("historical", "completed"))
    assert spark.read.parquet(table.path).select("load_segment").distinct().count() == 1
    assert loaded.rows.groupBy("run_id").count().count() == 3
