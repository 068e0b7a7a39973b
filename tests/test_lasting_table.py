"""Daily refreshes of one lasting observation table."""

from macroseries.plans import loads
from macroseries.sources import tables
from tests.oracle import data_dir


def test_a_second_refresh_adds_only_rows_without_a_date(spark, tmp_path):
    folder, path = data_dir("sf0.001"), str(tmp_path / "observations")
    loads.daily_refresh(spark, folder, path, str(tmp_path / "marts-1")).collect()
    first = spark.read.parquet(path)
    rows, undated = first.count(), first.where("fecha is null").count()
    assert rows == loads.append_new_observations(spark, folder).count() > 0
    report = loads.daily_refresh(spark, folder, path, str(tmp_path / "marts-2"))
    assert report.count() == 20
    second = spark.read.parquet(path)
    assert second.count() == rows + undated and second.where("fecha is null").count() == 2 * undated


def test_a_refresh_applies_only_the_named_runs(spark, tmp_path):
    path = str(tmp_path / "observations")
    loads.daily_refresh(spark, data_dir("sf0.001"), path, run_ids=[]).collect()
    assert spark.read.schema(tables.TABLES["observations"]).parquet(path).count() == 0
