"""Refreshing marts for the entities that a load touched."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from macroseries.operators.marts import MARTS
from macroseries.operators.store import ObservationStore
from macroseries.plans import loads
from macroseries.plans.marts import build_all_marts
from macroseries.sources import tables
from macroseries.sources.mart_tables import bucket_count, read_mart, write_mart
from tests.builders import observations
from tests.oracle import data_dir


def same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_refreshed_marts_equal_a_full_rebuild(spark, tmp_path, name):
    folder, path = data_dir(name), str(tmp_path / "run")
    report = {r["mart"]: r for r in loads.incremental_mart_refresh(spark, folder, path).collect()}
    table = ObservationStore(f"{path}/observations", (tables.table_path(folder, "observations"),)).read(spark)
    assert table.count() > tables.observations(spark, folder).count()
    for mart, build in MARTS.items():
        found, expected = read_mart(spark, f"{path}/marts/{mart}", mart), build(table)
        growth = [c for c in expected.columns if "30d" in c]  # open where dates repeat
        assert same(found.drop(*growth), expected.drop(*growth))
        assert report[mart]["rows"] == expected.count()


def test_only_buckets_of_touched_entities_are_written(spark, tmp_path):
    path, buckets = str(tmp_path), 64
    names = ("tipo_cambio_minorista", "dolar_blue", "m2", "base_monetaria")
    obs = lambda entity, day: observations(spark, [(name, day, 2.0) for name in names], entity)
    table = ObservationStore(f"{path}/observations")
    for entity in "ABCDEF":
        table.write_segment(obs(entity, "2024-01-01"), entity)
    paths = build_all_marts(spark, table.read(spark), f"{path}/marts", buckets)
    files = lambda mart: {str(p) for p in Path(paths[mart]).rglob("*.parquet")}
    before = {mart: files(mart) for mart in MARTS}
    added = obs("C", "2024-01-02").where("variable in ('m2', 'base_monetaria')")
    table.write_segment(added, "later")
    report = {r["mart"]: tuple(r)[1:] for r in loads.refresh_touched_entities(spark, table, added, paths, buckets).collect()}
    assert report == {"fx_gap": (0, 0, 6), "monetary_aggregates": (1, 1, 7), "private_credit": (0, 0, 0)}
    assert files("fx_gap") == before["fx_gap"]
    assert len(before["monetary_aggregates"] - files("monetary_aggregates")) == 1


def test_buckets_grow_with_the_entities():
    assert [bucket_count(n) for n in (0, 100, 8000, 10**9)] == [16, 16, 1000, 4096]


def test_each_of_many_small_buckets_is_one_file(spark, tmp_path):
    rows = spark.range(200).selectExpr("concat('E', id) entity", "date'2024-01-02' fecha", "1.0 m2")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        write_mart(rows, str(tmp_path / "mart"), 25)
    finally:
        spark.conf.set(setting, before)
    files = list((tmp_path / "mart").glob("*/*.parquet"))
    assert len(files) == len({file.parent for file in files}) == 25


def jobs_of(spark, action, name):
    """How many jobs ``action`` starts; each shuffle is one."""
    context = spark.sparkContext
    context.setJobGroup(name, name)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return len(context.statusTracker().getJobIdsForGroup(name))


def test_marts_with_growth_are_written_without_another_shuffle(spark, tmp_path):
    obs = tables.observations(spark, data_dir("sf0.001"))
    computed = sum(jobs_of(spark, MARTS[m](obs).write.format("noop").mode("overwrite").save, f"compute-{m}") for m in MARTS)
    written = jobs_of(spark, lambda: build_all_marts(spark, obs, str(tmp_path)), "write-marts")
    assert written == computed + 1  # the exchange-rate gap looks back at no rows, so it is gathered for its files


def test_each_entity_lies_in_one_file_by_date(spark, tmp_path):
    obs = tables.observations(spark, data_dir("sf0.001"))
    for path in build_all_marts(spark, obs, str(tmp_path)).values():
        files = [[(r["entity"], r["fecha"]) for r in pq.ParquetFile(file).read(["entity", "fecha"]).to_pylist()] for file in Path(path).glob("*/*.parquet")]
        assert files and all(rows == sorted(rows) for rows in files)
        entities = [entity for rows in files for entity in {entity for entity, _ in rows}]
        assert len(entities) == len(set(entities))
