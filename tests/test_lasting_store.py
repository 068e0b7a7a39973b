"""The lasting observation table and the marts kept beside it."""

from pyspark.sql import functions as F

from macroseries.operators.marts import MARTS
from macroseries.operators.store import ObservationStore
from macroseries.plans import loads, marts, upkeep
from macroseries.session import kept_dir
from macroseries.sources import tables
from macroseries.sources.mart_tables import current_mart
from tests.oracle import data_dir


def same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_a_second_start_adds_only_undated_rows_and_leaves_one_copy_of_each_mart(spark, tmp_path):
    folder, path = data_dir("sf0.001"), str(tmp_path)
    table = ObservationStore(f"{path}/observations", (tables.table_path(folder, "observations"),))
    first = upkeep.lasting_store_refresh(spark, folder, path).orderBy("as_of", "run_id").collect()
    given = tables.observations(spark, folder).count()
    for row, before in zip(first, [given, *(r.stored_rows for r in first)]):
        assert row.stored_rows == before + row.appended_rows
    assert table.read(spark).count() == first[-1].stored_rows > given
    dated = table.read(spark).where("fecha is not null").count()
    added = upkeep.lasting_store_refresh(spark, folder, path).agg(F.sum("appended_rows")).first()[0]
    assert table.read(spark).count() == first[-1].stored_rows + added
    assert table.read(spark).where("fecha is not null").count() == dated
    for name, build in MARTS.items():
        assert current_mart(spark, f"{path}/marts", name).count() == build(table.read(spark)).count()


def test_runs_applied_at_once_equal_runs_applied_in_turn(spark, tmp_path):
    folder = data_dir("sf0.01")
    landed = loads.Landed.read(spark, folder)
    at_once, in_turn = (loads.seeded_store(spark, folder, "test", str(tmp_path / name)) for name in ("once", "turn"))
    upkeep.load_runs_at_once(spark, at_once, landed, landed.load_runs)
    for run in landed.load_runs.orderBy("as_of", "run_id").collect():
        loads.apply_runs(spark, in_turn, landed, [run])
    assert same(at_once.read(spark), in_turn.read(spark))


def test_building_the_marts_again_replaces_them(spark):
    folder = data_dir("sf0.001")
    kept = kept_dir(spark, "marts", folder)
    first = marts.build_marts(spark, folder).collect()
    second = marts.build_marts(spark, folder).collect()
    assert {r.mart: r.rows for r in first} == {r.mart: r.rows for r in second} == {name: current_mart(spark, kept, name).count() for name in MARTS}
    assert {r.path for r in first}.isdisjoint(r.path for r in second)
    for name, build in MARTS.items():
        expected = build(tables.observations(spark, folder))
        growth = [c for c in expected.columns if "30d" in c]  # open where dates repeat
        assert same(current_mart(spark, kept, name).drop(*growth), expected.drop(*growth))
