"""The append-only observation table: first write wins, reruns are safe."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from macroseries.operators import store
from macroseries.operators.store import ObservationStore
from tests.builders import observations

RUN_CLOCK = datetime(2024, 1, 10, 9, 0)


def _table(spark, tmp_path, seed_rows=None):
    table = ObservationStore(str(tmp_path / "observations"))
    store.init_observation_table(spark, table)
    if seed_rows is not None:
        table.write_segment(seed_rows, "seed")
    return table


def _batch(spark):
    rows = [("m2", "2024-01-01", 999.0), ("m2", "2023-12-20", 90.0), ("m2", "2024-01-02", 101.0),
            ("m2", "2024-01-02", 102.0), ("base_monetaria", "2024-01-01", 50.0), ("m2", None, 7.0)]
    return store.with_load_time(observations(spark, rows), RUN_CLOCK)


def test_first_write_wins_and_reruns_add_only_null_dates(spark, tmp_path):
    table = _table(spark, tmp_path, observations(spark, [("m2", "2024-01-01", 100.0)]))
    first = store.append_unseen(spark, table, _batch(spark))
    assert first.count == 5
    assert table.read(spark).count() == 6
    kept = table.read(spark).where((F.col("variable") == "m2") & (F.col("fecha") == "2024-01-01"))
    assert [r.valor for r in kept.collect()] == [100.0]
    second = store.append_unseen(spark, table, _batch(spark))
    assert second.count == 1
    assert second.rows.first().fecha is None
    assert table.read(spark).count() == 7


def test_appended_rows_carry_the_run_clock(spark, tmp_path):
    table = _table(spark, tmp_path)
    result = store.append_unseen(spark, table, _batch(spark))
    assert {r.ingested_at for r in result.rows.collect()} == {RUN_CLOCK}


def test_shuffled_anti_join_agrees_with_broadcast_probe(spark, tmp_path):
    table = _table(spark, tmp_path, observations(spark, [("m2", "2024-01-01", 100.0)]))
    batch = _batch(spark)
    probe = store.unseen_rows(batch, table.read(spark), batch_rows=6)
    shuffled = store.unseen_rows(batch, table.read(spark), batch_rows=6, broadcast_rows=0)
    assert sorted(map(tuple, probe.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)


def test_a_large_batch_is_compared_without_sorting_the_table(spark, tmp_path):
    table = _table(spark, tmp_path, observations(spark, [("m2", "2024-01-01", 100.0)]))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # small tables would be broadcast otherwise
    try:
        plan = store.unseen_rows(_batch(spark), table.read(spark), batch_rows=6, broadcast_rows=0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_empty_batch_writes_nothing(spark, tmp_path):
    table = _table(spark, tmp_path)
    result = store.append_unseen(spark, table, _batch(spark).where(F.lit(False)))
    assert result.count == 0
    assert table.read(spark).count() == 0


def test_init_leaves_an_existing_table_alone(spark, tmp_path):
    table = _table(spark, tmp_path, observations(spark, [("m2", "2024-01-01", 100.0)]))
    assert store.init_observation_table(spark, table).count() == 1
    assert store.init_observation_table(spark, table).count() == 1


def test_init_creates_an_absent_table_empty(spark, tmp_path):
    table = ObservationStore(str(tmp_path / "new_table"))
    assert store.init_observation_table(spark, table).count() == 0
    assert store.init_observation_table(spark, table).columns == list(store.OBSERVATION_COLUMNS)


def test_staging_view_reflects_later_appends(spark, tmp_path):
    table = _table(spark, tmp_path, observations(spark, [("m2", "2024-01-01", 100.0)]))
    view = store.register_staging_view(spark, table, "stg_test")
    assert view.columns == ["nombre_variable", "entity", "fecha", "valor", "cargado_en"]
    store.append_unseen(spark, table, _batch(spark))
    assert spark.table("stg_test").count() == 6


def test_revisions_compare_values_of_equal_keys(spark):
    stored = observations(spark, [("m2", "2024-01-01", 100.0), ("m2", "2024-01-02", None),
                                  ("m2", "2024-01-03", 5.0)])
    batch = observations(spark, [("m2", "2024-01-01", 101.0), ("m2", "2024-01-02", 7.0),
                                 ("m2", "2024-01-03", 5.0), ("m2", None, 1.0)])
    got = {(str(r.fecha), r.stored_valor, r.batch_valor) for r in store.revisions(batch, stored).collect()}
    assert got == {("2024-01-01", 100.0, 101.0), ("2024-01-02", None, 7.0)}


def test_read_series_orders_null_dates_last(spark):
    obs = observations(spark, [("m2", None, 1.0), ("m2", "2024-01-02", 2.0), ("m2", "2024-01-01", 3.0),
                               ("M2", "2024-01-01", 9.0)])
    got = [(r.fecha and str(r.fecha), r.valor) for r in store.read_series(obs, "m2", "E1").collect()]
    assert got == [("2024-01-01", 3.0), ("2024-01-02", 2.0), (None, 1.0)]


def test_replayed_segment_replaces_its_earlier_attempt(spark, tmp_path):
    table = _table(spark, tmp_path)
    rows = store.with_load_time(observations(spark, [("m2", None, 7.0)]), RUN_CLOCK)
    table.write_segment(rows, "stream-000000000001")
    table.write_segment(rows, "stream-000000000001")
    assert table.read(spark).count() == 1


def test_segments_must_not_overlap_a_table_read(spark, tmp_path):
    with pytest.raises(Exception):
        ObservationStore(str(tmp_path / "missing")).read(spark).count()
