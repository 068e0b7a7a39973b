"""The table laid out by series: exact names, pruned reads and later loads."""

from macroseries.operators import store
from macroseries.operators.series_store import SeriesStore
from tests.builders import LOADED, d, observations
from tests.oracle import normalise

# Made-up names that folders alone would mix up or alter.
NAMES = ["m2", "M2", "m2 ", "", None, "a/b=c%20", "ñandú 😀", "1", "01", "x" * 400, "__HIVE_DEFAULT_PARTITION__"]


def test_every_name_comes_back_as_written_and_is_read_alone(spark, tmp_path):
    rows = [(name, "E1", d("2024-01-02"), float(i), LOADED) for i, name in enumerate(NAMES) for _ in range(2)]
    table, again = SeriesStore(str(tmp_path / "first")), SeriesStore(str(tmp_path / "again"))
    table.write_segment(observations(spark, rows), "rewrite")
    again.write_segment(table.read(spark), "rewrite")
    assert normalise(table.read(spark).collect()) == normalise(again.read(spark).collect()) == normalise(rows)
    for name in NAMES:
        assert [tuple(r) for r in table.read_series(spark, name).collect()] == [row for row in rows if row[0] == name]
    plan = table.read_series(spark, "m2")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(series" in plan


def test_later_loads_append_within_the_layout(spark, tmp_path):
    table = SeriesStore(str(tmp_path))
    table.write_segment(observations(spark, [("m2", "2024-01-02", 1.0)]), "rewrite")
    batch = observations(spark, [("m2", "2024-01-02", 9.0), ("m2", "2024-01-03", 2.0), ("dolar_blue", "2024-01-02", 3.0)])
    assert store.append_unseen(spark, table, batch).count == 2
    assert sorted(r.valor for r in table.read_series(spark, "m2").collect()) == [1.0, 2.0]
