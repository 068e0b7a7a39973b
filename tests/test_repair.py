"""Repairing the stored table: which rows stay, and that none is lost."""

from collections import Counter
from datetime import datetime

import pytest

from macroseries.operators import repair
from macroseries.operators.checks import check_unique
from macroseries.operators.marts import MARTS
from macroseries.plans import upkeep
from macroseries.sources import tables
from tests.builders import d, observations
from tests.oracle import data_dir

EARLY, LATE = datetime(2024, 1, 5), datetime(2024, 1, 6)


def test_each_row_is_kept_or_quarantined_with_its_first_reason(spark, monkeypatch):
    monkeypatch.setattr(repair, "COPIES_TOGETHER", 2)
    day = d("2024-01-02")
    first, smaller, later = ("m2", "E1", day, 2.0, EARLY), ("m2", "E1", day, 1.0, EARLY), ("m2", "E1", day, 9.0, LATE)
    obs = observations(spark, [first, smaller, later, *[first] * 6, ("M2", None, None), ("M2", "2024-01-02", 1.0), ("m2", "2024-01-03", None), ("m2", "2024-01-04", float("nan"))])
    assert [tuple(r) for r in repair.kept_rows(obs).collect()] == [first]
    reasons = Counter((r.variable, r.valor if r.valor == r.valor else "nan", r.reason) for r in repair.quarantined_rows(obs).collect())
    assert reasons == {("m2", 2.0, "repeated"): 6, ("m2", 1.0, "repeated"): 1, ("m2", 9.0, "repeated"): 1, ("M2", None, "missing"): 1,
                       ("M2", 1.0, "unknown_name"): 1, ("m2", None, "missing"): 1, ("m2", "nan", "missing"): 1}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_both_outputs_hold_exactly_the_stored_rows(spark, tmp_path, name):
    obs = tables.observations(spark, data_dir(name))
    repaired = upkeep.repair_stored_table(spark, data_dir(name), str(tmp_path / "repair"))
    both = repaired.unionByName(spark.read.parquet(str(tmp_path / "repair/quarantine")).drop("reason"))
    assert both.exceptAll(obs).count() == obs.exceptAll(both).count() == 0
    assert repair.quarantined_rows(repaired).count() == 0 and repair.kept_rows(repaired).exceptAll(repaired).count() == 0
    assert all(check_unique(mart(repaired)).count() == 0 for mart in MARTS.values())


def test_valid_rows_are_shuffled_once_for_each_output(spark):
    obs = observations(spark, [("m2", "2024-01-02", 1.0)])
    by_key = lambda rows: rows._jdf.queryExecution().executedPlan().toString().count("Exchange ")
    assert by_key(repair.kept_rows(obs)) == 1
    assert by_key(repair.quarantined_rows(obs)) == 2  # the second one deals out the repeated rows
