"""Indicator readings against their history and against revised values; all values are made up."""

from datetime import datetime

import pytest

from macroseries.operators import readings
from macroseries.operators.vintages import value_vintages
from tests.builders import d, observations


def standing(spark, multipliers, repeats=1):
    rows = [row for day, m2 in multipliers for row in (("m2", day, m2), ("base_monetaria", day, 1.0))]
    return [tuple(r)[1:] for r in readings.indicator_standing(observations(spark, rows * repeats)).collect()]


@pytest.mark.parametrize("repeats", [1, 3])
def test_standing_counts_lower_readings_and_finds_the_last_as_high_or_low(spark, repeats):
    history = [("2024-01-01", 5.0), ("2024-01-02", 3.0), ("2024-01-03", 1.0), ("2024-01-04", 2.0), ("2024-01-05", 3.0)]
    assert standing(spark, history, repeats) == [("money_multiplier", d("2024-01-05"), 3.0, 4, 2, d("2024-01-02"), d("2024-01-04"))]


def test_a_record_and_a_first_reading_have_no_earlier_equal(spark):
    assert standing(spark, [("2024-01-01", 5.0), ("2024-01-02", 6.0)]) == [("money_multiplier", d("2024-01-02"), 6.0, 1, 1, None, d("2024-01-01"))]
    assert standing(spark, [("2024-01-01", 5.0)]) == [("money_multiplier", d("2024-01-01"), 5.0, 0, 0, None, None)]


def test_revisions_change_readings_and_missing_reports_do_not_erase_values(spark):
    day, other = d("2024-01-02"), d("2024-01-03")
    reports = [("m2", day, 6.0, 3), ("base_monetaria", day, 2.0, 3), ("m2", day, 8.0, 4), ("m2", day, None, 5),
               ("m2", other, 6.0, 3), ("base_monetaria", other, None, 3), ("base_monetaria", other, 3.0, 4)]
    rows = [(variable, "E1", fecha, valor, datetime(2024, 1, at)) for variable, fecha, valor, at in reports]
    versions = value_vintages(spark.createDataFrame(rows, "variable string, entity string, fecha date, valor double, reported_at timestamp_ntz"))
    changed = readings.changed_readings(readings.first_and_latest_values(versions))
    assert [tuple(r) for r in changed.orderBy("fecha").collect()] == [
        ("E1", day, "money_multiplier", 3.0, 4.0), ("E1", other, "money_multiplier", None, 2.0)]


def test_values_are_read_once_for_both_editions_and_broadcasting_dates_changes_nothing(spark):
    day, other = d("2024-01-02"), d("2024-01-03")
    rows = [("m2", "E1", day, 6.0, 8.0), ("base_monetaria", "E1", day, 2.0, 2.0), ("m2", "E1", other, 6.0, 6.0), ("base_monetaria", "E1", other, None, 3.0)]
    values = spark.createDataFrame(rows, "variable string, entity string, fecha date, first_valor double, valor double")
    for broadcast_dates in (0, 2):
        changed = readings.changed_readings(values, broadcast_dates)
        plan = changed._jdf.queryExecution().executedPlan().toString()
        assert len([line for line in plan.splitlines() if "Scan" in line and "variable" in line]) == 1
        assert [tuple(r) for r in changed.orderBy("fecha").collect()] == [
            ("E1", day, "money_multiplier", 3.0, 4.0), ("E1", other, "money_multiplier", None, 2.0)]
