"""Versions of observations from made-up reports."""

from datetime import date, datetime

from macroseries.operators.vintages import value_vintages

SCHEMA = "variable string, entity string, fecha date, valor double, reported_at timestamp_ntz"
DAY = date(2024, 1, 2)


def at(day, hour=9):
    return datetime(2024, 1, day, hour)


def versions(spark, reports):
    rows = [("m2", "E1", DAY, valor, instant) for valor, instant in reports]
    return [tuple(r)[3:] for r in value_vintages(spark.createDataFrame(rows, SCHEMA)).orderBy("version").collect()]


def test_a_returning_value_gets_a_new_version_and_periods_are_contiguous(spark):
    reports = [(5.0, at(3)), (5.0, at(4)), (6.0, at(5)), (None, at(6)), (None, at(7)), (5.0, at(8))]
    expected = [(1, 5.0, at(3), at(5)), (2, 6.0, at(5), at(6)), (3, None, at(6), at(8)), (4, 5.0, at(8), None)]
    assert versions(spark, reports) == expected
    assert versions(spark, reports[::-1] * 3) == expected


def test_the_largest_of_several_values_at_one_instant_counts(spark):
    assert versions(spark, [(None, at(3)), (1.0, at(3)), (2.0, at(3)), (float("nan"), at(4)), (None, at(4))]) == [
        (1, 2.0, at(3), at(4)), (2, None, at(4), None)]


def test_reports_without_a_series_or_date_are_left_out(spark):
    rows = [(None, "E1", DAY, 1.0, at(3)), ("m2", "E1", None, 1.0, at(3))]
    assert value_vintages(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_reports_are_shuffled_once(spark):
    plan = value_vintages(spark.createDataFrame([("m2", "E1", DAY, 1.0, at(3))], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
