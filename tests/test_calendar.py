"""Publication calendars and the coverage report, against brute-force counts."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from macroseries.functions import dates as calendars
from macroseries.operators import analytics
from macroseries.schemas import OBSERVATIONS
from tests.builders import observations


def _brute(first: date, last: date, calendar: str) -> int:
    count, day = 0, first
    while day <= last:
        nxt = day + timedelta(days=1)
        if (calendar == calendars.DAILY
                or (calendar == calendars.MONTH_END and nxt.month != day.month)
                or (calendar == calendars.BUSINESS_DAY and day.weekday() < 5)):
            count += 1
        day = nxt
    return count


def test_closed_forms_equal_listing_every_day(spark):
    # Every start weekday, range lengths from empty (last before first) to
    # several months, and starts on both sides of month and year ends.
    starts = [date(2023, 12, 25) + timedelta(days=i) for i in range(10)]
    starts += [date(2024, 2, 27), date(2024, 1, 31), date(2019, 3, 3)]
    cases = [(s, s + timedelta(days=n), c) for s in starts for n in range(-1, 75)
             for c in (calendars.DAILY, calendars.BUSINESS_DAY, calendars.MONTH_END)]
    df = spark.createDataFrame(cases, "first date, last date, calendar string")
    got = df.select("first", "last", "calendar", calendars.calendar_dates_between(
        F.col("first"), F.col("last"), F.col("calendar")).alias("n")).collect()
    assert len(got) == len(cases)
    for row in got:
        assert row.n == _brute(row["first"], row["last"], row.calendar), row


def test_coverage_counts_calendar_dates(spark):
    obs = observations(spark, [
        # business days: Thu 2024-01-04 to Tue 2024-01-09 has 4 weekdays; Mon 8th missing,
        # Sat 6th stored off the calendar, Thu 4th stored twice
        ("m2", "2024-01-04", 1.0), ("m2", "2024-01-04", 1.0), ("m2", "2024-01-05", 2.0),
        ("m2", "2024-01-06", 3.0), ("m2", "2024-01-09", 4.0),
        # monthly: Jan to Apr month ends, February missing, a mid-month row off the calendar
        ("expectativas_inflacion_rem", "2024-01-31", 5.0),
        ("expectativas_inflacion_rem", "2024-03-31", 4.0),
        ("expectativas_inflacion_rem", "2024-04-15", 4.5),
        ("expectativas_inflacion_rem", "2024-04-30", 4.0),
        # daily: three days, one missing
        ("tipo_cambio_mayorista", "2024-01-06", 800.0), ("tipo_cambio_mayorista", "2024-01-08", 805.0),
        # ignored: NULL date, a name outside the list, a NULL name
        ("m2", None, 9.0), ("M2", "2024-01-08", 9.0), (None, "2024-01-08", 9.0),
    ])
    series = ["m2", "expectativas_inflacion_rem", "tipo_cambio_mayorista"]
    rows = {r.variable: r for r in analytics.entity_series_coverage(obs, series).collect()}
    assert sorted(rows) == sorted(series)
    m2 = rows["m2"]
    assert (m2.calendar, str(m2.first_fecha), str(m2.last_fecha), m2.stored_dates,
            m2.expected_dates, m2.missing_dates, m2.off_calendar_dates, m2.completeness_pct) == (
        "business_day", "2024-01-04", "2024-01-09", 4, 4, 1, 1, 75.0)
    monthly = rows["expectativas_inflacion_rem"]
    assert (monthly.calendar, monthly.stored_dates, monthly.expected_dates, monthly.missing_dates,
            monthly.off_calendar_dates, monthly.completeness_pct) == ("month_end", 4, 4, 1, 1, 75.0)
    daily = rows["tipo_cambio_mayorista"]
    assert (daily.calendar, daily.stored_dates, daily.expected_dates, daily.missing_dates,
            daily.completeness_pct) == ("daily", 2, 3, 1, 66.67)


def test_coverage_of_a_weekend_only_business_series_has_no_share(spark):
    obs = observations(spark, [("m2", "2024-01-06", 1.0), ("m2", "2024-01-07", 1.0)])
    row = analytics.entity_series_coverage(obs, ["m2"]).first()
    assert (row.expected_dates, row.missing_dates, row.off_calendar_dates, row.completeness_pct) == (
        0, 0, 2, None)


def test_coverage_and_outlier_plans_prune_and_stay_in_the_jvm(spark, tmp_path):
    path = str(tmp_path / "obs")
    observations(spark, [("m2", "2024-01-02", 1.0)]).write.parquet(path)
    obs = spark.read.schema(OBSERVATIONS).parquet(path)
    coverage = analytics.entity_series_coverage(obs, ["m2", "dolar_blue"])
    plan = coverage._jdf.queryExecution().executedPlan().toString()
    assert "In(variable, [dolar_blue,m2])" in plan
    assert "ReadSchema: struct<variable:string,entity:string,fecha:date>" in plan
    outliers = analytics.credit_component_outliers(obs)._jdf.queryExecution().executedPlan().toString()
    for text in (plan, outliers):
        assert "Python" not in text and "ArrowEval" not in text
