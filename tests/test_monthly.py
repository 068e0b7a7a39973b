"""Monthly figures of made-up rates and amounts."""

import pytest

from macroseries import catalog
from macroseries.operators import monthly
from tests.builders import d, every_other_day, observations


def found(df):
    return [tuple(r)[1:] for r in df.orderBy("month").collect()]


def test_each_reading_closes_on_its_own_date_and_a_missing_month_gives_no_change(spark):
    rows = [("dolar_blue", "2024-01-30", 120.0), ("tipo_cambio_minorista", "2024-01-30", 100.0), ("tipo_cambio_minorista", "2024-01-31", 100.0),
            ("m2", "2024-01-31", 30.0), ("base_monetaria", "2024-01-31", 10.0), ("m2", "2024-02-29", 50.0), ("base_monetaria", "2024-02-29", 20.0),
            ("dolar_blue", "2024-03-01", 110.0), ("tipo_cambio_minorista", "2024-03-01", 100.0), ("base_monetaria", "2024-04-01", 0.0), ("m2", "2024-04-01", 1.0)]
    assert found(monthly.monthly_indicator_bulletin(observations(spark, rows))) == [
        (d("2024-01-01"), 20.0, None, 3.0, None, None, None), (d("2024-02-01"), None, None, 2.5, -0.5, None, None), (d("2024-03-01"), 10.0, None, None, None, None, None)]


@pytest.mark.parametrize("repeats", [1, 3])
def test_growth_counts_paired_dates_and_ignores_repeats(spark, repeats):
    dates = every_other_day("2024-01-01", 31)  # the last is 1 March
    rows = [(name, day, 100.0 + i) for i, day in enumerate(dates) for name in ("m2", "base_monetaria")]
    rows += [("m2", "2024-01-02", 1.0), ("expectativas_inflacion_rem", "2024-03-31", 4.0), ("expectativas_inflacion_rem", "2024-03-30", 9.0)]
    last = found(monthly.real_m2_growth(observations(spark, rows * repeats)))[-1]
    assert last == (d("2024-03-01"), d("2024-03-01"), 130.0, 30.0, 4.0, 25.0)


@pytest.mark.parametrize("repeats", [1, 3])
def test_a_move_across_month_ends_counts_in_the_later_month(spark, repeats):
    rates = [("2024-01-30", 110.0), ("2024-01-31", 120.0), ("2024-02-01", 150.0)]
    rows = [row for day, blue in rates for row in (("dolar_blue", day, blue), ("tipo_cambio_minorista", day, 100.0))]
    assert found(monthly.fx_gap_volatility(observations(spark, rows * repeats))) == [(d("2024-01-01"), 2, 7.07, 10.0), (d("2024-02-01"), 1, None, 30.0)]


@pytest.mark.parametrize("repeats", [1, 3])
def test_changes_need_exactly_the_month_and_the_year_before(spark, repeats):
    rows = [("m2", "2023-02-10", 50.0), ("m2", "2024-01-05", 80.0), ("m2", "2024-01-31", 100.0), ("m2", "2024-01-31", 90.0), ("m2", "2024-02-01", 0.0),
            ("m2", "2024-02-02", float("nan")), ("m2", "2024-03-01", 5.0), ("m2", None, 7.0), ("M2", "2024-03-01", 9.0)]
    assert found(monthly.monthly_series(observations(spark, rows * repeats), ["m2"])) == [
        ("E1", d("2023-02-01"), 1, 50.0, 50.0, None, None), ("E1", d("2024-01-01"), 2, 90.0, 100.0, None, None),
        ("E1", d("2024-02-01"), 1, 0.0, 0.0, -100.0, -100.0), ("E1", d("2024-03-01"), 1, 5.0, 5.0, None, None)]


def credit(day, total, *components):
    names = [name for name, _ in catalog.CREDIT_COMPONENTS]
    return [("prestamos_sector_privado", day, total), *((name, day, value) for name, value in zip(names, components))]


def test_contributions_add_up_to_the_growth_and_skip_bad_dates(spark):
    rows = credit("2024-01-30", 200.0, *[20.0] * 7) + credit("2024-01-31", 100.0, *[20.0] * 7)  # the second adds up to more than its total
    rows += credit("2024-02-28", 220.0, 30.0, *[20.0] * 6) + credit("2024-02-29", 230.0, *[20.0] * 6) + credit("2024-04-30", 300.0, *[20.0] * 7)
    assert found(monthly.credit_growth_contributions(observations(spark, rows))) == [(d("2024-02-01"), 10.0, 5.0, *[0.0] * 6, 5.0)]
