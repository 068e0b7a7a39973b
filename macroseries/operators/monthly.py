"""Monthly figures of the indicators, one row per entity and month.

Where a series has several values on a date, the largest counts, so repeating a
row changes nothing. Windows run within an entity over one row per date or month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroseries import catalog
from macroseries.functions import add_left_to_right, pct_change, ratio, share_of_total
from macroseries.functions.numeric import round2
from macroseries.operators import marts
from macroseries.operators.series import DEFAULT_KEYS, dated, lag_rows, pivot_max, select_series_set, without_nan

#: The daily readings of the bulletin.
READINGS = ("fx_gap_pct", "money_multiplier", "foreign_credit_pct")


def month(fecha: str = "fecha") -> Column:
    """The first day of a date's month."""
    return F.trunc(fecha, "month")


def daily_readings(obs: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per entity and date: exchange-rate gap, money multiplier and share of foreign-currency credit.

    All three come from one grouped pass over the stored rows. A reading is NULL
    where one of its values is missing or its divisor is 0; dates with none are left out.
    """
    single = (catalog.PARALLEL_RATE, catalog.OFFICIAL_RATE, catalog.M2, catalog.MONETARY_BASE, catalog.CREDIT_TOTAL)
    wide = pivot_max(obs, [(name, name) for name in single] + list(catalog.CREDIT_COMPONENTS), keys)
    blue, official, m2, base, total = (F.col(name) for name in single)
    domestic = add_left_to_right(F.col(alias) for _, alias in catalog.CREDIT_COMPONENTS)
    values = (pct_change(blue, official), ratio(m2, base), share_of_total(total - domestic, total))
    rows = wide.select(*keys, "fecha", *[value.alias(name) for value, name in zip(values, READINGS)])
    return rows.where(F.coalesce(*READINGS).isNotNull())


def monthly_indicator_bulletin(obs: DataFrame) -> DataFrame:
    """Each reading's last value of the month, on its own date, and its change on the calendar month before."""
    closing = daily_readings(obs).groupBy("entity", month().alias("month")).agg(
        *[F.max_by(name, F.when(F.col(name).isNotNull(), F.col("fecha"))).alias(name) for name in READINGS])
    months = Window.partitionBy("entity").orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    columns = []
    for name in READINGS:
        change = F.when(follows, round2(F.col(name) - F.lag(name).over(months)))
        columns += [F.col(name), change.alias(f"{name.removesuffix('_pct')}_change")]
    return closing.select("entity", "month", *columns)


def real_m2_growth(obs: DataFrame, growth_rows: int = marts.GROWTH_ROWS) -> DataFrame:
    """M2 growth at each month's last paired date, set against the inflation expected for that month.

    Paired dates hold a row of both M2 and the monetary base, whatever their
    values; growth looks back ``growth_rows`` of them. A missing value gives NULL.
    """
    is_m2, is_base = (F.col("variable") == F.lit(name) for name in (catalog.M2, catalog.MONETARY_BASE))
    dates = dated(select_series_set(obs, (catalog.M2, catalog.MONETARY_BASE))).groupBy("entity", "fecha").agg(
        F.max(F.when(is_m2, F.col("valor"))).alias("m2"), (F.bool_or(is_m2) & F.bool_or(is_base)).alias("paired"))
    grown = dates.where("paired").select("entity", "fecha", "m2", pct_change(F.col("m2"), lag_rows("m2", growth_rows)).alias("growth_pct"))
    closing = grown.groupBy("entity", month().alias("month")).agg(F.max_by(F.struct("fecha", "m2", "growth_pct"), "fecha").alias("last"))
    expected = dated(select_series_set(obs, catalog.MONTHLY_SERIES)).where("valor is not null").groupBy("entity", month().alias("month")).agg(
        F.max(F.struct("fecha", "valor"))["valor"].alias("expected_inflation_pct"))
    growth, inflation = F.col("growth_pct"), F.col("expected_inflation_pct")
    real = round2((F.try_divide(growth + 100, inflation + 100) - 1) * 100)
    return (closing.select("entity", "month", "last.*").join(expected, ["entity", "month"], "left")
            .select("entity", "month", "fecha", "m2", "growth_pct", "expected_inflation_pct", real.alias("real_growth_pct")))


def fx_gap_volatility(obs: DataFrame) -> DataFrame:
    """How much the daily exchange-rate gap varied: standard deviation and largest move from one gap date to the next.

    The deviation comes from whole hundredths, summed exactly, so it does not
    depend on how rows are dealt over tasks. A move counts in the month it ends in.
    """
    daily = marts.fx_gap_rows(obs).groupBy("entity", "fecha").agg(F.max("brecha_pct").alias("gap"))
    moves = daily.select("entity", "fecha", F.round(F.col("gap") * 100).cast("decimal(15,0)").alias("hundredths"),
                         F.abs(F.col("gap") - lag_rows("gap", 1)).alias("move"))
    n, total, squares = (F.col(name).cast("double") for name in ("gap_dates", "total", "squares"))
    deviation = F.sqrt(F.greatest(squares - total * total / n, F.lit(0.0)) / (n - 1)) / 100
    return moves.groupBy("entity", month().alias("month")).agg(
        F.count(F.lit(1)).alias("gap_dates"), F.sum("hundredths").alias("total"),
        F.sum(F.col("hundredths") * F.col("hundredths")).alias("squares"), F.max("move").alias("move")).select(
        "entity", "month", "gap_dates", F.when(n > 1, round2(deviation)).alias("stddev_gap"), round2(F.col("move")).alias("max_move"))


def monthly_series(obs: DataFrame, names: list[str]) -> DataFrame:
    """The named series by month: dates with a value, their mean, the last value and its change on a month and a year before.

    A change is NULL unless exactly that earlier month has a value other than 0.
    The mean is added up in date order, so it does not depend on how rows are dealt
    over tasks; a month's list has at most 31 values.
    """
    daily = (without_nan(dated(select_series_set(obs, names))).where("valor is not null")
             .groupBy("variable", "entity", "fecha").agg(F.max("valor").alias("valor")))
    days = daily.groupBy("variable", "entity", month().alias("month")).agg(F.array_sort(F.collect_list(F.struct("fecha", "valor"))).alias("days"))
    total = F.aggregate("days", F.lit(0.0), lambda total, day: total + day["valor"])
    months = days.select("variable", "entity", "month", F.size("days").cast("long").alias("dates"), (total / F.size("days")).alias("avg_valor"),
                         F.element_at("days", -1)["valor"].alias("close_valor"))
    history = Window.partitionBy("variable", "entity").orderBy(F.year("month") * 12 + F.month("month"))
    earlier = lambda back: F.max("close_valor").over(history.rangeBetween(-back, -back))
    return months.select("*", pct_change(F.col("close_valor"), earlier(1)).alias("mom_pct"), pct_change(F.col("close_valor"), earlier(12)).alias("yoy_pct"))


def credit_growth_contributions(obs: DataFrame) -> DataFrame:
    """What each loan type and foreign-currency credit added to a month's growth of total private credit, in percentage points.

    A month closes on its last date that has the total and all seven components
    and whose components do not exceed the total, which marks bad data. Months that
    do not follow a month with such a date are left out.
    """
    wide = pivot_max(without_nan(obs), [(catalog.CREDIT_TOTAL, "total"), *catalog.CREDIT_COMPONENTS])
    parts = [*marts.COMPONENT_COLUMNS, "estimado_me"]
    sound = (wide.withColumn("estimado_me", F.col("total") - marts.domestic_subtotal())
             .where((F.col("total") > 0) & (F.col("estimado_me") >= 0)))
    closing = sound.groupBy("entity", month().alias("month")).agg(F.max_by(F.struct("total", *parts), "fecha").alias("close"))
    months = Window.partitionBy("entity").orderBy("month")
    pairs = (closing.withColumns({"before": F.lag("close").over(months), "month_before": F.lag("month").over(months)})
             .where(F.col("month_before") == F.add_months("month", -1)))
    added = lambda name: round2((F.col("close")[name] - F.col("before")[name]) / F.col("before")["total"] * 100)
    return pairs.select("entity", "month", added("total").alias("total_growth_pct"), *[added(name).alias(name) for name in parts])
