"""Reports derived from the indicator definitions.

Cross-entity and monthly summaries of the exchange-rate gap, rankings of
entities, the wholesale-retail spread, credit residual history, component
completeness, the wide panel of all series, per-series growth and gaps in
coverage. Every report is a grouped aggregation or a window partitioned by
entity (and series), so its work spreads by key and no group holds more
than one entity-series calendar.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroseries import catalog
from macroseries.functions import pct_change, ratio, round2, share_of_total
from macroseries.functions import dates as calendars
from macroseries.functions.numeric import exact_mean_of_round2
from macroseries.operators import marts as mart_ops
from macroseries.operators.series import (
    align_on_date,
    dated,
    lag_rows,
    pair_series,
    pivot_max,
    select_series,
    select_series_set,
)

QUANTILE_ACCURACY = 1_000


def fx_gap_cross_entity_daily(obs: DataFrame) -> DataFrame:
    """Per date: entities with a gap, gap rows, mean, lowest and highest gap."""
    return (mart_ops.fx_gap_rows(obs).groupBy("fecha").agg(
        F.countDistinct("entity").alias("entities"),
        F.count(F.lit(1)).alias("rows"),
        exact_mean_of_round2(F.col("brecha_pct")).alias("avg_gap"),
        F.min("brecha_pct").alias("min_gap"),
        F.max("brecha_pct").alias("max_gap")))


def approx_cross_entity_gap_percentiles(obs: DataFrame,
                                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per date: gap rows and approximate 10th, 50th and 90th percentiles.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches after the shuffle; each result is a gap of that date whose rank
    is within ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("brecha_pct", [0.1, 0.5, 0.9], accuracy)
    return (mart_ops.fx_gap_rows(obs).groupBy("fecha")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("fecha", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def fx_gap_monthly_summary(obs: DataFrame) -> DataFrame:
    """Per entity and month: gap rows, mean, lowest and highest gap."""
    return (mart_ops.fx_gap_rows(obs)
            .groupBy("entity", F.trunc("fecha", "month").alias("month")).agg(
                F.count(F.lit(1)).alias("rows"),
                exact_mean_of_round2(F.col("brecha_pct")).alias("avg_gap"),
                F.min("brecha_pct").alias("min_gap"),
                F.max("brecha_pct").alias("max_gap")))


def _rank_top(df: DataFrame, value: str, rank_name: str, top: int) -> DataFrame:
    """The ``top`` rows by ``value`` descending, ties by entity, numbered.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    merge of at most ``top`` rows per partition, so no full sort happens.
    """
    best = df.orderBy(F.col(value).desc(), F.col("entity").asc()).limit(top)
    # The window runs over at most ``top`` rows gathered in one partition.
    numbered = Window.orderBy(F.col(value).desc(), F.col("entity").asc())
    return best.withColumn(rank_name, F.row_number().over(numbered))


def top_fx_gap_entities(obs: DataFrame, top: int = 10) -> DataFrame:
    """Entities with the highest gap on their latest date with a gap."""
    latest = (mart_ops.fx_gap_rows(obs).groupBy("entity")
              .agg(F.max(F.struct("fecha", "brecha_pct")).alias("last"))
              .select("entity", F.col("last.fecha").alias("fecha"),
                      F.col("last.brecha_pct").alias("brecha_pct")))
    return _rank_top(latest, "brecha_pct", "gap_rank", top).select(
        "gap_rank", "entity", "fecha", "brecha_pct")


def fx_gap_unmatched_dates(obs: DataFrame) -> DataFrame:
    """Entity dates holding only one of the two exchange rates."""
    rates = dated(select_series_set(obs, [catalog.OFFICIAL_RATE, catalog.PARALLEL_RATE]))
    flags = rates.groupBy("entity", "fecha").agg(
        F.max(F.col("variable") == catalog.OFFICIAL_RATE).alias("has_official"),
        F.max(F.col("variable") == catalog.PARALLEL_RATE).alias("has_parallel"))
    side = (F.when(F.col("has_official") & ~F.col("has_parallel"), F.lit("oficial_only"))
             .when(F.col("has_parallel") & ~F.col("has_official"), F.lit("blue_only")))
    return flags.select("entity", "fecha", side.alias("side")).where(F.col("side").isNotNull())


def wholesale_retail_spread(obs: DataFrame) -> DataFrame:
    """Premium of the wholesale rate over the retail rate, per entity and date."""
    pairs = pair_series(obs, (catalog.OFFICIAL_RATE, "retail"),
                        (catalog.WHOLESALE_RATE, "wholesale"))
    return pairs.select("entity", "fecha", "retail", "wholesale",
                        pct_change(F.col("wholesale"), F.col("retail")).alias("spread_pct"))


def lending_deposit_spread(obs: DataFrame) -> DataFrame:
    """Personal-loan rate minus the wholesale deposit rate, in percentage
    points rounded to two decimals, per entity and date holding both rates.
    Like the indicator tables, dates pair by an inner join, so repeated dates
    multiply and a NULL rate gives a NULL spread."""
    pairs = pair_series(obs, (catalog.LENDING_RATE, "lending_rate"),
                        (catalog.DEPOSIT_RATE, "deposit_rate"))
    return pairs.select("entity", "fecha", "lending_rate", "deposit_rate",
                        round2(F.col("lending_rate") - F.col("deposit_rate")).alias("spread_pp"))


def reserves_to_base(obs: DataFrame) -> DataFrame:
    """Reserve coverage of base money per entity and date holding the
    reserves, the wholesale rate and the monetary base: reserves in dollars
    times the rate gives them in pesos, and ``coverage_ratio`` is that over
    the base, rounded to two decimals (NULL for a zero or NULL base). Dates
    pair by inner joins, so repeated dates multiply."""
    reserves = pair_series(obs, (catalog.RESERVES, "reserves"),
                           (catalog.WHOLESALE_RATE, "wholesale_rate"))
    rows = align_on_date(reserves, select_series(obs, catalog.MONETARY_BASE, "monetary_base"))
    in_pesos = F.col("reserves") * F.col("wholesale_rate")
    return rows.select("entity", "fecha", "reserves", "wholesale_rate", "monetary_base",
                       in_pesos.alias("reserves_in_pesos"),
                       ratio(in_pesos, F.col("monetary_base")).alias("coverage_ratio"))


def monetary_growth_ranking(obs: DataFrame, top: int = 10,
                            growth_rows: int = mart_ops.GROWTH_ROWS) -> DataFrame:
    """Entities whose M2 grew most against the paired row 30 positions
    earlier, on their latest paired date. Entities with repeated paired dates
    have no well-defined row order and are left out."""
    pairs = pair_series(obs, (catalog.M2, "m2"), (catalog.MONETARY_BASE, "base_monetaria"))
    grown = pairs.select(
        "entity", "fecha", "m2",
        pct_change(F.col("m2"), lag_rows("m2", growth_rows, tiebreak=("m2", "base_monetaria")))
        .alias("var_m2_30d_pct"))
    latest = grown.groupBy("entity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("fecha").alias("dates"),
        F.max(F.struct("fecha", "m2", "var_m2_30d_pct")).alias("last"))
    ranked = (latest.where((F.col("rows") == F.col("dates"))
                           & F.col("last.var_m2_30d_pct").isNotNull())
              .select("entity", F.col("last.fecha").alias("fecha"), F.col("last.m2").alias("m2"),
                      F.col("last.var_m2_30d_pct").alias("var_m2_30d_pct")))
    return _rank_top(ranked, "var_m2_30d_pct", "growth_rank", top).select(
        "growth_rank", "entity", "fecha", "m2", "var_m2_30d_pct")


def negative_residual_history(obs: DataFrame) -> DataFrame:
    """Per entity: how often and how badly components exceeded the total."""
    return (mart_ops.credit_rows(obs).where(F.col("estimado_me") < 0).groupBy("entity").agg(
        F.count(F.lit(1)).alias("negative_rows"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
        F.min("estimado_me").alias("worst_residual")))


SPIKE_FACTOR = 5.0


def credit_component_outliers(obs: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Loan component values out of line with their neighbouring dates.

    Per component, entity and date the value is the largest non-NULL one,
    as in the credit table. A value is reported when it is at least
    ``factor`` times both the previous and the next stored value of the same
    component and entity (both positive), the shape a misplaced decimal
    leaves. ``jump`` is the value over the larger neighbour, and
    ``negative_residual`` tells whether the date fails the components-within-
    total check, which such a spike explains.

    The neighbour window runs over one row per stored date of a component
    and entity, so its size is bounded by the calendar, not by row copies.
    """
    keys = ("variable", "entity")
    names = [name for name, _ in catalog.CREDIT_COMPONENTS]
    per_date = (dated(select_series_set(obs, names)).groupBy(*keys, "fecha")
                .agg(F.max("valor").alias("valor")))
    by_date = Window.partitionBy(*keys).orderBy("fecha")
    around = per_date.select(*keys, "fecha", "valor",
                             F.lag("valor").over(by_date).alias("prev_valor"),
                             F.lead("valor").over(by_date).alias("next_valor"))
    neighbour = F.greatest(F.col("prev_valor"), F.col("next_valor"))
    spikes = around.where((F.col("prev_valor") > 0) & (F.col("next_valor") > 0)
                          & (F.col("valor") >= F.lit(factor) * neighbour))
    failing = (mart_ops.credit_rows(obs).where(F.col("estimado_me") < 0)
               .select("entity", "fecha").distinct()
               .withColumn("negative_residual", F.lit(True)))
    return spikes.join(failing, ["entity", "fecha"], "left").select(
        *keys, "fecha", "valor", "prev_valor", "next_valor",
        ratio(F.col("valor"), neighbour).alias("jump"),
        F.coalesce(F.col("negative_residual"), F.lit(False)).alias("negative_residual"))


def component_completeness(obs: DataFrame) -> DataFrame:
    """Per entity: credit dates, dates with a missing component, and how
    often each component is missing. A date counts once however many total
    rows it has."""
    components = mart_ops.credit_components(obs)
    totals = dated(obs.where(F.col("variable") == catalog.CREDIT_TOTAL)).select("entity", "fecha")
    dates = components.join(totals, ["entity", "fecha"], "left_semi")
    any_missing = F.lit(False)
    for column in mart_ops.COMPONENT_COLUMNS:
        any_missing = any_missing | F.col(column).isNull()
    return dates.groupBy("entity").agg(
        F.count(F.lit(1)).alias("credit_dates"),
        F.count_if(any_missing).alias("incomplete_dates"),
        *[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in mart_ops.COMPONENT_COLUMNS])


def credit_mix_month_end(obs: DataFrame) -> DataFrame:
    """Credit mix per entity on the last credit date of each month: the
    total, the seven components and each one's share of the total, with the
    foreign-currency residual and its share."""
    rows = mart_ops.credit_rows(obs).withColumn("month", F.trunc("fecha", "month"))
    month_end = rows.groupBy("entity", "month").agg(F.max("fecha").alias("fecha"))
    last = rows.join(month_end, ["entity", "month", "fecha"], "left_semi")
    total = F.col("total_mn_y_me")
    shares = [share_of_total(F.col(c), total).alias(f"pct_{c}")
              for c in (*mart_ops.COMPONENT_COLUMNS, "estimado_me")]
    return last.select("entity", "month", "fecha", "total_mn_y_me", "total_mn", "estimado_me",
                       *mart_ops.COMPONENT_COLUMNS, *shares)


def wide_series_panel(obs: DataFrame, series: Sequence[str]) -> DataFrame:
    """One row per entity and date, one column per series holding its
    largest non-NULL value that day."""
    return pivot_max(obs, [(name, name) for name in series])


def series_growth_30(obs: DataFrame, series: Sequence[str],
                     growth_rows: int = mart_ops.GROWTH_ROWS) -> DataFrame:
    """Every stored row of the given series with the value ``growth_rows``
    stored rows earlier in its entity's history, and the growth in percent."""
    keys = ("variable", "entity")
    rows = dated(select_series_set(obs, series)).select("variable", "entity", "fecha", "valor")
    prev = lag_rows("valor", growth_rows, keys, tiebreak=("valor",))
    return (rows.withColumn("prev_valor", prev)
                .withColumn("pct_change", pct_change(F.col("valor"), F.col("prev_valor"))))


def _date_gaps(obs: DataFrame, series: Sequence[str], min_days: int) -> DataFrame:
    """Consecutive distinct dates of each entity's series more than
    ``min_days`` apart."""
    keys = ("variable", "entity")
    dates = dated(select_series_set(obs, series)).select(*keys, "fecha").distinct()
    following = F.lead("fecha").over(Window.partitionBy(*keys).orderBy("fecha"))
    return (dates.select(*keys, F.col("fecha").alias("gap_start"), following.alias("gap_end"))
                 .withColumn("days", F.datediff("gap_end", "gap_start"))
                 .where(F.col("days") > min_days))


def coverage_gaps(obs: DataFrame, series: Sequence[str], min_days: int = 7) -> DataFrame:
    """Stretches of more than ``min_days`` days between consecutive stored
    dates of an entity's series."""
    return _date_gaps(obs, series, min_days).select("variable", "entity", "gap_start", "gap_end",
                                                     "days")


def series_calendar(variable) -> F.Column:
    """The publication calendar of a series name."""
    return (F.when(variable.isin(list(catalog.DAILY_SERIES)), F.lit(calendars.DAILY))
             .when(variable.isin(list(catalog.MONTHLY_SERIES)), F.lit(calendars.MONTH_END))
             .otherwise(F.lit(calendars.BUSINESS_DAY)))


def entity_series_coverage(obs: DataFrame, series: Sequence[str]) -> DataFrame:
    """Per series and entity holding a dated row of it: how complete the
    stored history is against the series' publication calendar.

    Counts distinct stored dates, those on the calendar, and the calendar
    dates from the first to the last stored date; the difference is the
    number of missing dates, and the share is ``completeness_pct``. Dates are
    made distinct by a grouping that Spark combines map-side, and the
    expected count is a closed form of the two end dates, so no list of
    dates is ever built.
    """
    keys = ("variable", "entity")
    dates = dated(select_series_set(obs, series)).select(*keys, "fecha").distinct()
    calendar = series_calendar(F.col("variable"))
    per = (dates.withColumn("calendar", calendar).groupBy(*keys, "calendar").agg(
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
        F.count(F.lit(1)).alias("stored_dates"),
        F.count_if(calendars.on_calendar(F.col("fecha"), F.col("calendar"))).alias("on_calendar")))
    expected = calendars.calendar_dates_between(F.col("first_fecha"), F.col("last_fecha"),
                                                F.col("calendar")).cast("long")
    return per.select(
        *keys, "calendar", "first_fecha", "last_fecha", "stored_dates",
        expected.alias("expected_dates"),
        (expected - F.col("on_calendar")).alias("missing_dates"),
        (F.col("stored_dates") - F.col("on_calendar")).alias("off_calendar_dates"),
        share_of_total(F.col("on_calendar").cast("double"), expected.cast("double"))
        .alias("completeness_pct"))


def backfill_hole_plan(obs: DataFrame, series_ids: DataFrame, as_of: date,
                       lookback_days: int = 45, min_days: int = 7) -> DataFrame:
    """One historical request per hole that starts before the incremental
    window: the day after the earlier date to the day before the later one.

    ``series_ids`` maps ``variable`` to ``series_id`` for the paged series to
    plan; it is the fixed-size catalog, joined by broadcast.
    """
    window_start = F.date_sub(F.lit(as_of), lookback_days)
    holes = (_gaps_for_catalog(obs, series_ids, min_days)
             .select("series_id", "entity", F.date_add("gap_start", 1).alias("first_day"),
                     F.date_sub("gap_end", 1).alias("last_day"))
             .where(F.col("first_day") < window_start))
    return holes.select("series_id", "entity",
                        F.date_format("first_day", "yyyy-MM-dd").alias("desde"),
                        F.date_format("last_day", "yyyy-MM-dd").alias("hasta"))


def _gaps_for_catalog(obs: DataFrame, series_ids: DataFrame, min_days: int) -> DataFrame:
    """Date gaps of the series in ``series_ids``, carrying their ids."""
    keys = ("variable", "entity")
    rows = dated(obs).join(F.broadcast(series_ids.select("variable", "series_id")), "variable")
    dates = rows.select(*keys, "series_id", "fecha").distinct()
    following = F.lead("fecha").over(Window.partitionBy(*keys).orderBy("fecha"))
    return (dates.select(*keys, "series_id", F.col("fecha").alias("gap_start"),
                         following.alias("gap_end"))
                 .where(F.datediff("gap_end", "gap_start") > min_days))
