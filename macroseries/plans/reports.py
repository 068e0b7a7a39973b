"""Jobs that report on the stored observations and the indicators.

Each takes ``(spark, data_dir)``, reads the stored tables from ``data_dir``
and returns a DataFrame; none of them writes.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries import catalog
from macroseries.operators import analytics, checks, monthly, profiles, readings
from macroseries.operators import marts as mart_ops
from macroseries.sources import tables
from macroseries.sources.catalog_table import catalog_series, paged_series_ids

# The first bulk load stamped every row up to mid-2021 with one load time;
# lag reports leave that load date out.
FIRST_BULK_LOAD_DATE = date(2021, 6, 1)
# Reference date of the freshness report and clock of the backfill plan.
REFERENCE_DATE = date(2024, 3, 1)
INCREMENTAL_LOOKBACK_DAYS = 45
# Instant of the point-in-time snapshot.
SNAPSHOT_INSTANT = datetime(2023, 1, 1, 0, 0, 0)


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.observations(spark, data_dir)


# Data checks -----------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows lacking a series name, a date or a value."""
    return checks.check_not_null(_obs(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity-date keys of the exchange-rate gap mart held by several rows."""
    return checks.check_unique(mart_ops.fx_gap(_obs(spark, data_dir)))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series names outside the accepted list, with their row counts."""
    return checks.check_accepted_values(_obs(spark, data_dir))


def check_components_within_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit rows whose domestic components exceed the all-currency total."""
    return checks.check_components_within_total(_obs(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twenty checks on staging and the three marts, graded."""
    obs = _obs(spark, data_dir)
    return checks.quality_report(obs, {name: op(obs) for name, op in mart_ops.MARTS.items()})


# Exchange-rate gap reports -----------------------------------------------------

def fx_gap_cross_entity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: the gap across all entities."""
    return analytics.fx_gap_cross_entity_daily(_obs(spark, data_dir))


def approx_cross_entity_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: approximate 10th, 50th and 90th gap percentiles across entities."""
    return analytics.approx_cross_entity_gap_percentiles(_obs(spark, data_dir))


def fx_gap_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and month: gap dates, mean, lowest and highest gap."""
    return analytics.fx_gap_monthly_summary(_obs(spark, data_dir))


def top_fx_gap_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten entities with the highest gap on their latest gap date."""
    return analytics.top_fx_gap_entities(_obs(spark, data_dir))


def fx_gap_unmatched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates the gap loses because only one of its two rates is stored."""
    return analytics.fx_gap_unmatched_dates(_obs(spark, data_dir))


def wholesale_retail_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium of the wholesale over the retail exchange rate."""
    return analytics.wholesale_retail_spread(_obs(spark, data_dir))


# Money and credit reports --------------------------------------------------------

def lending_deposit_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal-loan rate minus the wholesale deposit rate, per entity and date."""
    return analytics.lending_deposit_spread(_obs(spark, data_dir))


def reserves_to_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserves converted at the wholesale rate over the monetary base, per entity and date."""
    return analytics.reserves_to_base(_obs(spark, data_dir))


def monetary_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten entities whose M2 grew most over the last 30 paired dates."""
    return analytics.monetary_growth_ranking(_obs(spark, data_dir))


def negative_residual_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: how often and how badly components exceeded the total."""
    return analytics.negative_residual_history(_obs(spark, data_dir))


def credit_component_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan component values five or more times both neighbouring values."""
    return analytics.credit_component_outliers(_obs(spark, data_dir))


def component_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: credit dates with missing components, by component."""
    return analytics.component_completeness(_obs(spark, data_dir))


def credit_mix_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit mix per entity on the last credit date of each month."""
    return analytics.credit_mix_month_end(_obs(spark, data_dir))


# Series-wide reports ----------------------------------------------------------------

def wide_series_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entity and date, one column per catalog series."""
    names = catalog_series(tables.series_catalog(spark, data_dir))
    return analytics.wide_series_panel(_obs(spark, data_dir), names)


def series_growth_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of every catalog series against its value 30 stored rows earlier."""
    names = catalog_series(tables.series_catalog(spark, data_dir))
    return analytics.series_growth_30(_obs(spark, data_dir), names)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of more than seven days without data in daily series."""
    names = [n for n in catalog_series(tables.series_catalog(spark, data_dir))
             if n not in catalog.MONTHLY_SERIES]
    return analytics.coverage_gaps(_obs(spark, data_dir), names)


def entity_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog series and entity: stored dates against its publication calendar."""
    names = catalog_series(tables.series_catalog(spark, data_dir))
    return analytics.entity_series_coverage(_obs(spark, data_dir), names)


def backfill_hole_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical requests for holes the incremental window can no longer reach."""
    ids = paged_series_ids(tables.series_catalog(spark, data_dir)).where(
        ~F.col("variable").isin(list(catalog.MONTHLY_SERIES)))
    return analytics.backfill_hole_plan(_obs(spark, data_dir), ids, REFERENCE_DATE,
                                        INCREMENTAL_LOOKBACK_DAYS)


# Table profiles -------------------------------------------------------------------------

def observation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series name: rows, NULLs, repeated rows, date range, entities."""
    return profiles.observation_profile(_obs(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series dates held by more than one row."""
    return profiles.duplicate_key_report(_obs(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows stored more than three days after their date."""
    return profiles.late_arrival_report(_obs(spark, data_dir), FIRST_BULK_LOAD_DATE)


def approx_publication_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: approximate publication-lag quantiles."""
    return profiles.approx_publication_lag_quantiles(_obs(spark, data_dir), FIRST_BULK_LOAD_DATE)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: approximate median and 95th percentile of values."""
    return profiles.approx_value_quantiles(_obs(spark, data_dir))


def approx_distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: estimated distinct dates and entities."""
    return profiles.approx_distinct_dates(_obs(spark, data_dir))


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and entity: latest date and load, and days behind."""
    return profiles.series_freshness(_obs(spark, data_dir), REFERENCE_DATE)


def series_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored value of every series for every entity."""
    return profiles.series_last_values(_obs(spark, data_dir))


def series_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of every catalog series for every entity, zeros included."""
    names = catalog_series(tables.series_catalog(spark, data_dir))
    return profiles.series_row_counts(_obs(spark, data_dir), names)


def as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table as it stood at the start of 2023."""
    return profiles.as_of_snapshot(_obs(spark, data_dir), SNAPSHOT_INSTANT)


# Monthly figures --------------------------------------------------------------

def monthly_indicator_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing exchange-rate gap, money multiplier and foreign-currency credit
    share of each month, with the change on the month before."""
    return monthly.monthly_indicator_bulletin(_obs(spark, data_dir))


def real_m2_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """M2 growth at each month's end against the inflation expected for it."""
    return monthly.real_m2_growth(_obs(spark, data_dir))


def fx_gap_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the exchange-rate gap varied within each month."""
    return monthly.fx_gap_volatility(_obs(spark, data_dir))


def monthly_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog series by month: mean, closing value and its changes."""
    return monthly.monthly_series(_obs(spark, data_dir), catalog_series(tables.series_catalog(spark, data_dir)))


def credit_growth_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's growth of private credit, split by what contributed to it."""
    return monthly.credit_growth_contributions(_obs(spark, data_dir))


def indicator_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's latest indicators and how unusual they are in their history."""
    return readings.indicator_standing(_obs(spark, data_dir))
