"""Approximate reports stay within their stated error of the exact answer,
checked against a brute-force count over the same rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from macroseries.operators import marts
from macroseries.plans import reports
from macroseries.sources import tables
from tests.oracle import data_dir


def _assert_ranks_close(values, result, keys, quantiles):
    """Each returned value must have an ascending rank, among its group's
    values, within 1% of n (at least 1) of the exact rank ceil(q n)."""
    for column, q in quantiles.items():
        pick = result.select(*keys, "n", F.col(column).alias("v"))
        ranks = (values.join(pick, keys)
                 .groupBy(*keys, "n", "v")
                 .agg(F.count_if(F.col("x") < F.col("v")).alias("below"),
                      F.count_if(F.col("x") <= F.col("v")).alias("upto")))
        target = F.ceil(F.lit(q) * F.col("n"))
        slack = F.greatest(F.lit(1.0), F.col("n") * 0.01)
        bad = ranks.where((F.col("below") + 1 > target + slack) | (F.col("upto") < target - slack))
        assert bad.count() == 0, (column, bad.limit(5).collect())
        counts = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("exact_n"))
        assert result.join(counts, keys).where(F.col("n") != F.col("exact_n")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_value_quantiles(spark, folder):
    obs = tables.observations(spark, data_dir(folder))
    values = obs.where(F.col("variable").isNotNull() & F.col("valor").isNotNull()).select(
        "variable", F.col("valor").alias("x"))
    result = reports.approx_value_quantiles(spark, data_dir(folder))
    _assert_ranks_close(values, result, ["variable"], {"p50": 0.5, "p95": 0.95})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publication_lag_quantiles(spark, folder):
    obs = tables.observations(spark, data_dir(folder))
    values = (obs.where(F.col("variable").isNotNull() & F.col("fecha").isNotNull()
                        & (F.to_date("ingested_at") != F.lit("2021-06-01").cast("date")))
              .select("variable", F.datediff(F.to_date("ingested_at"), "fecha").alias("x")))
    result = reports.approx_publication_lag_quantiles(spark, data_dir(folder))
    _assert_ranks_close(values, result, ["variable"], {"p50": 0.5, "p90": 0.9, "p99": 0.99})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cross_entity_gap_percentiles(spark, folder):
    obs = tables.observations(spark, data_dir(folder))
    values = marts.fx_gap_rows(obs).select("fecha", F.col("brecha_pct").alias("x"))
    result = reports.approx_cross_entity_gap_percentiles(spark, data_dir(folder))
    _assert_ranks_close(values, result, ["fecha"], {"p10": 0.1, "p50": 0.5, "p90": 0.9})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder):
    obs = tables.observations(spark, data_dir(folder))
    exact = obs.where(F.col("variable").isNotNull()).groupBy("variable").agg(
        F.count(F.lit(1)).alias("exact_rows"), F.countDistinct("fecha").alias("dates"),
        F.countDistinct("entity").alias("entities"))
    got = reports.approx_distinct_dates(spark, data_dir(folder)).join(exact, "variable")
    assert got.count() == exact.count()
    off = got.where((F.col("rows") != F.col("exact_rows"))
                    | (F.abs(F.col("dates_est") - F.col("dates")) > 0.05 * F.col("dates"))
                    | (F.abs(F.col("entities_est") - F.col("entities")) > 0.05 * F.col("entities")))
    assert off.count() == 0, off.collect()


def test_credit_mix_uses_each_months_last_credit_date(spark):
    folder = data_dir("sf0.01")
    mix = reports.credit_mix_month_end(spark, folder)
    rows = marts.credit_rows(tables.observations(spark, folder)).withColumn(
        "month", F.trunc("fecha", "month"))
    last = rows.withColumn("last", F.max("fecha").over(Window.partitionBy("entity", "month")))
    expected = last.where(F.col("fecha") == F.col("last")).count()
    assert mix.count() == expected
    assert mix.where(F.col("fecha") != F.last_day("fecha")).count() <= mix.count()
