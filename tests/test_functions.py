"""Column expressions: rounding, growth, shares and load windows."""

from datetime import datetime

from pyspark.sql import functions as F

from macroseries.functions import pct_change, ratio, round2, share_of_total
from macroseries.functions.dates import iso_text, lookback_start_date, quote_cutoff
from macroseries.functions.numeric import round_half_away


def test_round2_scales_before_rounding(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (-0.125,), (-0.001,), (2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got == [1.0, 0.28, -0.13, 0.0, 2.5, None]
    # negative zero comes out as positive zero
    assert str(got[3]) == "0.0"


def test_round2_does_not_go_through_text_and_rounds_like_round(spark):
    edges = [0.5, 1.5, 2.5, 0.49999999999999994, 4503599627370495.5, 9007199254740993.0, 1e300, 0.0, float("inf"), float("nan")]
    df = spark.createDataFrame([(sign * x,) for x in edges for sign in (1, -1)] + [(None,)], "x double")
    rows = df.select(round_half_away(F.col("x")), F.round("x", 0) + 0.0).collect()
    assert [str(r[0]) for r in rows] == [str(r[1]) for r in rows]
    assert "round(" not in df.select(round2(F.col("x")))._jdf.queryExecution().executedPlan().toString()


def test_growth_and_ratios_guard_zero_and_null(spark):
    df = spark.createDataFrame([(1000.0, 800.0), (800.0, 810.0), (1000.0, 0.0), (None, 5.0)],
                               "x double, base double")
    rows = df.select(pct_change(F.col("x"), F.col("base")).alias("g"),
                     ratio(F.col("x"), F.col("base")).alias("r"),
                     share_of_total(F.col("x"), F.col("base")).alias("s")).collect()
    assert [r.g for r in rows] == [25.0, -1.23, None, None]
    assert [r.r for r in rows] == [1.25, 0.99, None, None]
    assert rows[0].s == 125.0


def test_lookback_bounds_and_quote_cutoff(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 1, 10, 0), 45), (datetime(2024, 3, 1, 10, 0), 1825)],
                               "as_of timestamp_ntz, days int")
    rows = df.select(iso_text(lookback_start_date(F.col("as_of"), F.col("days"))).alias("desde"),
                     iso_text(F.to_date("as_of")).alias("hasta"),
                     quote_cutoff(F.col("as_of"), F.col("days")).alias("cutoff")).collect()
    assert (rows[0].desde, rows[0].hasta) == ("2024-01-16", "2024-03-01")
    assert rows[0].cutoff == datetime(2024, 1, 16, 10, 0)
    assert rows[1].desde == "2019-03-03"
