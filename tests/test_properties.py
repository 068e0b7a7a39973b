"""Results do not depend on input order or partitioning."""

from collections import Counter

from pyspark.sql import functions as F

from macroseries.operators import analytics, marts
from macroseries.sources import tables
from tests.oracle import data_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _under(spark, shuffle_partitions: int, build):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    try:
        return _rows(build())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_marts_and_growth_ignore_input_order_and_partition_count(spark):
    # sf0.01 holds enough repeated dates that the growth lag's tie order shows: without the
    # tiebreak on values, both monetary aggregates and private credit differ here.
    obs = tables.observations(spark, data_dir("sf0.01"))
    one = obs.coalesce(1)
    shuffled = obs.repartition(7, F.rand(seed=11))
    builds = {**marts.MARTS,
              "series_growth_30": lambda o: analytics.series_growth_30(o, ["m2", "tipo_cambio_mayorista"])}
    for name, build in builds.items():
        first = _under(spark, 3, lambda: build(one))
        second = _under(spark, 13, lambda: build(shuffled))
        assert first == second, name
        assert sum(first.values()) > 0, name
