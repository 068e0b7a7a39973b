"""Publishing marts without the rows that fail a check."""

from collections import Counter

from pyspark.sql import functions as F

from macroseries.operators import checks
from macroseries.operators.marts import MARTS
from macroseries.plans import marts
from macroseries.sources import tables
from macroseries.sources.mart_tables import current_mart
from tests.builders import observations
from tests.oracle import data_dir


def test_a_row_names_every_check_it_fails(spark):
    rows = [("tipo_cambio_minorista", day, official) for day, official in [("2024-01-01", 100.0), ("2024-01-02", 0.0), ("2024-01-02", 50.0), ("2024-01-03", None)]]
    rows += [("dolar_blue", f"2024-01-0{i}", 110.0) for i in (1, 2, 3)]
    checked = checks.with_failed_checks(MARTS["fx_gap"](observations(spark, rows)), "fx_gap")
    found = [r["failed_checks"] for r in checked.orderBy("fecha", "tipo_cambio_oficial").collect()]
    assert found == [[], ["not_null", "unique"], ["unique"], ["not_null"]]


def test_negative_residuals_are_held_back(spark):
    names = [name for name, _ in checks.mart_ops.catalog.CREDIT_COMPONENTS]
    rows = [(name, day, 10.0) for name in names for day in ("2024-01-01", "2024-01-02")]
    rows += [("prestamos_sector_privado", "2024-01-01", 69.0), ("prestamos_sector_privado", "2024-01-02", 70.0)]
    checked = checks.with_failed_checks(MARTS["private_credit"](observations(spark, rows)), "private_credit")
    assert [r["failed_checks"] for r in checked.orderBy("fecha").collect()] == [["components_within_total"], []]
    assert [tuple(r)[2:] for r in checks.held_back_counts(checked, "private_credit").collect()] == [(2, 1, 0, 0, 1)]


def test_published_rows_keep_their_values_and_pass_all_checks(spark, tmp_path):
    folder = data_dir("odd")
    obs = tables.observations(spark, folder)
    for _ in range(2):  # a second run replaces the first one's marts
        counts = marts.publish_checked_marts(spark, folder, str(tmp_path))
    published = {name: current_mart(spark, str(tmp_path), name) for name in MARTS}
    built_rows = {r["mart"]: r["n"] for r in counts.groupBy("mart").agg(F.sum("built_rows").alias("n")).collect()}
    for name, build in MARTS.items():
        full, kept = (Counter(map(tuple, df.collect())) for df in (build(obs), published[name]))
        assert kept and kept <= full and built_rows[name] == full.total() > kept.total()
    report = checks.quality_report(obs, published).where("model != 'staging'")
    assert report.where("status != 'pass'").count() == 0
