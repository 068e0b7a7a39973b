"""Data checks catch injected faults and pass on clean or empty input."""

from macroseries.operators import checks, marts
from macroseries.schemas import OBSERVATIONS
from tests.builders import observations

GAP_CASE = [
    ("tipo_cambio_minorista", "2024-01-02", 800.0), ("dolar_blue", "2024-01-02", 1000.0),
    ("tipo_cambio_minorista", "2024-01-03", 810.0), ("dolar_blue", "2024-01-03", 800.0),
    ("tipo_cambio_minorista", "2024-01-04", 820.0),
    ("tipo_cambio_minorista", "2024-01-05", 0.0), ("dolar_blue", "2024-01-05", 1000.0),
    ("dolar_blue", "2024-01-06", 1050.0),
]


def _report(spark, obs):
    got = checks.quality_report(obs, {name: op(obs) for name, op in marts.MARTS.items()})
    return {(r.model, r.column_name, r.check_name): (r.failures, r.status) for r in got.collect()}


def test_null_gap_fails_not_null(spark):
    report = _report(spark, observations(spark, GAP_CASE))
    assert len(report) == 20
    assert report[("fx_gap", "brecha_pct", "not_null")] == (1, "fail")
    assert report[("fx_gap", "fecha", "unique")] == (0, "pass")


def test_repeated_parallel_rate_fails_unique(spark):
    obs = observations(spark, GAP_CASE + [("dolar_blue", "2024-01-02", 990.0)])
    assert _report(spark, obs)[("fx_gap", "fecha", "unique")] == (1, "fail")
    unique = checks.check_unique(marts.fx_gap(obs)).collect()
    assert [(str(r.fecha), r.occurrences) for r in unique] == [("2024-01-02", 2)]


def test_unknown_names_warn_and_null_names_fail(spark):
    obs = observations(spark, [("unknown_series", "2024-01-01", 1.0), ("unknown_series", "2024-01-02", 1.0),
                               ("tasa_politica_monetaria", "2024-01-01", 1.0), (None, "2024-01-01", 1.0)])
    report = _report(spark, obs)
    assert report[("staging", "nombre_variable", "accepted_values")] == (1, "warn")
    assert report[("staging", "nombre_variable", "not_null")] == (1, "fail")
    bad = checks.check_accepted_values(obs).collect()
    assert [(r.variable, r.rows) for r in bad] == [("unknown_series", 2)]


def test_not_null_names_the_first_null_column(spark):
    obs = observations(spark, [(None, None, None), ("m2", None, None), ("m2", "2024-01-01", None),
                               ("m2", "2024-01-01", 1.0), ("", "2024-01-01", 1.0)])
    got = sorted(r.failed_column for r in checks.check_not_null(obs).collect())
    assert got == ["fecha", "valor", "variable"]


def test_negative_residual_is_reported_without_tolerance(spark):
    names = ["prestamos_adelantos_cuenta", "prestamos_documentos", "prestamos_hipotecarios",
             "prestamos_prendarios", "prestamos_personales", "prestamos_tarjeta_credito",
             "prestamos_otros"]
    rows = []
    for day, total in (("2024-01-01", 400.0), ("2024-01-03", 250.0), ("2024-01-04", 300.0)):
        rows += [(n, day, v) for n, v in zip(names, [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 90.0])]
        rows.append(("prestamos_sector_privado", day, total))
    obs = observations(spark, rows)
    got = checks.check_components_within_total(obs).collect()
    assert [(str(r.fecha), r.estimado_me) for r in got] == [("2024-01-03", -50.0)]
    assert _report(spark, obs)[("private_credit", "estimado_me", "components_within_total")] == (1, "fail")


def test_empty_input_passes_every_check(spark):
    empty = spark.createDataFrame([], OBSERVATIONS)
    report = _report(spark, empty)
    assert len(report) == 20
    assert {status for _, status in report.values()} == {"pass"}
