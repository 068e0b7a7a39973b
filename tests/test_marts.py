"""Hand-computed indicator cases."""

from macroseries.operators import analytics, marts
from macroseries.schemas import OBSERVATIONS
from tests.builders import every_other_day, observations


def test_fx_gap_pairs_dates_holding_both_rates(spark):
    obs = observations(spark, [
        ("tipo_cambio_minorista", "2024-01-02", 800.0), ("dolar_blue", "2024-01-02", 1000.0),
        ("tipo_cambio_minorista", "2024-01-03", 810.0), ("dolar_blue", "2024-01-03", 800.0),
        ("tipo_cambio_minorista", "2024-01-04", 820.0),
        ("tipo_cambio_minorista", "2024-01-05", 0.0), ("dolar_blue", "2024-01-05", 1000.0),
        ("dolar_blue", "2024-01-06", 1050.0),
        # names are exact: these two never pair
        ("Dolar_Blue", "2024-01-04", 900.0), ("tipo_cambio_minorista ", "2024-01-06", 1.0),
    ])
    rows = marts.fx_gap(obs).orderBy("fecha").collect()
    assert [(str(r.fecha), r.brecha_pct) for r in rows] == [
        ("2024-01-02", 25.0), ("2024-01-03", -1.23), ("2024-01-05", None)]


def test_fx_gap_repeated_dates_multiply(spark):
    obs = observations(spark, [
        ("tipo_cambio_minorista", "2024-01-02", 800.0), ("tipo_cambio_minorista", "2024-01-02", 810.0),
        ("dolar_blue", "2024-01-02", 1000.0), ("dolar_blue", "2024-01-02", 990.0),
        ("dolar_blue", None, 5.0), ("tipo_cambio_minorista", None, 5.0),
    ])
    assert marts.fx_gap(obs).count() == 4


def test_monetary_growth_lags_rows_after_the_join(spark):
    days = every_other_day("2024-01-01", 32)
    rows = [("base_monetaria", day, 100.0 + i) for i, day in enumerate(days)]
    rows += [("m2", day, 300.0 + 6 * i) for i, day in enumerate(days) if i != 5]
    out = marts.monetary_aggregates(observations(spark, rows)).orderBy("fecha").collect()
    assert len(out) == 31
    assert all(r.var_bm_30d_pct is None for r in out[:30])
    last = out[-1]
    assert (str(last.fecha), last.base_monetaria, last.m2, last.multiplicador_monetario,
            last.var_bm_30d_pct, last.var_m2_30d_pct) == ("2024-03-03", 131.0, 486.0, 3.71, 31.0, 62.0)


def _standard(day, skip=(), extra=()):
    names = ["prestamos_adelantos_cuenta", "prestamos_documentos", "prestamos_hipotecarios",
             "prestamos_prendarios", "prestamos_personales", "prestamos_tarjeta_credito",
             "prestamos_otros"]
    values = [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 90.0]
    rows = [(n, day, v) for n, v in zip(names, values) if n not in skip]
    return rows + list(extra)


def test_private_credit_missing_and_duplicate_components(spark):
    rows = []
    rows += _standard("2024-01-01") + [("prestamos_sector_privado", "2024-01-01", 400.0)]
    rows += _standard("2024-01-02", skip={"prestamos_otros"}) + [("prestamos_sector_privado", "2024-01-02", 400.0)]
    rows += _standard("2024-01-03") + [("prestamos_sector_privado", "2024-01-03", 250.0)]
    rows += _standard("2024-01-04") + [("prestamos_sector_privado", "2024-01-04", 300.0)]
    rows += _standard("2024-01-05", extra=[("prestamos_hipotecarios", "2024-01-05", 50.0)])
    rows += [("prestamos_sector_privado", "2024-01-05", 400.0)]
    rows += _standard("2024-01-06")
    rows += [("prestamos_sector_privado", "2024-01-07", 400.0)]
    out = {str(r.fecha): r for r in marts.private_credit(observations(spark, rows)).collect()}
    assert sorted(out) == ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05"]
    expect = {
        "2024-01-01": (300.0, 100.0, 7.5, 12.5, 15.0, 25.0),
        "2024-01-02": (None, None, 7.5, 12.5, 15.0, None),
        "2024-01-03": (300.0, -50.0, 12.0, 20.0, 24.0, -20.0),
        "2024-01-04": (300.0, 0.0, 10.0, 16.67, 20.0, 0.0),
        "2024-01-05": (320.0, 80.0, 12.5, 12.5, 15.0, 20.0),
    }
    for day, values in expect.items():
        r = out[day]
        assert (r.total_mn, r.estimado_me, r.pct_hipotecarios, r.pct_personales,
                r.pct_tarjeta_credito, r.pct_estimado_me) == values, day
        assert r.var_total_30d_pct is None


def test_marts_are_partitioned_by_entity(spark):
    rows = observations(spark, [("base_monetaria", "2024-01-01", 1.0), ("m2", "2024-01-01", 2.0)], "A")
    rows = rows.unionByName(observations(spark, [("base_monetaria", "2024-01-01", 10.0),
                                                 ("m2", "2024-01-01", 30.0)], "B"))
    got = {r.entity: r.multiplicador_monetario for r in marts.monetary_aggregates(rows).collect()}
    assert got == {"A": 2.0, "B": 3.0}


def test_mart_plans_stay_in_the_jvm(spark):
    obs = observations(spark, [("m2", "2024-01-01", 1.0)])
    for op in marts.MARTS.values():
        plan = op(obs)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_series_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "obs")
    observations(spark, [("m2", "2024-01-01", 1.0)]).write.parquet(path)
    obs = spark.read.schema(OBSERVATIONS).parquet(path)
    plan = marts.fx_gap(obs)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(variable,tipo_cambio_minorista)" in plan
    assert "EqualTo(variable,dolar_blue)" in plan


def test_lending_deposit_spread_pairs_dates_holding_both_rates(spark):
    obs = observations(spark, [
        ("tasa_prestamos_personales", "2024-01-02", 80.5), ("tasa_badlar", "2024-01-02", 60.25),
        ("tasa_prestamos_personales", "2024-01-03", 70.0), ("tasa_badlar", "2024-01-03", None),
        ("tasa_prestamos_personales", "2024-01-04", 65.0), ("tasa_badlar", "2024-01-04", 65.0),
        ("tasa_prestamos_personales", "2024-01-05", 64.0),          # no deposit rate: dropped
        ("tasa_badlar", "2024-01-08", 61.0), ("tasa_badlar", "2024-01-08", 62.0),
        ("tasa_prestamos_personales", "2024-01-08", 70.0),          # repeated date: two rows
    ])
    rows = analytics.lending_deposit_spread(obs).orderBy("fecha", "deposit_rate").collect()
    assert [(str(r.fecha), r.spread_pp) for r in rows] == [
        ("2024-01-02", 20.25), ("2024-01-03", None), ("2024-01-04", 0.0),
        ("2024-01-08", 9.0), ("2024-01-08", 8.0)]


def test_reserves_to_base_needs_all_three_series(spark):
    obs = observations(spark, [
        ("reservas_internacionales", "2024-01-02", 30000.0), ("tipo_cambio_mayorista", "2024-01-02", 800.0),
        ("base_monetaria", "2024-01-02", 9000000.0),
        # a zero base placeholder gives no ratio
        ("reservas_internacionales", "2024-01-03", 30000.0), ("tipo_cambio_mayorista", "2024-01-03", 800.0),
        ("base_monetaria", "2024-01-03", 0.0),
        # no base on the 4th, no rate on the 5th: both dropped
        ("reservas_internacionales", "2024-01-04", 1.0), ("tipo_cambio_mayorista", "2024-01-04", 1.0),
        ("reservas_internacionales", "2024-01-05", 1.0), ("base_monetaria", "2024-01-05", 1.0),
        # a repeated base date gives two rows
        ("reservas_internacionales", "2024-01-08", 20000.0), ("tipo_cambio_mayorista", "2024-01-08", 810.0),
        ("base_monetaria", "2024-01-08", 8100000.0), ("base_monetaria", "2024-01-08", 16200000.0),
    ])
    rows = analytics.reserves_to_base(obs).orderBy("fecha", "monetary_base").collect()
    assert [(str(r.fecha), r.reserves_in_pesos, r.coverage_ratio) for r in rows] == [
        ("2024-01-02", 24000000.0, 2.67), ("2024-01-03", 24000000.0, None),
        ("2024-01-08", 16200000.0, 2.0), ("2024-01-08", 16200000.0, 1.0)]
