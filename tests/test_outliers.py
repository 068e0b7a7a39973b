"""Hand-computed cases of the loan component spike report."""

from macroseries.operators import analytics
from tests.builders import observations

COMPONENTS = ("prestamos_adelantos_cuenta", "prestamos_documentos", "prestamos_hipotecarios",
              "prestamos_prendarios", "prestamos_personales", "prestamos_tarjeta_credito",
              "prestamos_otros")


def _credit_day(day: str, total: float, personales: float):
    rows = [(name, day, 10.0) for name in COMPONENTS if name != "prestamos_personales"]
    return rows + [("prestamos_personales", day, personales), ("prestamos_sector_privado", day, total)]


def test_spikes_need_both_neighbours_five_times_smaller(spark):
    rows = []
    # personales over seven dates: 10, 100 (a tenfold spike), 10, 50 (exactly five times
    # both neighbours: reported), 10, 49 (below the factor), 10; the other six components
    # are 10 each and the total is 150
    for day, personales, total in [("2024-01-02", 10.0, 150.0), ("2024-01-03", 100.0, 150.0),
                                   ("2024-01-04", 10.0, 150.0), ("2024-01-05", 50.0, 150.0),
                                   ("2024-01-08", 10.0, 150.0), ("2024-01-09", 49.0, 150.0),
                                   ("2024-01-10", 10.0, 150.0)]:
        rows += _credit_day(day, total, personales)
    # a repeated date keeps its largest value; a NULL copy changes nothing
    rows += [("prestamos_personales", "2024-01-03", 20.0), ("prestamos_personales", "2024-01-03", None)]
    got = analytics.credit_component_outliers(observations(spark, rows)).orderBy("fecha").collect()
    assert [(r.variable, str(r.fecha), r.valor, r.prev_valor, r.next_valor, r.jump,
             r.negative_residual) for r in got] == [
        # 60 + 100 = 160 > 150: negative residual
        ("prestamos_personales", "2024-01-03", 100.0, 10.0, 10.0, 10.0, True),
        # 60 + 50 = 110 < 150: the spike does not break the total
        ("prestamos_personales", "2024-01-05", 50.0, 10.0, 10.0, 5.0, False),
    ]


def test_edges_zero_and_missing_neighbours_are_not_judged(spark):
    rows = [
        # first and last stored dates have one neighbour only
        ("prestamos_otros", "2024-01-02", 500.0), ("prestamos_otros", "2024-01-03", 10.0),
        ("prestamos_otros", "2024-01-04", 500.0),
        # a zero placeholder or a NULL-only date as neighbour
        ("prestamos_documentos", "2024-01-02", 0.0), ("prestamos_documentos", "2024-01-03", 500.0),
        ("prestamos_documentos", "2024-01-04", 10.0), ("prestamos_documentos", "2024-01-05", 500.0),
        ("prestamos_documentos", "2024-01-08", None),
        # a NULL date and a name outside the components are ignored
        ("prestamos_documentos", None, 1.0), ("prestamos_sector_privado", "2024-01-03", 1.0),
    ]
    other = [("prestamos_hipotecarios", day, value) for day, value in
             [("2024-01-02", 1.0), ("2024-01-03", 9.0), ("2024-01-04", 1.0)]]
    obs = observations(spark, rows).unionByName(observations(spark, other, entity="E2"))
    got = analytics.credit_component_outliers(obs).collect()
    # only the 9.0 of entity E2 is five or more times both neighbours; entities never mix
    assert [(r.entity, r.variable, str(r.fecha), r.jump, r.negative_residual) for r in got] == [
        ("E2", "prestamos_hipotecarios", "2024-01-03", 9.0, False)]
