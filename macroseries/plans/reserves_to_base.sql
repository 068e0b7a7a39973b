-- Reserve coverage of base money per entity and date: reserves in dollars
-- times the wholesale rate, over the monetary base, rounded to two decimals;
-- dates holding all three series, repeated dates multiplying.
WITH reserves AS (
    SELECT entity, fecha, valor AS reserves
    FROM observations WHERE variable = 'reservas_internacionales' AND fecha IS NOT NULL
), rate AS (
    SELECT entity, fecha, valor AS wholesale_rate
    FROM observations WHERE variable = 'tipo_cambio_mayorista' AND fecha IS NOT NULL
), base AS (
    SELECT entity, fecha, valor AS monetary_base
    FROM observations WHERE variable = 'base_monetaria' AND fecha IS NOT NULL
), joined AS (
    SELECT r.entity, r.fecha, r.reserves, w.wholesale_rate, b.monetary_base,
           r.reserves * w.wholesale_rate AS reserves_in_pesos,
           round(r.reserves * w.wholesale_rate / NULLIF(b.monetary_base, 0) * 100) / 100 AS c
    FROM reserves r
    JOIN rate w ON w.entity = r.entity AND w.fecha = r.fecha
    JOIN base b ON b.entity = r.entity AND b.fecha = r.fecha
)
SELECT entity, fecha, reserves, wholesale_rate, monetary_base, reserves_in_pesos,
       CASE WHEN c = 0 THEN 0.0 ELSE c END AS coverage_ratio
FROM joined
