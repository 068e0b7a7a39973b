-- Per date: entities with an exchange-rate gap, gap rows, exact mean of the
-- two-decimal gaps, lowest and highest gap.
WITH oficial AS (
    SELECT entity, fecha, valor AS o FROM observations
    WHERE variable = 'tipo_cambio_minorista' AND fecha IS NOT NULL
), blue AS (
    SELECT entity, fecha, valor AS b FROM observations
    WHERE variable = 'dolar_blue' AND fecha IS NOT NULL
), scaled AS (
    SELECT oficial.entity, oficial.fecha, round((b - o) / NULLIF(o, 0) * 100 * 100) AS k
    FROM oficial JOIN blue ON oficial.entity = blue.entity AND oficial.fecha = blue.fecha
), gaps AS (
    SELECT entity, fecha, CASE WHEN k = 0 THEN 0.0 ELSE k / 100 END AS brecha_pct
    FROM scaled WHERE k IS NOT NULL
)
SELECT fecha, count(DISTINCT entity) AS entities, count(*) AS rows,
       sum(CAST(round(brecha_pct * 100) AS BIGINT)) / (count(*) * 100) AS avg_gap,
       min(brecha_pct) AS min_gap, max(brecha_pct) AS max_gap
FROM gaps GROUP BY fecha
