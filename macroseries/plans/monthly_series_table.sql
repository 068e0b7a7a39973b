-- Each catalog series by month: mean, closing value, and its change on the month before and on the same month a year earlier.
WITH daily AS (
    SELECT variable, entity, fecha, max(valor) AS valor
    FROM observations WHERE variable IN (SELECT variable FROM series_catalog) AND fecha IS NOT NULL AND valor IS NOT NULL AND NOT isnan(valor)
    GROUP BY ALL
), months AS (
    SELECT variable, entity, date_trunc('month', fecha)::DATE AS month, count(*) AS dates,
           sum(valor ORDER BY fecha) / count(*) AS avg_valor, arg_max(valor, fecha) AS close_valor
    FROM daily GROUP BY ALL
)
SELECT m.*,
       round((m.close_valor - b.close_valor) / NULLIF(b.close_valor, 0) * 100 * 100) / 100 + 0.0 AS mom_pct,
       round((m.close_valor - y.close_valor) / NULLIF(y.close_valor, 0) * 100 * 100) / 100 + 0.0 AS yoy_pct
FROM months m
LEFT JOIN months b ON b.variable = m.variable AND b.entity = m.entity AND b.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.variable = m.variable AND y.entity = m.entity AND y.month = m.month - INTERVAL 1 YEAR
