-- M2 growth over 30 paired dates at each month's last one, against the inflation expected for the month.
WITH m2 AS (
    SELECT entity, fecha, max(valor) AS m2 FROM observations WHERE variable = 'm2' AND fecha IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT *, lag(m2, 30) OVER (PARTITION BY entity ORDER BY fecha) AS before
    FROM m2 WHERE (entity, fecha) IN (SELECT entity, fecha FROM observations WHERE variable = 'base_monetaria' AND fecha IS NOT NULL)
), closing AS (
    SELECT entity, date_trunc('month', fecha)::DATE AS month, fecha, m2, round((m2 - before) / NULLIF(before, 0) * 100 * 100) / 100 + 0.0 AS growth_pct
    FROM paired QUALIFY row_number() OVER (PARTITION BY entity, month ORDER BY fecha DESC) = 1
), expected AS (
    SELECT entity, date_trunc('month', fecha)::DATE AS month, valor AS expected_inflation_pct
    FROM observations WHERE variable = 'expectativas_inflacion_rem' AND fecha IS NOT NULL AND valor IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, month ORDER BY fecha DESC, valor DESC) = 1
)
SELECT entity, month, fecha, m2, growth_pct, expected_inflation_pct,
       round(((100 + growth_pct) / NULLIF(100 + expected_inflation_pct, 0) - 1) * 100 * 100) / 100 + 0.0 AS real_growth_pct
FROM closing LEFT JOIN expected USING (entity, month)
