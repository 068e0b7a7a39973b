-- Every stored row of a catalog series with the value 30 stored rows earlier
-- in its entity's history and the growth in percent.
WITH lagged AS (
    SELECT variable, entity, fecha, valor,
           lag(valor, 30) OVER (PARTITION BY variable, entity
                                ORDER BY fecha, valor NULLS FIRST) AS prev_valor
    FROM observations
    WHERE fecha IS NOT NULL AND variable IN (SELECT variable FROM series_catalog)
), scaled AS (
    SELECT *, round((valor - prev_valor) / NULLIF(prev_valor, 0) * 100 * 100) AS k FROM lagged
)
SELECT variable, entity, fecha, valor, prev_valor,
       CASE WHEN k = 0 THEN 0.0 ELSE k / 100 END AS pct_change
FROM scaled
