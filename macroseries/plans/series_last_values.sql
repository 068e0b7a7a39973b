-- Per series and entity: latest date, largest value on it, and the earliest
-- load time among rows with that date and value.
WITH r AS (
    SELECT * FROM observations
    WHERE variable IS NOT NULL AND fecha IS NOT NULL AND valor IS NOT NULL
), latest AS (
    SELECT variable, entity, max(fecha) AS last_fecha FROM r GROUP BY variable, entity
), best AS (
    SELECT r.variable, r.entity, latest.last_fecha, max(r.valor) AS valor
    FROM r JOIN latest ON r.variable = latest.variable AND r.entity = latest.entity
                      AND r.fecha = latest.last_fecha
    GROUP BY r.variable, r.entity, latest.last_fecha
)
SELECT best.variable, best.entity, best.last_fecha, best.valor, min(r.ingested_at) AS ingested_at
FROM best JOIN r ON r.variable = best.variable AND r.entity = best.entity
                AND r.fecha = best.last_fecha AND r.valor = best.valor
GROUP BY best.variable, best.entity, best.last_fecha, best.valor
