-- Per series and entity: latest date and load time, and days behind 2024-03-01.
SELECT variable, entity, max(fecha) AS last_fecha, max(ingested_at) AS last_ingested_at,
       CAST(DATE '2024-03-01' - max(fecha) AS INTEGER) AS days_behind
FROM observations
WHERE variable IS NOT NULL AND fecha IS NOT NULL
GROUP BY variable, entity
