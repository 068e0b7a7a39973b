-- The stored table as it stood at 2023-01-01 00:00: rows loaded by then.
SELECT variable, entity, fecha, valor, ingested_at
FROM observations
WHERE ingested_at <= TIMESTAMP '2023-01-01 00:00:00'
