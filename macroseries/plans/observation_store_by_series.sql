-- Every stored row, unchanged.
SELECT variable, entity, fecha, valor, ingested_at FROM observations
