-- The existing observation table, untouched.
SELECT variable, entity, fecha, valor, ingested_at FROM observations
