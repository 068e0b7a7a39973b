-- The staging view: renamed and typed columns, every row kept.
SELECT variable AS nombre_variable, entity, fecha, valor, ingested_at AS cargado_en
FROM observations
