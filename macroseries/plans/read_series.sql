-- Every stored M2 row of the entity that sorts first among those with M2 rows.
SELECT variable, entity, fecha, valor, ingested_at
FROM observations
WHERE variable = 'm2' AND entity = (SELECT min(entity) FROM observations WHERE variable = 'm2')
ORDER BY fecha NULLS LAST
