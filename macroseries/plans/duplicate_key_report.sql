-- Series dates of an entity held by more than one row.
SELECT variable, entity, fecha, count(*) AS rows, count(DISTINCT valor) AS distinct_values,
       bool_or(valor IS NULL) AS has_null
FROM observations
WHERE variable IS NOT NULL AND fecha IS NOT NULL
GROUP BY variable, entity, fecha
HAVING count(*) > 1
