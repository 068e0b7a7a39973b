-- Staging rows lacking a series name, a date or a value; the first NULL
-- column in that order names the failed check.
SELECT variable, entity, fecha, valor, ingested_at,
       CASE WHEN variable IS NULL THEN 'variable'
            WHEN fecha IS NULL THEN 'fecha'
            ELSE 'valor' END AS failed_column
FROM observations
WHERE variable IS NULL OR fecha IS NULL OR valor IS NULL
