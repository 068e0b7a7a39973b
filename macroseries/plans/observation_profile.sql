-- Per series name as written (NULL is a group): rows, NULL dates and values,
-- repeated rows, date range and distinct entities.
WITH copies AS (
    SELECT variable, entity, fecha, valor, ingested_at, count(*) AS copies
    FROM observations GROUP BY ALL
)
SELECT variable, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN fecha IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_fecha,
       CAST(sum(CASE WHEN valor IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_valor,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       min(fecha) AS min_fecha, max(fecha) AS max_fecha, count(DISTINCT entity) AS entities
FROM copies GROUP BY variable
