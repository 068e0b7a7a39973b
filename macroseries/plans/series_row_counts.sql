-- Stored rows of every catalog series for every entity, zero where none.
WITH entities AS (
    SELECT DISTINCT entity FROM observations
), counts AS (
    SELECT variable, entity, count(*) AS n FROM observations
    WHERE variable IN (SELECT variable FROM series_catalog)
    GROUP BY variable, entity
)
SELECT c.variable, e.entity, coalesce(counts.n, 0) AS stored_rows
FROM series_catalog c CROSS JOIN entities e
LEFT JOIN counts ON counts.variable = c.variable AND counts.entity = e.entity
