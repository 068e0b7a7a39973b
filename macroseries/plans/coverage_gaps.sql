-- Stretches of more than seven days between consecutive stored dates of an
-- entity's daily catalog series.
WITH dates AS (
    SELECT DISTINCT variable, entity, fecha FROM observations
    WHERE fecha IS NOT NULL
      AND variable IN (SELECT variable FROM series_catalog)
      AND variable <> 'expectativas_inflacion_rem'
), paired AS (
    SELECT variable, entity, fecha AS gap_start,
           lead(fecha) OVER (PARTITION BY variable, entity ORDER BY fecha) AS gap_end
    FROM dates
)
SELECT variable, entity, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS days
FROM paired WHERE gap_end - gap_start > 7
