-- Historical requests for holes of more than seven days that start before
-- the 45-day incremental window of a load on 2024-03-01.
WITH dates AS (
    SELECT DISTINCT c.series_id, o.entity, o.fecha
    FROM observations o JOIN series_catalog c ON o.variable = c.variable
    WHERE o.fecha IS NOT NULL AND c.series_id IS NOT NULL
      AND c.variable <> 'expectativas_inflacion_rem'
), paired AS (
    SELECT series_id, entity, fecha,
           lead(fecha) OVER (PARTITION BY series_id, entity ORDER BY fecha) AS next_fecha
    FROM dates
)
SELECT series_id, entity,
       strftime(fecha + INTERVAL 1 DAY, '%Y-%m-%d') AS desde,
       strftime(next_fecha - INTERVAL 1 DAY, '%Y-%m-%d') AS hasta
FROM paired
WHERE next_fecha - fecha > 7 AND fecha + 1 < DATE '2024-01-16'
