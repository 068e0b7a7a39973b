-- Entity dates holding only one of the two exchange rates (a NULL value
-- still counts as a row).
WITH flags AS (
    SELECT entity, fecha,
           bool_or(variable = 'tipo_cambio_minorista') AS has_official,
           bool_or(variable = 'dolar_blue') AS has_parallel
    FROM observations
    WHERE fecha IS NOT NULL AND variable IN ('tipo_cambio_minorista', 'dolar_blue')
    GROUP BY entity, fecha
)
SELECT entity, fecha, CASE WHEN has_official THEN 'oficial_only' ELSE 'blue_only' END AS side
FROM flags WHERE has_official <> has_parallel
