-- Personal-loan rate minus the wholesale deposit rate per entity and date, in
-- percentage points rounded to two decimals; repeated dates multiply.
WITH lending AS (
    SELECT entity, fecha, valor AS lending_rate
    FROM observations
    WHERE variable = 'tasa_prestamos_personales' AND fecha IS NOT NULL
), deposit AS (
    SELECT entity, fecha, valor AS deposit_rate
    FROM observations
    WHERE variable = 'tasa_badlar' AND fecha IS NOT NULL
), joined AS (
    SELECT l.entity, l.fecha, l.lending_rate, d.deposit_rate,
           round((l.lending_rate - d.deposit_rate) * 100) / 100 AS r
    FROM lending l JOIN deposit d ON l.entity = d.entity AND l.fecha = d.fecha
)
SELECT entity, fecha, lending_rate, deposit_rate,
       CASE WHEN r = 0 THEN 0.0 ELSE r END AS spread_pp
FROM joined
