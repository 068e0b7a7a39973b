-- Entity-date keys of the exchange-rate gap mart held by more than one row:
-- the product of both rates' row counts on that date.
WITH oficial AS (
    SELECT entity, fecha, count(*) AS n FROM observations
    WHERE variable = 'tipo_cambio_minorista' AND fecha IS NOT NULL GROUP BY entity, fecha
), blue AS (
    SELECT entity, fecha, count(*) AS n FROM observations
    WHERE variable = 'dolar_blue' AND fecha IS NOT NULL GROUP BY entity, fecha
)
SELECT oficial.entity, oficial.fecha, CAST(oficial.n * blue.n AS BIGINT) AS occurrences
FROM oficial JOIN blue ON oficial.entity = blue.entity AND oficial.fecha = blue.fecha
WHERE oficial.n * blue.n > 1
