-- The exchange-rate gap rows a stream of both rates produces, unordered.
WITH oficial AS (
    SELECT entity, fecha, valor AS tipo_cambio_oficial
    FROM observations
    WHERE variable = 'tipo_cambio_minorista' AND fecha IS NOT NULL
), blue AS (
    SELECT entity, fecha, valor AS tipo_cambio_blue
    FROM observations
    WHERE variable = 'dolar_blue' AND fecha IS NOT NULL
), joined AS (
    SELECT o.entity, o.fecha, o.tipo_cambio_oficial, b.tipo_cambio_blue,
           round((b.tipo_cambio_blue - o.tipo_cambio_oficial)
                 / NULLIF(o.tipo_cambio_oficial, 0) * 100 * 100) / 100 AS r
    FROM oficial o JOIN blue b ON o.entity = b.entity AND o.fecha = b.fecha
)
SELECT entity, fecha, tipo_cambio_oficial, tipo_cambio_blue,
       CASE WHEN r = 0 THEN 0.0 ELSE r END AS brecha_pct
FROM joined
