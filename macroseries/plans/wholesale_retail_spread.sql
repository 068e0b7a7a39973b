-- Premium of the wholesale exchange rate over the retail rate per entity and date.
WITH retail AS (
    SELECT entity, fecha, valor AS retail FROM observations
    WHERE variable = 'tipo_cambio_minorista' AND fecha IS NOT NULL
), wholesale AS (
    SELECT entity, fecha, valor AS wholesale FROM observations
    WHERE variable = 'tipo_cambio_mayorista' AND fecha IS NOT NULL
), scaled AS (
    SELECT retail.entity, retail.fecha, retail, wholesale,
           round((wholesale - retail) / NULLIF(retail, 0) * 100 * 100) AS k
    FROM retail JOIN wholesale ON retail.entity = wholesale.entity AND retail.fecha = wholesale.fecha
)
SELECT entity, fecha, retail, wholesale, CASE WHEN k = 0 THEN 0.0 ELSE k / 100 END AS spread_pct
FROM scaled
