-- One row per entity and date with any catalog series, one column per
-- series holding its largest non-NULL value that day.
SELECT entity, fecha,
       max(CASE WHEN variable = 'reservas_internacionales' THEN valor END) AS reservas_internacionales,
       max(CASE WHEN variable = 'tipo_cambio_minorista' THEN valor END) AS tipo_cambio_minorista,
       max(CASE WHEN variable = 'tipo_cambio_mayorista' THEN valor END) AS tipo_cambio_mayorista,
       max(CASE WHEN variable = 'tasa_badlar' THEN valor END) AS tasa_badlar,
       max(CASE WHEN variable = 'tasa_prestamos_personales' THEN valor END) AS tasa_prestamos_personales,
       max(CASE WHEN variable = 'base_monetaria' THEN valor END) AS base_monetaria,
       max(CASE WHEN variable = 'prestamos_sector_privado' THEN valor END) AS prestamos_sector_privado,
       max(CASE WHEN variable = 'expectativas_inflacion_rem' THEN valor END) AS expectativas_inflacion_rem,
       max(CASE WHEN variable = 'm2' THEN valor END) AS m2,
       max(CASE WHEN variable = 'prestamos_adelantos_cuenta' THEN valor END) AS prestamos_adelantos_cuenta,
       max(CASE WHEN variable = 'prestamos_documentos' THEN valor END) AS prestamos_documentos,
       max(CASE WHEN variable = 'prestamos_hipotecarios' THEN valor END) AS prestamos_hipotecarios,
       max(CASE WHEN variable = 'prestamos_prendarios' THEN valor END) AS prestamos_prendarios,
       max(CASE WHEN variable = 'prestamos_personales' THEN valor END) AS prestamos_personales,
       max(CASE WHEN variable = 'prestamos_tarjeta_credito' THEN valor END) AS prestamos_tarjeta_credito,
       max(CASE WHEN variable = 'prestamos_otros' THEN valor END) AS prestamos_otros,
       max(CASE WHEN variable = 'dolar_blue' THEN valor END) AS dolar_blue
FROM observations
WHERE fecha IS NOT NULL AND variable IN (SELECT variable FROM series_catalog)
GROUP BY entity, fecha
