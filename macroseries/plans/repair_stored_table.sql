-- One valid row per series, entity and date: the earliest loaded, then the largest value.
SELECT variable, entity, fecha, valor, ingested_at
FROM observations
WHERE fecha IS NOT NULL AND valor IS NOT NULL AND NOT isnan(valor) AND variable IN (
    'reservas_internacionales', 'tipo_cambio_minorista', 'tipo_cambio_mayorista', 'tasa_badlar', 'tasa_politica_monetaria',
    'tasa_prestamos_personales', 'base_monetaria', 'prestamos_sector_privado', 'expectativas_inflacion_rem', 'm2',
    'prestamos_adelantos_cuenta', 'prestamos_documentos', 'prestamos_hipotecarios', 'prestamos_prendarios',
    'prestamos_personales', 'prestamos_tarjeta_credito', 'prestamos_otros', 'dolar_blue')
QUALIFY row_number() OVER (PARTITION BY variable, entity, fecha ORDER BY ingested_at, valor DESC) = 1
