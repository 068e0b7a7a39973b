-- Series names outside the accepted list of 18 (exact text), with row counts.
SELECT variable, count(*) AS rows
FROM observations
WHERE variable IS NOT NULL
  AND variable NOT IN ('reservas_internacionales', 'tipo_cambio_minorista', 'tipo_cambio_mayorista',
                       'tasa_badlar', 'tasa_politica_monetaria', 'tasa_prestamos_personales',
                       'base_monetaria', 'prestamos_sector_privado', 'expectativas_inflacion_rem',
                       'm2', 'prestamos_adelantos_cuenta', 'prestamos_documentos',
                       'prestamos_hipotecarios', 'prestamos_prendarios', 'prestamos_personales',
                       'prestamos_tarjeta_credito', 'prestamos_otros', 'dolar_blue')
GROUP BY variable
