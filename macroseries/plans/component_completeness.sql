-- Per entity: credit dates (dates with a component row and a total row),
-- dates missing any component, and per component the dates it is missing.
WITH comp AS (
    SELECT entity, fecha,
           max(CASE WHEN variable = 'prestamos_adelantos_cuenta' THEN valor END) AS adelantos_cuenta,
           max(CASE WHEN variable = 'prestamos_documentos' THEN valor END) AS documentos,
           max(CASE WHEN variable = 'prestamos_hipotecarios' THEN valor END) AS hipotecarios,
           max(CASE WHEN variable = 'prestamos_prendarios' THEN valor END) AS prendarios,
           max(CASE WHEN variable = 'prestamos_personales' THEN valor END) AS personales,
           max(CASE WHEN variable = 'prestamos_tarjeta_credito' THEN valor END) AS tarjeta_credito,
           max(CASE WHEN variable = 'prestamos_otros' THEN valor END) AS otros
    FROM observations
    WHERE fecha IS NOT NULL
      AND variable IN ('prestamos_adelantos_cuenta', 'prestamos_documentos', 'prestamos_hipotecarios',
                       'prestamos_prendarios', 'prestamos_personales', 'prestamos_tarjeta_credito',
                       'prestamos_otros')
    GROUP BY entity, fecha
), dates AS (
    SELECT * FROM comp
    WHERE EXISTS (SELECT 1 FROM observations t
                  WHERE t.variable = 'prestamos_sector_privado'
                    AND t.entity = comp.entity AND t.fecha = comp.fecha)
)
SELECT entity, count(*) AS credit_dates,
       count_if(adelantos_cuenta IS NULL OR documentos IS NULL OR hipotecarios IS NULL
                OR prendarios IS NULL OR personales IS NULL OR tarjeta_credito IS NULL
                OR otros IS NULL) AS incomplete_dates,
       count_if(adelantos_cuenta IS NULL) AS missing_adelantos_cuenta,
       count_if(documentos IS NULL) AS missing_documentos,
       count_if(hipotecarios IS NULL) AS missing_hipotecarios,
       count_if(prendarios IS NULL) AS missing_prendarios,
       count_if(personales IS NULL) AS missing_personales,
       count_if(tarjeta_credito IS NULL) AS missing_tarjeta_credito,
       count_if(otros IS NULL) AS missing_otros
FROM dates GROUP BY entity
