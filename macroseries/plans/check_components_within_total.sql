-- Credit rows whose domestic components add up to more than the all-currency
-- total: a strictly negative residual.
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
), total AS (
    SELECT entity, fecha, valor AS total_mn_y_me FROM observations
    WHERE variable = 'prestamos_sector_privado' AND fecha IS NOT NULL
), credit AS (
    SELECT comp.entity, comp.fecha, total.total_mn_y_me,
           adelantos_cuenta + documentos + hipotecarios + prendarios + personales
             + tarjeta_credito + otros AS total_mn,
           total.total_mn_y_me - (adelantos_cuenta + documentos + hipotecarios + prendarios
             + personales + tarjeta_credito + otros) AS estimado_me
    FROM comp JOIN total ON comp.entity = total.entity AND comp.fecha = total.fecha
)
SELECT entity, fecha, total_mn_y_me, total_mn, estimado_me FROM credit WHERE estimado_me < 0
