-- Private credit per entity and date: the seven domestic components (largest
-- value per date), paired with every total row of the date; subtotal,
-- foreign-currency residual, shares of the total and 30-row growth.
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
    SELECT entity, fecha, valor AS total_mn_y_me
    FROM observations WHERE variable = 'prestamos_sector_privado' AND fecha IS NOT NULL
), joined AS (
    SELECT c.*, t.total_mn_y_me,
           c.adelantos_cuenta + c.documentos + c.hipotecarios + c.prendarios
             + c.personales + c.tarjeta_credito + c.otros AS total_mn,
           lag(t.total_mn_y_me, 30) OVER (PARTITION BY c.entity
                                          ORDER BY c.fecha, t.total_mn_y_me NULLS FIRST) AS prev_total
    FROM comp c JOIN total t ON c.entity = t.entity AND c.fecha = t.fecha
), scaled AS (
    SELECT *, total_mn_y_me - total_mn AS estimado_me,
           round(hipotecarios / NULLIF(total_mn_y_me, 0) * 100 * 100) AS k_hip,
           round(personales / NULLIF(total_mn_y_me, 0) * 100 * 100) AS k_per,
           round(tarjeta_credito / NULLIF(total_mn_y_me, 0) * 100 * 100) AS k_tar,
           round((total_mn_y_me - total_mn) / NULLIF(total_mn_y_me, 0) * 100 * 100) AS k_me,
           round((total_mn_y_me - prev_total) / NULLIF(prev_total, 0) * 100 * 100) AS k_var
    FROM joined
)
SELECT entity, fecha, total_mn_y_me, total_mn, estimado_me,
       adelantos_cuenta, documentos, hipotecarios, prendarios, personales, tarjeta_credito, otros,
       CASE WHEN k_hip = 0 THEN 0.0 ELSE k_hip / 100 END AS pct_hipotecarios,
       CASE WHEN k_per = 0 THEN 0.0 ELSE k_per / 100 END AS pct_personales,
       CASE WHEN k_tar = 0 THEN 0.0 ELSE k_tar / 100 END AS pct_tarjeta_credito,
       CASE WHEN k_me = 0 THEN 0.0 ELSE k_me / 100 END AS pct_estimado_me,
       CASE WHEN k_var = 0 THEN 0.0 ELSE k_var / 100 END AS var_total_30d_pct
FROM scaled
ORDER BY entity, fecha
