-- What each part of private credit added to its monthly growth, in percentage points of the month before.
WITH amounts AS (
    SELECT entity, fecha, max(valor) FILTER (variable = 'prestamos_sector_privado') AS total,
           max(valor) FILTER (variable = 'prestamos_adelantos_cuenta') AS adelantos_cuenta,
           max(valor) FILTER (variable = 'prestamos_documentos') AS documentos,
           max(valor) FILTER (variable = 'prestamos_hipotecarios') AS hipotecarios,
           max(valor) FILTER (variable = 'prestamos_prendarios') AS prendarios,
           max(valor) FILTER (variable = 'prestamos_personales') AS personales,
           max(valor) FILTER (variable = 'prestamos_tarjeta_credito') AS tarjeta_credito,
           max(valor) FILTER (variable = 'prestamos_otros') AS otros
    FROM observations WHERE fecha IS NOT NULL AND NOT isnan(valor) GROUP BY ALL
), closing AS (
    SELECT *, date_trunc('month', fecha)::DATE AS month, total - (adelantos_cuenta + documentos + hipotecarios + prendarios + personales + tarjeta_credito + otros) AS estimado_me
    FROM amounts WHERE total > 0 AND estimado_me >= 0
    QUALIFY row_number() OVER (PARTITION BY entity, month ORDER BY fecha DESC) = 1
)
SELECT c.entity, c.month, round((c.total - b.total) / b.total * 100 * 100) / 100 + 0.0 AS total_growth_pct,
       round((c.adelantos_cuenta - b.adelantos_cuenta) / b.total * 100 * 100) / 100 + 0.0 AS adelantos_cuenta,
       round((c.documentos - b.documentos) / b.total * 100 * 100) / 100 + 0.0 AS documentos,
       round((c.hipotecarios - b.hipotecarios) / b.total * 100 * 100) / 100 + 0.0 AS hipotecarios,
       round((c.prendarios - b.prendarios) / b.total * 100 * 100) / 100 + 0.0 AS prendarios,
       round((c.personales - b.personales) / b.total * 100 * 100) / 100 + 0.0 AS personales,
       round((c.tarjeta_credito - b.tarjeta_credito) / b.total * 100 * 100) / 100 + 0.0 AS tarjeta_credito,
       round((c.otros - b.otros) / b.total * 100 * 100) / 100 + 0.0 AS otros,
       round((c.estimado_me - b.estimado_me) / b.total * 100 * 100) / 100 + 0.0 AS estimado_me
FROM closing c JOIN closing b ON b.entity = c.entity AND b.month = c.month - INTERVAL 1 MONTH
