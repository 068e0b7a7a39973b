-- Each month's last reading of three indicators, and its change on the calendar month before.
WITH daily AS (
    SELECT entity, fecha,
           max(valor) FILTER (variable = 'dolar_blue') AS blue, max(valor) FILTER (variable = 'tipo_cambio_minorista') AS official,
           max(valor) FILTER (variable = 'm2') AS m2, max(valor) FILTER (variable = 'base_monetaria') AS base,
           max(valor) FILTER (variable = 'prestamos_sector_privado') AS total,
           max(valor) FILTER (variable = 'prestamos_adelantos_cuenta')
           + max(valor) FILTER (variable = 'prestamos_documentos')
           + max(valor) FILTER (variable = 'prestamos_hipotecarios')
           + max(valor) FILTER (variable = 'prestamos_prendarios')
           + max(valor) FILTER (variable = 'prestamos_personales')
           + max(valor) FILTER (variable = 'prestamos_tarjeta_credito')
           + max(valor) FILTER (variable = 'prestamos_otros') AS domestic
    FROM observations WHERE fecha IS NOT NULL GROUP BY ALL
), readings AS (
    SELECT entity, fecha, date_trunc('month', fecha)::DATE AS month, unnest([
        {'name': 'gap', 'reading': round((blue - official) / NULLIF(official, 0) * 100 * 100) / 100 + 0.0},
        {'name': 'multiplier', 'reading': round(m2 / NULLIF(base, 0) * 100) / 100 + 0.0},
        {'name': 'foreign', 'reading': round((total - domestic) / NULLIF(total, 0) * 100 * 100) / 100 + 0.0}], recursive := true)
    FROM daily
), closing AS (
    SELECT entity, month, name, arg_max(reading, fecha) AS reading FROM readings WHERE reading IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT c.*, round((c.reading - b.reading) * 100) / 100 + 0.0 AS change
    FROM closing c LEFT JOIN closing b ON b.entity = c.entity AND b.name = c.name AND b.month = c.month - INTERVAL 1 MONTH
)
SELECT entity, month,
       max(reading) FILTER (name = 'gap') AS fx_gap_pct, max(change) FILTER (name = 'gap') AS fx_gap_change,
       max(reading) FILTER (name = 'multiplier') AS money_multiplier, max(change) FILTER (name = 'multiplier') AS money_multiplier_change,
       max(reading) FILTER (name = 'foreign') AS foreign_credit_pct, max(change) FILTER (name = 'foreign') AS foreign_credit_change
FROM changes GROUP BY ALL
