-- Each entity's latest reading of every indicator, and its place among all earlier ones.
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
    FROM observations WHERE fecha IS NOT NULL AND NOT isnan(valor) GROUP BY ALL
), readings AS (
    SELECT entity, fecha, unnest([
        {'indicator': 'fx_gap_pct', 'reading': round((blue - official) / NULLIF(official, 0) * 100 * 100) / 100 + 0.0},
        {'indicator': 'money_multiplier', 'reading': round(m2 / NULLIF(base, 0) * 100) / 100 + 0.0},
        {'indicator': 'foreign_credit_pct', 'reading': round((total - domestic) / NULLIF(total, 0) * 100 * 100) / 100 + 0.0}], recursive := true)
    FROM daily
), known AS (
    SELECT * FROM readings WHERE reading IS NOT NULL
), latest AS (
    SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY entity, indicator ORDER BY fecha DESC) = 1
)
SELECT l.entity, l.indicator, l.fecha, l.reading, count(e.fecha) AS earlier_readings, count(*) FILTER (e.reading < l.reading) AS lower_readings,
       max(e.fecha) FILTER (e.reading >= l.reading) AS highest_since, max(e.fecha) FILTER (e.reading <= l.reading) AS lowest_since
FROM latest l LEFT JOIN known e ON e.entity = l.entity AND e.indicator = l.indicator AND e.fecha < l.fecha
GROUP BY ALL
