-- Rows of each mart per entity: built, free of failures, and failing each check.
WITH values_by_name AS (
    SELECT * FROM observations WHERE fecha IS NOT NULL
), components AS (
    SELECT entity, fecha,
           max(valor) FILTER (variable = 'prestamos_adelantos_cuenta')
           + max(valor) FILTER (variable = 'prestamos_documentos')
           + max(valor) FILTER (variable = 'prestamos_hipotecarios')
           + max(valor) FILTER (variable = 'prestamos_prendarios')
           + max(valor) FILTER (variable = 'prestamos_personales')
           + max(valor) FILTER (variable = 'prestamos_tarjeta_credito')
           + max(valor) FILTER (variable = 'prestamos_otros') AS domestic
    FROM values_by_name WHERE variable IN ('prestamos_adelantos_cuenta', 'prestamos_documentos', 'prestamos_hipotecarios', 'prestamos_prendarios', 'prestamos_personales', 'prestamos_tarjeta_credito', 'prestamos_otros') GROUP BY ALL
), built AS (
    SELECT 'fx_gap' AS mart, entity, fecha, o.valor IS NULL OR b.valor IS NULL OR o.valor = 0 AS lacking, false AS negative
    FROM values_by_name o JOIN values_by_name b USING (entity, fecha) WHERE o.variable = 'tipo_cambio_minorista' AND b.variable = 'dolar_blue'
    UNION ALL
    SELECT 'monetary_aggregates', entity, fecha, b.valor IS NULL OR m.valor IS NULL OR b.valor = 0, false
    FROM values_by_name b JOIN values_by_name m USING (entity, fecha) WHERE b.variable = 'base_monetaria' AND m.variable = 'm2'
    UNION ALL
    SELECT 'private_credit', entity, fecha, t.valor IS NULL OR domestic IS NULL, coalesce(t.valor - domestic < 0, false)
    FROM values_by_name t JOIN components USING (entity, fecha) WHERE t.variable = 'prestamos_sector_privado'
), checked AS (
    SELECT *, count(*) OVER (PARTITION BY mart, entity, fecha) > 1 AS repeated FROM built
)
SELECT mart, entity, count(*) AS built_rows, count(*) FILTER (NOT (lacking OR repeated OR negative)) AS published_rows,
       count(*) FILTER (lacking) AS null_rows, count(*) FILTER (repeated) AS repeated_rows, count(*) FILTER (negative) AS negative_rows
FROM checked GROUP BY ALL
