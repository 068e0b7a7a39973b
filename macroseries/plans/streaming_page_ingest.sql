-- Rows a stream of paged responses appends: per key not stored, all rows
-- from the earliest-fetched usable response carrying it; NULL dates always.
WITH usable AS (
    SELECT * FROM page_bodies WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                 AND coalesce(json_type(body, '$.metadata'), 'NULL') <> 'NULL'
                 AND coalesce(json_type(body, '$.results'), 'NULL') <> 'NULL'
            ELSE false END
), detail AS (
    SELECT body_id, run_id, series_id, entity, desde, hasta, fetched_at,
           unnest(from_json(json_extract(body, '$.results[0].detalle'), '[{"fecha": "VARCHAR", "valor": "DOUBLE"}]'), recursive := true)
    FROM usable
), candidates AS (
    SELECT c.variable, d.entity, CAST(d.fecha AS DATE) AS fecha, d.valor, r.as_of AS ingested_at,
           d.fetched_at, d.body_id
    FROM detail d JOIN series_catalog c ON c.series_id = d.series_id
    JOIN load_runs r ON r.run_id = d.run_id
    WHERE d.fecha IS NULL OR CAST(d.fecha AS DATE) BETWEEN CAST(d.desde AS DATE) AND CAST(d.hasta AS DATE)
), new AS (
    SELECT * FROM candidates b
    WHERE NOT EXISTS (SELECT 1 FROM observations o
                      WHERE o.variable = b.variable AND o.entity = b.entity AND o.fecha = b.fecha)
), first_rows AS (
    SELECT * FROM new WHERE fecha IS NOT NULL
    QUALIFY body_id = first_value(body_id) OVER (PARTITION BY variable, entity, fecha
                                                 ORDER BY fetched_at, body_id)
)
SELECT variable, entity, fecha, valor, ingested_at FROM first_rows
UNION ALL
SELECT variable, entity, fecha, valor, ingested_at FROM new WHERE fecha IS NULL
