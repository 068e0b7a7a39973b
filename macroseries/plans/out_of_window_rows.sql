-- Detail rows of each request's latest usable body dated outside its bounds.
WITH latest AS (
    SELECT * FROM page_bodies WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                 AND coalesce(json_type(body, '$.metadata'), 'NULL') <> 'NULL'
                 AND coalesce(json_type(body, '$.results'), 'NULL') <> 'NULL'
            ELSE false END
    QUALIFY row_number() OVER (PARTITION BY run_id, series_id, entity, desde, hasta, page_offset
                               ORDER BY fetched_at DESC, body_id DESC) = 1
), detail AS (
    SELECT run_id, series_id, entity, desde, hasta,
           unnest(from_json(json_extract(body, '$.results[0].detalle'), '[{"fecha": "VARCHAR", "valor": "DOUBLE"}]'), recursive := true)
    FROM latest
)
SELECT d.run_id, c.variable, d.entity, CAST(d.fecha AS DATE) AS fecha, d.valor
FROM detail d JOIN series_catalog c ON c.series_id = d.series_id
WHERE CAST(d.fecha AS DATE) < CAST(d.desde AS DATE) OR CAST(d.fecha AS DATE) > CAST(d.hasta AS DATE)
