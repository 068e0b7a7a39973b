-- Every run's paged responses decoded: the latest status-200 body of each
-- request, rows of results[0].detalle within the requested dates.
WITH latest AS (
    SELECT * FROM page_bodies WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY run_id, series_id, entity, desde, hasta, page_offset
                               ORDER BY fetched_at DESC, body_id DESC) = 1
), detail AS (
    SELECT run_id, series_id, entity, desde, hasta,
           unnest(from_json(json_extract(body, '$.results[0].detalle'), '[{"fecha": "VARCHAR", "valor": "DOUBLE"}]'), recursive := true)
    FROM latest
)
SELECT d.run_id, c.variable, d.entity, CAST(d.fecha AS DATE) AS fecha, d.valor
FROM detail d JOIN series_catalog c ON c.series_id = d.series_id
WHERE CAST(d.fecha AS DATE) BETWEEN CAST(d.desde AS DATE) AND CAST(d.hasta AS DATE)
