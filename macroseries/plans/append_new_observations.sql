-- Rows the completed incremental run appends, stamped with its clock.
WITH pages AS (
    SELECT * FROM page_bodies WHERE http_status = 200 
    QUALIFY row_number() OVER (PARTITION BY run_id, series_id, entity, desde, hasta, page_offset
                               ORDER BY fetched_at DESC, body_id DESC) = 1
), page_rows AS (
    SELECT run_id, series_id, entity, desde, hasta,
           unnest(from_json(json_extract(body, '$.results[0].detalle'), '[{"fecha": "VARCHAR", "valor": "DOUBLE"}]'), recursive := true)
    FROM pages
), quotes AS (
    SELECT * FROM quote_bodies WHERE http_status = 200 
    QUALIFY row_number() OVER (PARTITION BY run_id, entity ORDER BY fetched_at DESC, body_id DESC) = 1
), quote_rows AS (
    SELECT run_id, entity, unnest(from_json(body, '[{"date": "VARCHAR", "source": "VARCHAR", "value_sell": "DOUBLE", "value_buy": "DOUBLE"}]'), recursive := true) FROM quotes
), batch AS (
    SELECT p.run_id, c.variable, p.entity, CAST(p.fecha AS DATE) AS fecha, p.valor
    FROM page_rows p JOIN series_catalog c ON c.series_id = p.series_id
    WHERE CAST(p.fecha AS DATE) BETWEEN CAST(p.desde AS DATE) AND CAST(p.hasta AS DATE)
    UNION ALL
    SELECT q.run_id, 'dolar_blue', q.entity, CAST(q.date AS DATE), q.value_sell
    FROM quote_rows q JOIN load_runs r ON r.run_id = q.run_id
    WHERE q.source = 'Blue' AND CAST(CAST(q.date AS DATE) AS TIMESTAMP) >= r.as_of - to_days(r.days)
)
SELECT b.variable, b.entity, b.fecha, b.valor, r.as_of AS ingested_at
FROM batch b JOIN load_runs r ON r.run_id = b.run_id
WHERE r.mode = 'incremental' AND r.status = 'completed' AND NOT EXISTS (SELECT 1 FROM observations o
                     WHERE o.variable = b.variable AND o.entity = b.entity AND o.fecha = b.fecha)
