-- Every value ever reported for a series, entity and date, and when it stood.
WITH pages AS (
    SELECT * FROM page_bodies
    WHERE http_status = 200 AND CASE WHEN json_valid(body)
        THEN coalesce(json_type(body, '$.metadata'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.results'), 'NULL') <> 'NULL' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY run_id, series_id, entity, desde, hasta, page_offset ORDER BY fetched_at DESC, body_id DESC) = 1
), page_rows AS (
    SELECT run_id, series_id, entity, desde, hasta,
           unnest(from_json(json_extract(body, '$.results[0].detalle'), '[{"fecha": "DATE", "valor": "DOUBLE"}]'), recursive := true)
    FROM pages
), feeds AS (
    SELECT * FROM quote_bodies
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY run_id, entity ORDER BY fetched_at DESC, body_id DESC) = 1
), quotes AS (
    SELECT run_id, entity, unnest(from_json(body, '[{"date": "DATE", "source": "VARCHAR", "value_sell": "DOUBLE"}]'), recursive := true) FROM feeds
), reports AS (
    SELECT variable, entity, fecha, valor, ingested_at AS reported_at FROM observations
    UNION ALL
    SELECT c.variable, p.entity, p.fecha, p.valor, r.as_of
    FROM page_rows p JOIN series_catalog c USING (series_id) JOIN load_runs r USING (run_id)
    WHERE p.fecha BETWEEN CAST(p.desde AS DATE) AND CAST(p.hasta AS DATE)
    UNION ALL
    SELECT 'dolar_blue', q.entity, q.date, q.value_sell, r.as_of
    FROM quotes q JOIN load_runs r USING (run_id)
    WHERE q.source = 'Blue' AND CAST(q.date AS TIMESTAMP) >= r.as_of - to_days(r.days)
), instants AS (
    SELECT variable, entity, fecha, reported_at, max(valor) AS valor
    FROM reports WHERE variable IS NOT NULL AND fecha IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM instants
    WINDOW history AS (PARTITION BY variable, entity, fecha ORDER BY reported_at)
    QUALIFY row_number() OVER history = 1 OR valor IS DISTINCT FROM lag(valor) OVER history
)
SELECT variable, entity, fecha, CAST(row_number() OVER history AS INTEGER) AS version, valor,
       reported_at AS valid_from, lead(reported_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY variable, entity, fecha ORDER BY reported_at)
