-- Per run: responses, failures, decoded rows (latest usable bodies) and rows
-- new to the stored table.
WITH pages AS (
    SELECT * FROM page_bodies WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                 AND coalesce(json_type(body, '$.metadata'), 'NULL') <> 'NULL'
                 AND coalesce(json_type(body, '$.results'), 'NULL') <> 'NULL'
            ELSE false END
    QUALIFY row_number() OVER (PARTITION BY run_id, series_id, entity, desde, hasta, page_offset
                               ORDER BY fetched_at DESC, body_id DESC) = 1
), page_rows AS (
    SELECT run_id, series_id, entity, desde, hasta,
           unnest(from_json(json_extract(body, '$.results[0].detalle'), '[{"fecha": "VARCHAR", "valor": "DOUBLE"}]'), recursive := true)
    FROM pages
), quotes AS (
    SELECT * FROM quote_bodies WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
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
, responses AS (
    SELECT run_id, count(*) AS responses,
           count_if(NOT coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                 AND coalesce(json_type(body, '$.metadata'), 'NULL') <> 'NULL'
                 AND coalesce(json_type(body, '$.results'), 'NULL') <> 'NULL'
            ELSE false END, false)) AS failed
    FROM page_bodies GROUP BY run_id
    UNION ALL
    SELECT run_id, count(*), count_if(NOT coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false))
    FROM quote_bodies GROUP BY run_id
), per_run AS (
    SELECT run_id, sum(responses) AS responses, sum(failed) AS failed FROM responses GROUP BY run_id
), decoded AS (
    SELECT run_id, count(*) AS decoded_rows, count_if(NOT EXISTS (SELECT 1 FROM observations o
                     WHERE o.variable = b.variable AND o.entity = b.entity AND o.fecha = b.fecha)) AS new_rows
    FROM batch b GROUP BY run_id
)
SELECT r.run_id, r.mode, r.status,
       CAST(coalesce(p.responses, 0) AS BIGINT) AS responses,
       CAST(coalesce(p.failed, 0) AS BIGINT) AS failed,
       CAST(coalesce(d.decoded_rows, 0) AS BIGINT) AS decoded_rows,
       CAST(coalesce(d.new_rows, 0) AS BIGINT) AS new_rows
FROM load_runs r LEFT JOIN per_run p ON p.run_id = r.run_id LEFT JOIN decoded d ON d.run_id = r.run_id
