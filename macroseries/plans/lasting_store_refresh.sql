-- What each completed run adds to the stored table when they are applied in order.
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
), runs AS (
    SELECT run_id, as_of, row_number() OVER (ORDER BY as_of, run_id) AS place FROM load_runs WHERE status = 'completed'
), completed AS (
    SELECT b.*, r.place FROM batch b JOIN runs r USING (run_id)
), appended AS (
    SELECT run_id, count(*) AS n FROM completed b
    WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.variable = b.variable AND o.entity = b.entity AND o.fecha = b.fecha)
      AND NOT EXISTS (SELECT 1 FROM completed e WHERE e.variable = b.variable AND e.entity = b.entity AND e.fecha = b.fecha AND e.place < b.place)
    GROUP BY run_id
), report AS (
    SELECT r.run_id, r.as_of, (SELECT count(*) FROM completed b WHERE b.run_id = r.run_id) AS batch_rows, coalesce(a.n, 0) AS appended_rows
    FROM runs r LEFT JOIN appended a USING (run_id)
)
SELECT run_id, as_of, batch_rows, appended_rows,
       CAST((SELECT count(*) FROM observations) + sum(appended_rows) OVER (ORDER BY as_of, run_id) AS BIGINT) AS stored_rows
FROM report
