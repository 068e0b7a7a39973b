-- Rows a stream of quote feeds appends: per parallel-market date not stored,
-- all rows from the earliest-fetched usable feed carrying it.
WITH usable AS (
    SELECT * FROM quote_bodies WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
), rec AS (
    SELECT body_id, run_id, entity, fetched_at, unnest(from_json(body, '[{"date": "VARCHAR", "source": "VARCHAR", "value_sell": "DOUBLE", "value_buy": "DOUBLE"}]'), recursive := true)
    FROM usable
), candidates AS (
    SELECT 'dolar_blue' AS variable, rec.entity, CAST(rec.date AS DATE) AS fecha,
           rec.value_sell AS valor, r.as_of AS ingested_at, rec.fetched_at, rec.body_id
    FROM rec JOIN load_runs r ON r.run_id = rec.run_id
    WHERE rec.source = 'Blue'
      AND CAST(CAST(rec.date AS DATE) AS TIMESTAMP) >= r.as_of - to_days(r.days)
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
