-- Quote records dated after the calendar date of their run's clock.
WITH latest AS (
    SELECT * FROM quote_bodies WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY run_id, entity ORDER BY fetched_at DESC, body_id DESC) = 1
), rec AS (
    SELECT run_id, entity, unnest(from_json(body, '[{"date": "VARCHAR", "source": "VARCHAR", "value_sell": "DOUBLE", "value_buy": "DOUBLE"}]'), recursive := true) FROM latest
)
SELECT rec.run_id, rec.entity, CAST(rec.date AS DATE) AS date, rec.source, rec.value_sell
FROM rec JOIN load_runs r ON r.run_id = rec.run_id
WHERE CAST(rec.date AS DATE) > CAST(r.as_of AS DATE)
