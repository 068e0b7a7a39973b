-- Every run's quote feeds decoded: the latest status-200 body per entity,
-- records with source exactly 'Blue' dated (at midnight) at or after the
-- run's clock minus its lookback.
WITH latest AS (
    SELECT * FROM quote_bodies WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY run_id, entity ORDER BY fetched_at DESC, body_id DESC) = 1
), rec AS (
    SELECT run_id, entity, unnest(from_json(body, '[{"date": "VARCHAR", "source": "VARCHAR", "value_sell": "DOUBLE", "value_buy": "DOUBLE"}]'), recursive := true) FROM latest
)
SELECT rec.run_id, 'dolar_blue' AS variable, rec.entity, CAST(rec.date AS DATE) AS fecha,
       rec.value_sell AS valor
FROM rec JOIN load_runs r ON r.run_id = rec.run_id
WHERE rec.source = 'Blue'
  AND CAST(CAST(rec.date AS DATE) AS TIMESTAMP) >= r.as_of - to_days(r.days)
