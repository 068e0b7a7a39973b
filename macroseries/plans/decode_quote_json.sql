-- Every usable quote body flattened into one row per record.
WITH usable AS (
    SELECT * FROM quote_bodies WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
)
SELECT body_id, CAST(date AS DATE) AS date, source, value_sell, value_buy
FROM (SELECT body_id, unnest(from_json(body, '[{"date": "VARCHAR", "source": "VARCHAR", "value_sell": "DOUBLE", "value_buy": "DOUBLE"}]'), recursive := true) FROM usable)
