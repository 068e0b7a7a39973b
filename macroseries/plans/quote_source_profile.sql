-- Source spellings in all usable quote bodies: records, records without a
-- selling price, and whether the exact 'Blue' filter keeps them.
WITH rec AS (
    SELECT unnest(from_json(body, '[{"date": "VARCHAR", "source": "VARCHAR", "value_sell": "DOUBLE", "value_buy": "DOUBLE"}]'), recursive := true)
    FROM quote_bodies WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
)
SELECT source, count(*) AS records, count_if(value_sell IS NULL) AS null_sell,
       coalesce(source = 'Blue', false) AS kept
FROM rec GROUP BY source
