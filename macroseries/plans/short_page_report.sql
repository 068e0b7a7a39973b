-- Pages that returned fewer detail rows than the reported count promised.
WITH latest AS (
    SELECT * FROM page_bodies WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                 AND coalesce(json_type(body, '$.metadata'), 'NULL') <> 'NULL'
                 AND coalesce(json_type(body, '$.results'), 'NULL') <> 'NULL'
            ELSE false END
    QUALIFY row_number() OVER (PARTITION BY run_id, series_id, entity, desde, hasta, page_offset
                               ORDER BY fetched_at DESC, body_id DESC) = 1
), sizes AS (
    SELECT run_id, series_id, entity, page_offset,
           CAST(greatest(least(page_limit,
                               CAST(json_extract(body, '$.metadata.resultset.count') AS BIGINT)
                               - page_offset), 0) AS BIGINT) AS expected,
           CAST(coalesce(json_array_length(body, '$.results[0].detalle'), 0) AS BIGINT) AS received
    FROM latest
)
SELECT run_id, series_id, entity, page_offset, expected, received, expected - received AS missing
FROM sizes WHERE received < expected
